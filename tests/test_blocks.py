"""Tests for the packed training blocks shared across model fits. All loans are synthetic."""

import operator

import numpy as np
import pytest

from loantide.models import blocks
from tests.brute_force import Loans


def make_loans_with_dummies(num_loans):
    rng = np.random.default_rng(6)
    dummies = np.eye(20)[rng.integers(20, size=num_loans)]
    features = np.column_stack(
        [dummies[:, :5], rng.normal(size=(num_loans, 2)), dummies[:, 5:]]
    )
    return Loans(np.arange(num_loans), rng.integers(0, 2, num_loans), features)


def test_packing_is_lossless_and_stores_dummies_in_one_byte(spark):
    loans = make_loans_with_dummies(5000)
    loans.x[:3, :3] = np.diag([256, -1, 0.5])
    with blocks.packed(loans.frame(spark).repartition(2)) as packed_df:
        rows = blocks.reduce_blocks(
            packed_df,
            lambda block: np.column_stack(block.features).tolist(),
            operator.add,
        )
        (packed_bytes,) = (
            packed_df.toDF("block").selectExpr("sum(length(block))").first()
        )
    assert sorted(rows) == sorted(loans.x.tolist())
    assert packed_bytes < loans.x.nbytes / 2


def test_value_on_bin_edge_falls_in_lower_bin():
    values = np.arange(256)
    bin_edges = np.arange(255.0)
    block = blocks.Block([values.astype(np.uint8), values / 2], {})
    assert block.bins([bin_edges, bin_edges]).tolist() == [
        values.tolist(),
        ((values + 1) // 2).tolist(),
    ]
