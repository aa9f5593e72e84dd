"""Decision tree tests and helpers for validating nodes against brute-force results."""

import numpy as np
import pytest
from loantide.queries import classifiers
from tests.brute_force import Loans

FEATURE_NAMES = ("wide", "few", "constant", "dummy")


@pytest.fixture(scope="module")
def loans():
    """Generate noisy loans, a third of which have identical features but mixed labels."""
    rng = np.random.default_rng(4)
    x = np.column_stack(
        [
            rng.normal(0, 1e4, 900),
            rng.integers(0, 9, 900),
            np.ones(900),
            rng.random(900) < 0.1,
        ]
    )
    x[:300] = x[0]
    paid = rng.random(900) < 0.3 + 0.3 * (x[:, 0] > 0) + 0.04 * x[:, 1]
    return Loans(np.arange(900), paid.astype(int), x, FEATURE_NAMES)


def group_loans_by_node_path(nodes, loans):
    """Map each node path in the node table to the loans that reach that node."""
    loans_by_path = {"r": loans}
    for path, _, feature, threshold, _, _ in sorted(nodes):
        if feature is not None:
            left_mask = (
                loans_by_path[path].x[:, loans.names.index(feature)] <= threshold
            )
            loans_by_path[path + "0"] = loans_by_path[path][left_mask]
            loans_by_path[path + "1"] = loans_by_path[path][~left_mask]
    return loans_by_path


def assert_counts_are_exact(nodes, loans_by_path):
    expected = [
        (path, len(path) - 1, len(node_loans.ids), node_loans.paid.sum())
        for path, node_loans in loans_by_path.items()
    ]
    assert [(*node[:2], *node[4:]) for node in sorted(nodes)] == sorted(expected)


def test_empty_training_set_produces_no_nodes(spark, empty_dir):
    assert classifiers.decision_tree_nodes(spark, empty_dir).isEmpty()
