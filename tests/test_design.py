"""Tests for feature encoding and holdout splits."""

import hashlib

import pytest

from loantide.models import holdout
from loantide.models.design import Encoding
from loantide.runtime import create_small_dataframe
from tests.support import collect_sorted_rows


@pytest.fixture
def cases(spark):
    rows = [(1, 1, "b", 0), (2, 0, "C", 5), (3, 1, "C", 6), (4, 1, " z", 7)]
    return create_small_dataframe(
        spark, rows, "loan_id bigint, paid int, grade string, size int"
    )


def test_baseline_is_first_level_in_code_point_order(cases):
    encoding = Encoding.learn(cases, ["grade", "size"])
    assert [feature.name for feature in encoding.features] == [
        "grade=C",
        "grade=b",
        "size",
    ]
    features = [row[-1] for row in collect_sorted_rows(encoding.encode(cases))]
    assert features == [[0, 1, 0], [1, 0, 5], [1, 0, 6], [0, 0, 7]]
    first_loan = encoding.long_form(cases.filter("loan_id = 1"))
    assert collect_sorted_rows(first_loan, "feature_no", "feature", "x") == [
        (0, "intercept", 1),
        (2, "grade=b", 1),
        (3, "size", 0),
    ]


def test_encoding_supports_high_cardinality_categories(spark):
    cases = spark.range(0, 1001, 1, 1).selectExpr(
        "id loan_id", "1 paid", "lpad(id, 4, '0') grade"
    )
    encoding = Encoding.learn(cases, ["grade"])
    dummies = encoding.long_form(cases).filter("feature_no > 0")
    expected = [(n, n, f"grade={n:04}") for n in range(1, 1001)]
    assert collect_sorted_rows(dummies, "loan_id", "feature_no", "feature") == expected
    assert collect_sorted_rows(encoding.encode(cases))[-1][-1] == [0] * 999 + [1]


@pytest.mark.parametrize(
    ("loans", "share", "train_rows"),
    [(0, 0.9, 0), (1, 0.9, 0), (19, 0.9, 17), (100, 0.29, 29), (5000, 0.9, 4500)],
)
def test_holdout_splits_at_exact_rank_in_hash_order(
    spark, monkeypatch, loans, share, train_rows
):
    monkeypatch.setattr(holdout, "_DIGITS_PER_PASS", 1)
    cases = spark.range(0, loans, 1, 7).selectExpr(
        "id AS loan_id", "int(id % 2) AS paid"
    )
    for repetition, split in enumerate(holdout.generate_splits(cases, 2, 5, share), 1):
        id_by_hash = {
            hashlib.md5(f"5:{repetition}:{n}".encode()).hexdigest(): n
            for n in range(loans)
        }
        ordered_ids = [id_by_hash[digest] for digest in sorted(id_by_hash)]
        train_ids, test_ids = sorted(ordered_ids[:train_rows]), sorted(
            ordered_ids[train_rows:]
        )
        assert [
            row[0] for row in collect_sorted_rows(split.train(cases.repartition(3)))
        ] == train_ids
        assert [row[0] for row in collect_sorted_rows(split.test(cases))] == test_ids
        assert (split.train_rows, split.train_paid) == (
            len(train_ids),
            sum(n % 2 for n in train_ids),
        )
        assert (split.test_rows, split.test_paid) == (
            len(test_ids),
            sum(n % 2 for n in test_ids),
        )


def test_duplicate_loan_ids_stay_in_same_split(spark):
    cases = spark.range(300).selectExpr("id % 3 AS loan_id", "1 AS paid")
    (split,) = holdout.generate_splits(cases)
    assert (split.train_rows, split.train(cases).count()) == (200, 200)


@pytest.mark.parametrize("arguments", [{"repetitions": 0}, {"train_share": 1}])
def test_rejects_invalid_split_arguments(cases, arguments):
    with pytest.raises(ValueError):
        holdout.generate_splits(cases, **arguments)
