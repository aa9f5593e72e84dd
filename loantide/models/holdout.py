"""Deterministic, exact-size train/test splits without a global sort.

Loans are ranked by a seeded hash of their id, and the lowest hashes form the training set. The
cutoff is found by counting rows per hash prefix and repeatedly refining the bucket that contains
it. Each split is then a plain filter, independent of input order and partitioning.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from loantide.functions.sql import aliased_columns
from loantide.scope import SEED

TRAIN_FRACTION = 0.9

_HASH_DIGITS = 32
_DIGITS_PER_PASS = 3


@dataclass(frozen=True, kw_only=True)
class TrainTestSplit(ABC):
    """A split of loans into training and test sets, with row and repaid counts for each."""

    train_rows: int = 0
    train_paid: int = 0
    test_rows: int = 0
    test_paid: int = 0

    @property
    @abstractmethod
    def is_train(self) -> str:
        """SQL predicate for loans in the training set."""

    @property
    def can_fit(self) -> bool:
        """Whether the training set contains both classes."""
        return 0 < self.train_paid < self.train_rows

    @property
    def can_score(self) -> bool:
        """Whether the test set contains both classes."""
        return 0 < self.test_paid < self.test_rows

    def train(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to the training set."""
        return rows.filter(self.is_train)

    def test(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to the test set."""
        return rows.filter(f"NOT {self.is_train}")


@dataclass(frozen=True)
class HashSplit(TrainTestSplit):
    """One repetition's split, training on hashes below `cut`. Duplicate ids go to the same set."""

    seed: int
    repetition: int
    cut: str = ""

    @property
    def draw(self) -> str:
        """SQL expression for the seeded hash that ranks a loan in this repetition."""
        return f"md5(concat('{self.seed}:{self.repetition}:', loan_id))"

    @property
    def is_train(self) -> str:
        """SQL predicate for loans whose hash is below the cutoff."""
        return f"({self.draw} < '{self.cut}')"


@dataclass(frozen=True)
class DateSplit(TrainTestSplit):
    """An out-of-time split: train on loans issued before `cutoff` and test on the rest."""

    cutoff: date

    @classmethod
    def of(cls, cases: DataFrame, cutoff: date) -> "DateSplit":
        """Build a split with its train and test counts, ignoring loans with a null `issue_d`."""
        train_predicate = cls(cutoff).is_train
        counts = aliased_columns(
            train_rows=f"count_if({train_predicate})",
            train_paid=f"count_if({train_predicate} AND paid = 1)",
            test_rows=f"count_if(NOT {train_predicate})",
            test_paid=f"count_if(NOT {train_predicate} AND paid = 1)",
        )
        return cls(cutoff, **cases.select(counts).first().asDict())

    @property
    def is_train(self) -> str:
        """SQL predicate for loans issued before the cutoff."""
        return f"(issue_d < DATE '{self.cutoff}')"


def generate_splits(
    cases: DataFrame,
    repetitions: int = 1,
    seed: int = SEED,
    train_share: float = TRAIN_FRACTION,
) -> list[HashSplit]:
    """Return one split per repetition, each with exactly `floor(train_share * n)` training rows."""
    if repetitions < 1 or not 0 < train_share < 1:
        raise ValueError(
            "need at least one repetition and a training share between 0 and 1"
        )
    splits = {
        repetition: HashSplit(seed, repetition)
        for repetition in range(1, repetitions + 1)
    }
    # The next prefix length to count for each repetition whose cutoff is unresolved.
    prefix_lengths = dict.fromkeys(splits, _DIGITS_PER_PASS)
    while prefix_lengths:
        prefix_counts = _count_prefixes(
            cases,
            [
                (splits[repetition], prefix_lengths[repetition])
                for repetition in prefix_lengths
            ],
        )
        prefix_lengths = {}
        for repetition, buckets in prefix_counts.items():
            splits[repetition], unresolved_count = _advance_cutoff(
                splits[repetition], buckets, train_share
            )
            if unresolved_count and len(splits[repetition].cut) < _HASH_DIGITS:
                use_full_hash = unresolved_count <= 16**_DIGITS_PER_PASS
                prefix_lengths[repetition] = (
                    _HASH_DIGITS
                    if use_full_hash
                    else len(splits[repetition].cut) + _DIGITS_PER_PASS
                )
    return list(splits.values())


def assign_train_test(rows: DataFrame, splits: list[HashSplit]) -> DataFrame:
    """Emit each row once per split, adding `repetition` and `side` ('train' or 'test')."""
    stack_args = ", ".join(
        f"{s.repetition}, if({s.is_train}, 'train', 'test')" for s in splits
    )
    return rows.selectExpr(
        f"stack({len(splits)}, {stack_args}) AS (repetition, side)", "*"
    )


def _count_prefixes(
    cases: DataFrame, pending_splits: list[tuple[HashSplit, int]]
) -> dict[int, list[Row]]:
    """Count rows per hash prefix extending each repetition's current cutoff, in prefix order."""
    stack_args = ", ".join(
        f"{split.repetition}, '{split.cut}', substr({split.draw}, 1, {prefix_length})"
        for split, prefix_length in pending_splits
    )
    counts = (
        cases.selectExpr(
            "paid",
            f"stack({len(pending_splits)}, {stack_args}) AS (number, cut, prefix)",
        )
        .filter("startswith(prefix, cut)")
        .groupBy("number", "prefix")
        .agg(*aliased_columns(rows="count(*)", paid="sum(paid)"))
    )
    buckets = {}
    for bucket in sorted(counts.collect()):
        buckets.setdefault(bucket.number, []).append(bucket)
    return buckets


def _advance_cutoff(
    split: HashSplit, buckets: list[Row], train_share: float
) -> tuple[HashSplit, int]:
    """Add whole buckets to the training set; return the updated split and unresolved row count."""
    if not split.cut:
        split = replace(
            split,
            test_rows=sum(bucket.rows for bucket in buckets),
            test_paid=sum(bucket.paid for bucket in buckets),
        )
    target_rows = math.floor(
        Fraction(str(train_share)) * (split.train_rows + split.test_rows)
    )
    remaining_rows = target_rows - split.train_rows
    rows = paid = 0
    for bucket in buckets:
        if rows + bucket.rows > remaining_rows:
            break
        rows += bucket.rows
        paid += bucket.paid
    updated_split = replace(
        split,
        cut=bucket.prefix,
        train_rows=split.train_rows + rows,
        train_paid=split.train_paid + paid,
        test_rows=split.test_rows - rows,
        test_paid=split.test_paid - paid,
    )
    return updated_split, bucket.rows if rows < remaining_rows else 0
