"""Rule-based baselines using the lender's own grades, which a trained model must outperform."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loantide.functions.numbers import round_half_up
from loantide.functions.sql import array, with_expr_columns, literal, aliased_columns
from loantide.models.holdout import HashSplit, assign_train_test
from loantide.models.metrics import hard_label_auc
from loantide.runtime import broadcast_if_small, materialize_with_metrics

GOOD_GRADES = ("A", "B", "C")
SUB_GRADES = tuple(f"{grade}{step}" for grade in "ABCDEFG" for step in range(1, 6))


@dataclass(frozen=True)
class LevelRateModel:
    """Fitted baseline holding the category levels with a repayment rate below the overall rate."""

    column: str
    weak_levels: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `predicted`: 0 for levels in `weak_levels`, otherwise 1, including unseen levels."""
        return df.join(self.weak_levels, self.column, "left").fillna({"predicted": 1})


@dataclass(frozen=True)
class LevelRate:
    """Predicts repayment when a category level's repayment rate is at least the overall rate."""

    column: str = "sub_grade"

    def fit(self, train_df: DataFrame) -> LevelRateModel:
        """Find below-average levels, cross-multiplying counts so that rates compare exactly."""
        counts_df, totals = materialize_with_metrics(
            train_df.groupBy(self.column).agg(
                *aliased_columns(loans="count(*)", repaid="sum(paid)")
            ),
            loans="coalesce(sum(loans), 0)",
            repaid="coalesce(sum(repaid), 0)",
        )
        weak_levels_df = counts_df.filter(
            f"repaid * {totals['loans']}BD < loans * {totals['repaid']}BD"
        )
        weak_levels_df = with_expr_columns(
            weak_levels_df.select(self.column), predicted="0"
        )
        return LevelRateModel(self.column, broadcast_if_small(weak_levels_df))


def predict_by_grade(
    labeled_df: DataFrame, good_grades: Sequence[str] = GOOD_GRADES
) -> DataFrame:
    """Drop ungraded loans and add `predicted`: 1 if the grade is in `good_grades`, otherwise 0."""
    is_good = f"array_contains({array(map(literal, good_grades))}, grade)"
    return with_expr_columns(
        labeled_df.filter("grade IS NOT NULL"), predicted=f"int({is_good})"
    )


def rank_cutoffs(
    loans_df: DataFrame, splits: list[HashSplit], cutoffs: Sequence[str] = SUB_GRADES
) -> DataFrame:
    """Rank sub-grade cutoffs by mean test AUC across the splits.

    Each cutoff predicts repayment where `sub_grade <= cutoff`. Loans are pre-aggregated by
    sub-grade, so cutoffs are evaluated on counts rather than on individual loans.
    """
    cutoff_expr = f"explode({array(map(literal, cutoffs))}) AS cutoff"
    test_df = assign_train_test(loans_df, splits).filter("side = 'test'")
    counts_df = (
        test_df.groupBy("repetition", "sub_grade", "paid")
        .count()
        .selectExpr("*", cutoff_expr)
    )
    scores_df = hard_label_auc(
        with_expr_columns(counts_df, predicted="int(sub_grade <= cutoff)"),
        ["cutoff", "repetition"],
        "count",
    )
    all_cutoffs_df = loans_df.sparkSession.sql(f"SELECT {cutoff_expr}")
    leaderboard_df = (
        scores_df.unionByName(all_cutoffs_df, allowMissingColumns=True)
        .groupBy("cutoff")
        .agg(
            *aliased_columns(
                repetitions="int(count(auc))", auc=round_half_up("avg(auc)", 5)
            )
        )
    )
    ranked_df = with_expr_columns(
        leaderboard_df, place="row_number() OVER (ORDER BY auc DESC NULLS LAST, cutoff)"
    )
    return with_expr_columns(ranked_df, is_winner="place = 1 AND auc IS NOT NULL")
