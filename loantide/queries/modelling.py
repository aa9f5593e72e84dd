"""Queries for the modelling table, design matrix, holdout splits and profiling reports."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from loantide.models import holdout
from loantide.models.design import Design
from loantide.operators import economy, modelling, profiling, tone
from loantide.plans.ingest import build_loan_stage
from loantide.queries.economy import read_series_and_states
from loantide.queries.news import read_news_and_states
from loantide.runtime import materialize
from loantide.scope import PREDICTORS, SEED
from loantide.sources.tables import read_table

# Month of news tone to join to a loan: the issue month (as in the study), the prior month, or none.
ToneMonth = Literal["issue", "prior"] | None


def state_month_context(
    spark: SparkSession, data_dir: str, tone_month: ToneMonth = "issue"
) -> DataFrame:
    """Return economic indicators and news tone by state and month, for joining to loans."""
    panel = economy.build_macro_panel(*read_series_and_states(spark, data_dir))
    if tone_month is None:
        return modelling.build_state_month_context(panel)
    monthly_tone = tone.monthly_tone(
        tone.compute_daily_tone(*read_news_and_states(spark, data_dir))
    )
    if tone_month == "prior":
        monthly_tone = tone.shift_to_next_month(monthly_tone)
    return modelling.build_state_month_context(panel, monthly_tone)


def modelling_table(
    spark: SparkSession, data_dir: str, tone_month: ToneMonth = "issue"
) -> DataFrame:
    """Join finished loans to state economic indicators and news tone, as input for all models."""
    loans = build_loan_stage(read_table(spark, data_dir, "loans"))
    return modelling.modelling_table(
        loans, state_month_context(spark, data_dir, tone_month)
    )


def modelling_table_without_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table with only the borrower and economic predictors.

    `build_loan_stage` and `Study` use this form automatically when daily tone is missing or empty.
    """
    return modelling_table(spark, data_dir, tone_month=None)


def complete_cases(
    spark: SparkSession, data_dir: str, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Return the label and predictors for loans with no missing values in those columns."""
    return modelling.select_complete_cases(modelling_table(spark, data_dir), predictors)


def build_design(
    spark: SparkSession, data_dir: str, tone_month: ToneMonth = "issue"
) -> Design:
    """Materialize the complete cases and encode them for model fitting."""
    return Design.of(modelling_table(spark, data_dir, tone_month))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete cases in long format: intercept, unscaled numerics and dummies."""
    design = build_design(spark, data_dir)
    return design.encoding.long_form(design.cases)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    repetitions: int = 3,
    seed: int = SEED,
    train_share: float = holdout.TRAIN_FRACTION,
) -> DataFrame:
    """Assign each complete case to 'train' or 'test' for every repetition."""
    labels = materialize(complete_cases(spark, data_dir).select("loan_id", "paid"))
    splits = holdout.generate_splits(labels, repetitions, seed, train_share)
    return holdout.assign_train_test(labels, splits).select(
        "repetition", "loan_id", "side", "paid"
    )


def loan_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans that each filter excludes before modelling, by cohort."""
    return profiling.compute_loan_attrition(
        read_table(spark, data_dir, "loans"),
        read_table(spark, data_dir, "study_states"),
        state_month_context(spark, data_dir),
    )


def predictor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each predictor: null count, loans missing only that predictor, range and means."""
    return profiling.profile_predictors(modelling_table(spark, data_dir))


def predictor_quantiles(
    spark: SparkSession, data_dir: str, num_bins: int = 32
) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries for each numeric predictor."""
    return profiling.compute_predictor_quantiles(
        complete_cases(spark, data_dir), num_bins
    )


def repayment_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repayment rate, economic indicators and news tone by state and issue month."""
    return profiling.aggregate_repayment_by_state_month(
        modelling_table(spark, data_dir)
    )
