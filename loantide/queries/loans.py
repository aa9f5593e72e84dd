"""Loan features, field validation and joins to state-level news tone."""

from pyspark.sql import DataFrame, SparkSession

from loantide.operators import loans
from loantide.queries.news import monthly_state_tone
from loantide.sources.tables import read_table


def finished_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished loans with their label, rates, dates, credit history and income ratios."""
    return loans.build_finished_features(read_table(spark, data_dir, "loans"))


def invalid_loan_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every loan field whose value would silently become null, with the reason."""
    return loans.find_invalid_fields(read_table(spark, data_dir, "loans"))


def loans_with_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of finished loans and monthly tone."""
    joined = loans.join_tone(
        finished_loan_features(spark, data_dir), monthly_state_tone(spark, data_dir)
    )
    return joined.select("loan_id", "ym", "state_code", "paid", "tone", "side")


def loans_with_prior_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished loan's issue-month tone and prior-month tone (free of look-ahead)."""
    finished_loans = finished_loan_features(spark, data_dir).select(
        "loan_id", "addr_state", "issue_d"
    )
    return loans.with_prior_tone(finished_loans, monthly_state_tone(spark, data_dir))
