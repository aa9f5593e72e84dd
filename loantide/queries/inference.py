"""Logistic regression of loan repayment and related hypothesis tests."""

from pyspark.sql import DataFrame, SparkSession

from loantide.models import inference
from loantide.models.design import Design
from loantide.operators.modelling import get_available_predictors, with_lagged_tone
from loantide.queries.modelling import build_design, modelling_table_without_tone
from loantide.queries.news import monthly_state_tone


def logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate borrower, economic and news coefficients, with tests and confidence intervals."""
    return inference.fit_logit(build_design(spark, data_dir)).coefficients()


def logit_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression's goodness-of-fit statistics and the number of excluded loans."""
    return inference.fit_logit(build_design(spark, data_dir)).fit_stats()


def logit_without_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression without tone, including loans issued before the news period."""
    return inference.fit_logit(
        build_design(spark, data_dir, tone_month=None)
    ).coefficients()


def logit_with_prior_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression with tone from the month before issue, avoiding look-ahead bias."""
    return inference.fit_logit(
        build_design(spark, data_dir, tone_month="prior")
    ).coefficients()


def screen_features(
    spark: SparkSession, data_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Report which predictors are significant at level `alpha` in the full regression."""
    return inference.fit_logit(build_design(spark, data_dir)).screen(alpha)


def single_predictor_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a univariate regression for each predictor, for exploratory analysis."""
    return inference.single_predictor_fits(build_design(spark, data_dir))


def predictor_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether adding economic and then news predictors improves the borrower-only model."""
    return inference.nested_tests(build_design(spark, data_dir))


def lagged_tone_tests(
    spark: SparkSession, data_dir: str, max_lag: int = 6
) -> DataFrame:
    """Test whether each additional monthly tone lag improves the fit, up to `max_lag` months.

    All regressions use the same sample (loans with every lag) and exclude the issue month's tone.
    """
    lags = {f"tone_lag_{lag}": lag for lag in range(1, max_lag + 1)}
    table = modelling_table_without_tone(spark, data_dir)
    lagged = with_lagged_tone(table, monthly_state_tone(spark, data_dir), lags)
    return inference.lag_tests(
        Design.of(lagged, [*get_available_predictors(table), *lags]), list(lags)
    )
