"""Data profiling reports for inspecting the modelling table before fitting."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from loantide.functions.sql import (
    array,
    with_expr_columns,
    identifier,
    literal,
    aliased_columns,
)
from loantide.models import ranks
from loantide.operators import loans as loan_ops
from loantide.operators.modelling import (
    any_missing_sql,
    get_available_predictors,
    with_context,
)
from loantide.runtime import cached, create_small_dataframe


def compute_loan_attrition(
    loans: DataFrame, states: DataFrame, context: DataFrame
) -> DataFrame:
    """Count the loans excluded by each filter, and the remaining complete cases, per cohort."""
    joined = with_context(loan_ops.with_features(loans), context)
    predictors = get_available_predictors(joined)
    outcome_expr = f"""
        CASE WHEN ({loan_ops.IS_FINISHED}) IS NOT TRUE THEN 'unfinished'
             WHEN issue_d IS NULL THEN 'no_issue_date'
             WHEN in_panel IS NULL THEN 'no_panel_month'
             WHEN {any_missing_sql(joined, [name for name in predictors if name != "tone"])}
                  THEN 'missing_predictor'
             WHEN {any_missing_sql(joined, predictors)} THEN 'missing_tone'
             ELSE 'complete' END"""
    counts_by_state = (
        with_expr_columns(joined, outcome=outcome_expr)
        .groupBy("cohort", "addr_state", "outcome")
        .count()
    )
    listed_states = states.selectExpr("state_code AS addr_state", "true AS listed")
    counts = (
        with_expr_columns(
            counts_by_state.join(listed_states, "addr_state", "left"),
            outcome="if(listed IS NULL AND outcome != 'unfinished', 'unlisted_state', outcome)",
        )
        .groupBy("cohort", "outcome")
        .agg(*aliased_columns(loan_count="sum(count)"))
    )
    return with_expr_columns(
        counts, share="loan_count / sum(loan_count) OVER (PARTITION BY cohort)"
    )


def profile_predictors(table: DataFrame) -> DataFrame:
    """Report null counts, cardinality, range and mean by label for each predictor.

    `sole_missing_rows` counts the loans for which it is the only missing predictor.
    """
    predictors = get_available_predictors(table)
    categorical_columns = _get_categorical_predictors(table, predictors)
    stack_args = ", ".join(
        (
            f"'{name}', {name}, NULL"
            if name in categorical_columns
            else f"'{name}', NULL, double({name})"
        )
        for name in predictors
    )
    unpivoted = with_expr_columns(
        table, gaps=" + ".join(f"int({name} IS NULL)" for name in predictors)
    ).selectExpr(
        "paid",
        "gaps",
        f"stack({len(predictors)}, {stack_args}) AS (predictor, level, x)",
    )
    profile = (
        with_expr_columns(unpivoted, missing="level IS NULL AND x IS NULL")
        .groupBy("predictor")
        .agg(
            *aliased_columns(
                present_rows="count_if(NOT missing)",
                missing_rows="count_if(missing)",
                sole_missing_rows="count_if(missing AND gaps = 1)",
                distinct_values="count(DISTINCT level)",
                min_value="min(x)",
                max_value="max(x)",
                mean_paid="avg(if(paid = 1, x, NULL))",
                mean_unpaid="avg(if(paid = 0, x, NULL))",
            )
        )
    )
    all_predictors = table.sparkSession.sql(
        f"SELECT explode({array(map(literal, predictors))}) predictor"
    )
    count_columns = [
        "present_rows",
        "missing_rows",
        "sole_missing_rows",
        "distinct_values",
    ]
    is_categorical = (
        f"array_contains({array(map(literal, categorical_columns))}, predictor)"
    )
    return with_expr_columns(
        all_predictors.join(profile, "predictor", "left").fillna(0, count_columns),
        distinct_values=f"if({is_categorical}, distinct_values, NULL)",
    )


def compute_predictor_quantiles(cases: DataFrame, num_bins: int = 32) -> DataFrame:
    """Compute quantiles that split each numeric predictor into `num_bins` bins of similar size."""
    predictors = get_available_predictors(cases)
    categorical_columns = _get_categorical_predictors(cases, predictors)
    numeric_columns = [name for name in predictors if name not in categorical_columns]
    features = array(f"double({identifier(name)})" for name in numeric_columns)
    with cached(cases.select(aliased_columns(features=features))) as features_df:
        histograms = ranks.stretches(features_df)
    quantiles = [
        (name, cut_no, histogram["high"][bucket_index], histogram["rows"].sum())
        for name, histogram in zip(numeric_columns, histograms, strict=False)
        for cut_no, bucket_index in enumerate(
            ranks.at_shares(histogram, np.arange(1, num_bins) / num_bins), 1
        )
    ]
    schema = "predictor string, cut_no int, cut_value double, row_count bigint"
    return create_small_dataframe(cases.sparkSession, quantiles, schema)


def aggregate_repayment_by_state_month(
    table: DataFrame,
    context_columns: Sequence[str] = ("tone", "unemp_l2", "hpi_d1_l2", "inc_l2"),
) -> DataFrame:
    """Aggregate repayment by state and issue month, with each group's shared `context_columns`."""
    return table.groupBy("state_code", "issue_d").agg(
        *aliased_columns(
            loan_count="count(*)",
            paid_count="sum(paid)",
            paid_rate="avg(paid)",
            amount="coalesce(sum(loan_amnt), 0)",
            charged_off_amount="coalesce(sum(if(paid = 0, loan_amnt, NULL)), 0)",
            **{name: f"max({identifier(name)})" for name in context_columns},
        )
    )


def _get_categorical_predictors(df: DataFrame, predictors: Sequence[str]) -> list[str]:
    return [
        name for name in predictors if isinstance(df.schema[name].dataType, StringType)
    ]
