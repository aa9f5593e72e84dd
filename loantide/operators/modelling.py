"""The modelling table: loans joined to economic data and news tone on state and issue month."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType

from loantide.functions.dates import month_key
from loantide.functions.numbers import finite, ratio
from loantide.functions.sql import (
    array,
    with_pushdown_barrier,
    with_expr_columns,
    identifier,
    aliased_columns,
)
from loantide.operators.tone import STATE_MONTH_KEYS
from loantide.runtime import broadcast_if_small
from loantide.scope import PREDICTORS


def build_state_month_context(
    panel: DataFrame, monthly_tone: DataFrame | None = None
) -> DataFrame:
    """Build a lookup table of the predictors shared by all loans in a state and issue month.

    It has one row per panel row regardless of loan count, so it is normally broadcast, which avoids
    shuffling the loans. The `tone` column is omitted if `monthly_tone` is None.
    """
    context = panel
    if monthly_tone is not None:
        # A shuffle join lets the panel be built while the news is still being scanned.
        keyed_panel = with_expr_columns(panel, ym=month_key("month_start"))
        context = keyed_panel.join(monthly_tone.hint("merge"), STATE_MONTH_KEYS, "left")
    predictor_exprs = [
        f"{finite(name)} AS {name}" for name in get_available_predictors(context)
    ]
    return broadcast_if_small(
        context.selectExpr(
            "state_code AS addr_state",
            "month_start AS issue_d",
            "true AS in_panel",
            *predictor_exprs,
        )
    )


def with_context(loans: DataFrame, context: DataFrame) -> DataFrame:
    """Left join parsed loans to the state-month predictors and add relative income.

    `in_panel` is null for a loan whose state and issue date match no panel row.
    """
    joined = with_pushdown_barrier(loans, "issue_d").join(
        context, ["addr_state", "issue_d"], "left"
    )
    return with_expr_columns(joined, ratio=ratio("annual_inc", "inc_l2"))


def modelling_table(labelled_loans: DataFrame, context: DataFrame) -> DataFrame:
    """Return the label and predictors of finished, parsed loans that match a panel row.

    `tone` is included if either input has that column. Also supports streaming DataFrames.
    """
    joined = with_context(labelled_loans, context).filter("in_panel")
    return joined.selectExpr(
        "loan_id",
        "addr_state AS state_code",
        "issue_d",
        "paid",
        *get_available_predictors(joined),
    )


def with_lagged_tone(
    table: DataFrame, monthly_tone: DataFrame, lags: Mapping[str, int]
) -> DataFrame:
    """Add lagged state tone columns. `lags` maps column names to calendar months before issue."""
    explode_expr = f"explode({array(map(str, lags.values()))}) AS lag"
    lagged_tone = (
        monthly_tone.selectExpr("*", explode_expr)
        .groupBy("state_code", *aliased_columns(issue_d="add_months(date(ym), lag)"))
        .agg(
            *aliased_columns(
                **{
                    name: f"max(if(lag = {lag}, tone, NULL))"
                    for name, lag in lags.items()
                }
            )
        )
    )
    return table.join(
        broadcast_if_small(lagged_tone), ["state_code", "issue_d"], "left"
    )


def ensure_tone_column(table: DataFrame) -> DataFrame:
    """Add a null `tone` column to a table built without news, for consumers that require it."""
    return (
        table
        if "tone" in table.columns
        else with_expr_columns(table, tone="double(NULL)")
    )


def get_available_predictors(df: DataFrame) -> tuple[str, ...]:
    """Return the study's predictors that are present in `df`, in model order."""
    columns = set(df.columns)
    return tuple(name for name in PREDICTORS if name in columns)


def any_missing_sql(df: DataFrame, predictors: Sequence[str]) -> str:
    """Return a SQL predicate for rows where any predictor is null, NaN or infinite."""
    exprs = [
        (
            finite(identifier(name))
            if isinstance(df.schema[name].dataType, FractionalType)
            else identifier(name)
        )
        for name in predictors
    ]
    return f"({' OR '.join(f'{expr} IS NULL' for expr in exprs)})"


def select_complete_cases(
    table: DataFrame,
    predictors: Sequence[str] | None = None,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return loans with no missing values in `predictors` (default: all available).

    The output contains `loan_id`, `paid`, `passthrough_columns` and the predictors.
    """
    predictors = predictors or get_available_predictors(table)
    flagged = with_pushdown_barrier(
        with_expr_columns(table, incomplete=any_missing_sql(table, predictors)),
        "incomplete",
    )
    complete = flagged.filter("NOT incomplete")
    return complete.selectExpr(
        "loan_id", "paid", *map(identifier, [*passthrough_columns, *predictors])
    )
