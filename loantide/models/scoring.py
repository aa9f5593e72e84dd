"""Score outstanding loans with a fitted model."""

from pyspark.sql import DataFrame

from loantide.functions.sql import with_expr_columns
from loantide.models.design import Encoding
from loantide.models.linear import LogisticModel
from loantide.operators.loans import with_features
from loantide.operators.modelling import any_missing_sql, with_context


def score_loans(
    loans: DataFrame,
    context: DataFrame,
    encoding: Encoding,
    model: LogisticModel | None,
) -> DataFrame:
    """Return each raw loan's repayment `probability`, with a `status` explaining unscored loans.

    If `model` is None, statuses are still computed and every probability is null.
    """
    enriched = with_context(with_features(loans), context)
    status_expr = f"""
        CASE WHEN in_panel IS NULL THEN 'no_panel_month'
             WHEN {any_missing_sql(enriched, encoding.predictors)} THEN 'missing_predictor'
             WHEN NOT {encoding.knows_levels()} THEN 'unseen_level'
             ELSE 'scored' END"""
    with_status = with_expr_columns(
        enriched, status=status_expr, probability="double(NULL)"
    )
    scored = (
        with_status if model is None else model.transform(encoding.encode(with_status))
    )
    return scored.selectExpr(
        "loan_id", "status", "if(status = 'scored', probability, NULL) AS probability"
    )
