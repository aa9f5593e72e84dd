"""Loan transformations: repayment label, derived features, field validation and news tone joins."""

from pyspark.sql import DataFrame

from loantide.functions.dates import month_key, next_month_key, parse_loan_date
from loantide.functions.numbers import finite, parse_percent, ratio
from loantide.functions.sql import array, with_expr_columns, literal, aliased_columns
from loantide.operators.tone import STATE_MONTH_KEYS
from loantide.runtime import broadcast_if_small

# Loan status values as they appear in the lender's source data.
REPAID = "Fully Paid"
CHARGED_OFF = "Charged Off"
CURRENT = "Current"

IS_FINISHED = f"loan_status IN ('{REPAID}', '{CHARGED_OFF}')"

PERCENT_FIELDS = ("int_rate", "revol_util")
DATE_FIELDS = ("issue_d", "earliest_cr_line", "last_pymnt_d", "next_pymnt_d")
NUMBER_FIELDS = (
    "loan_amnt",
    "installment",
    "annual_inc",
    "dti",
    "inq_last_6mths",
    "open_acc",
    "revol_bal",
    "total_acc",
)
FEATURE_COLUMNS = (
    "paid",
    "len_title",
    *PERCENT_FIELDS,
    *DATE_FIELDS,
    "len_cr_history",
    "lfrac_inc",
    "ifrac_inc",
)


def filter_finished_loans(loans: DataFrame) -> DataFrame:
    """Return loans with a known outcome, adding `paid` (1 if repaid, 0 if charged off)."""
    return with_expr_columns(
        loans.filter(IS_FINISHED), paid=f"int(loan_status = '{REPAID}')"
    )


def filter_current_loans(loans: DataFrame) -> DataFrame:
    """Return loans that are still being repaid on schedule."""
    return loans.filter(f"loan_status = '{CURRENT}'")


def with_features(loans: DataFrame) -> DataFrame:
    """Parse rates and dates in place, and add title length, credit history and income ratios.

    Unparseable and non-finite values become null; no rows are dropped.
    """
    parsed = with_expr_columns(
        loans,
        **{field: parse_percent(field) for field in PERCENT_FIELDS},
        **{field: parse_loan_date(field) for field in DATE_FIELDS},
        **{field: finite(field) for field in NUMBER_FIELDS},
    )
    return with_expr_columns(
        parsed,
        len_title="length(title)",
        len_cr_history="double(datediff(issue_d, earliest_cr_line))",
        lfrac_inc=ratio("loan_amnt", "annual_inc"),
        ifrac_inc=ratio("installment", "annual_inc"),
    )


def build_finished_features(loans: DataFrame) -> DataFrame:
    """Return only the keys, label and derived features of finished loans."""
    return with_features(filter_finished_loans(loans)).selectExpr(
        "loan_id", "cohort", "addr_state", *FEATURE_COLUMNS
    )


def find_invalid_fields(loans: DataFrame) -> DataFrame:
    """Return one row per loan and non-null field that `with_features` or the panel join can't use."""
    rules = (
        (PERCENT_FIELDS, parse_percent, "bad_percent"),
        (DATE_FIELDS, parse_loan_date, "bad_date"),
        (NUMBER_FIELDS, finite, "not_finite"),
    )
    error_clauses = {
        field: f"WHEN {parse(field)} IS NULL THEN '{reason}'"
        for fields, parse, reason in rules
        for field in fields
    }
    error_clauses[
        "issue_d"
    ] += f" WHEN day({parse_loan_date('issue_d')}) > 1 THEN 'mid_month'"
    error_clauses["annual_inc"] += " WHEN annual_inc = 0 THEN 'zero_income'"
    reasons = array(
        f"CASE WHEN {field} IS NULL THEN NULL {error_clauses[field]} END"
        for field in error_clauses
    )
    raw_values = array(
        "NULL" if field in NUMBER_FIELDS else field for field in error_clauses
    )
    exploded = loans.selectExpr("*", f"posexplode({reasons}) AS (field_no, reason)")
    return exploded.filter("reason IS NOT NULL").selectExpr(
        "loan_id",
        f"{array(map(literal, error_clauses))}[field_no] AS field_name",
        "reason",
        f"{raw_values}[field_no] AS raw_text",
    )


def with_state_month(loans: DataFrame) -> DataFrame:
    """Add `ym` and `state_code`, the join keys between parsed loans and monthly tone."""
    return with_expr_columns(loans, ym=month_key("issue_d"), state_code="addr_state")


def join_tone(loans: DataFrame, monthly_tone: DataFrame) -> DataFrame:
    """Full outer join parsed loans with monthly tone on state and issue month.

    `side` is 'loan' for unmatched loans, 'tone' for unmatched tone rows and 'both' for matches. A
    native full join would shuffle every loan by state and month, so this is implemented as a left
    join unioned with the unmatched tone rows.
    """
    tone = build_tone_lookup(monthly_tone)
    unmatched = tone_without_loans(with_state_month(loans), tone)
    return with_tone(loans, tone).unionByName(unmatched, allowMissingColumns=True)


def build_tone_lookup(monthly_tone: DataFrame) -> DataFrame:
    """Materialize the monthly tone lookup used by `with_tone` and `tone_without_loans`."""
    return broadcast_if_small(
        monthly_tone.selectExpr(*STATE_MONTH_KEYS, "tone", "'both' AS side")
    )


def with_tone(loans: DataFrame, tone: DataFrame) -> DataFrame:
    """Left join loans to the tone lookup, producing the 'loan' and 'both' rows of `join_tone`."""
    return (
        with_state_month(loans)
        .join(tone, STATE_MONTH_KEYS, "left")
        .fillna({"side": "loan"})
    )


def tone_without_loans(keyed_loans: DataFrame, tone: DataFrame) -> DataFrame:
    """Return tone rows with no matching loan. `keyed_loans` must have the state and month keys."""
    combined = tone.unionByName(
        keyed_loans.select(*STATE_MONTH_KEYS).distinct(), allowMissingColumns=True
    )
    match_status = combined.groupBy(*STATE_MONTH_KEYS).agg(
        *aliased_columns(tone="max(tone)", has_loans="any(side IS NULL)")
    )
    return match_status.filter("NOT has_loans").selectExpr(
        *STATE_MONTH_KEYS, "tone", "'tone' AS side"
    )


def with_prior_tone(loans: DataFrame, monthly_tone: DataFrame) -> DataFrame:
    """Add the tone of the issue month and the previous month, and the change between them.

    Only `prior_month_tone` was known at origination; the issue month's tone includes later news.
    """
    next_month = next_month_key("ym")
    both_months = monthly_tone.selectExpr(
        "state_code",
        f"stack(2, ym, tone, NULL, {next_month}, NULL, tone) AS (ym, same, prior)",
    )
    tone_lookup = both_months.groupBy(*STATE_MONTH_KEYS).max("same", "prior")
    tone_lookup = tone_lookup.toDF(
        *STATE_MONTH_KEYS, "same_month_tone", "prior_month_tone"
    )
    keyed_loans = with_state_month(loans)
    joined = keyed_loans.join(
        broadcast_if_small(tone_lookup), STATE_MONTH_KEYS, "left"
    ).drop(*STATE_MONTH_KEYS)
    return with_expr_columns(joined, tone_change="same_month_tone - prior_month_tone")
