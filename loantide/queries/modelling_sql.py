"""Independent DuckDB SQL reference queries for the modelling table and its reports."""

from loantide.queries.economy_sql import MACRO_PANEL
from loantide.queries.loans_sql import FINISHED_LOAN_FEATURES
from loantide.queries.news_sql import MONTHLY_STATE_TONE
from loantide.queries.parsing_sql import finite_or_null
from loantide.scope import PREDICTORS

_CATEGORICAL_PREDICTORS = ("term", "sub_grade")
_MISSING_PREDICTOR_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in PREDICTORS)

MODELLING_TABLE_WITHOUT_TONE = f"""
SELECT loan_id, state_code, f.issue_d, paid, term, len_title, {finite_or_null("loan_amnt")} AS loan_amnt,
       lfrac_inc, ifrac_inc, {finite_or_null("dti")} AS dti, len_cr_history,
       {finite_or_null("inq_last_6mths")} AS inq_last_6mths, {finite_or_null("revol_bal")} AS revol_bal,
       f.revol_util, {finite_or_null("total_acc")} AS total_acc, {finite_or_null("open_acc")} AS open_acc,
       sub_grade, unemp_d1_l2, unemp_l2, hpi_d1_l2, hpi_l2, inc_l2,
       {finite_or_null("annual_inc / nullif(inc_l2, 0)")} AS ratio
FROM ({FINISHED_LOAN_FEATURES}) AS f
JOIN loans USING (loan_id)
JOIN ({MACRO_PANEL}) ON f.addr_state = state_code AND f.issue_d = month_start
"""

MODELLING_TABLE = f"""
SELECT m.*, tone
FROM ({MODELLING_TABLE_WITHOUT_TONE}) AS m
LEFT JOIN ({MONTHLY_STATE_TONE}) AS t
       ON m.state_code = t.state_code AND ym = strftime(issue_d, '%Y-%m')
"""

COMPLETE_CASES = f"""
SELECT loan_id, paid, {", ".join(PREDICTORS)} FROM ({MODELLING_TABLE}) WHERE {_MISSING_PREDICTOR_COUNT} = 0
"""


def _unpivot_predictors_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT loan_id, paid, {index} AS place, '{name}' AS predictor,
                   {name if name in _CATEGORICAL_PREDICTORS else "NULL"}::VARCHAR AS level,
                   {"1" if name in _CATEGORICAL_PREDICTORS else name}::DOUBLE AS x
            FROM {table}""" for index, name in enumerate(PREDICTORS)
    )


DESIGN_MATRIX = f"""
WITH cases AS MATERIALIZED ({COMPLETE_CASES}),
     cells AS (FROM ({_unpivot_predictors_sql("cases")})
               QUALIFY level IS NULL OR level > min(level) OVER (PARTITION BY predictor))
SELECT loan_id, concat_ws('=', predictor, level) AS feature,
       (dense_rank() OVER (ORDER BY place, level))::INT AS feature_no, x, paid
FROM cells
UNION ALL
SELECT loan_id, 'intercept', 0, 1, paid FROM cases
"""

HOLDOUT_SIDES = f"""
SELECT *, if(row_number() OVER (PARTITION BY repetition
                                ORDER BY md5(concat('42:', repetition, ':', loan_id)), loan_id)
             <= 9 * count(*) OVER (PARTITION BY repetition) // 10, 'train', 'test') AS side
FROM (SELECT *, unnest([1, 2, 3]) AS repetition FROM ({COMPLETE_CASES}))
"""

HOLDOUT_SPLIT = f"SELECT repetition, loan_id, side, paid FROM ({HOLDOUT_SIDES})"

LOAN_ATTRITION = f"""
SELECT cohort, outcome, count(*) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
FROM (SELECT loans.cohort,
             CASE WHEN f.loan_id IS NULL THEN 'unfinished'
                  WHEN s.state_code IS NULL THEN 'unlisted_state'
                  WHEN f.issue_d IS NULL THEN 'no_issue_date'
                  WHEN m.loan_id IS NULL THEN 'no_panel_month'
                  WHEN gaps > (tone IS NULL)::INT THEN 'missing_predictor'
                  WHEN tone IS NULL THEN 'missing_tone'
                  ELSE 'complete' END AS outcome
      FROM loans
      LEFT JOIN study_states AS s ON s.state_code = loans.addr_state
      LEFT JOIN ({FINISHED_LOAN_FEATURES}) AS f USING (loan_id)
      LEFT JOIN (SELECT loan_id, tone, {_MISSING_PREDICTOR_COUNT} AS gaps FROM ({MODELLING_TABLE})) AS m
           USING (loan_id))
GROUP BY cohort, outcome
"""


def _predictor_profile_sql(name: str) -> str:
    numeric_expr = (
        "NULL::DOUBLE" if name in _CATEGORICAL_PREDICTORS else f"{name}::DOUBLE"
    )
    return f"""
    SELECT '{name}' AS predictor, count({name}) AS present_rows,
           count(*) - count({name}) AS missing_rows,
           count(*) FILTER ({name} IS NULL AND gaps = 1) AS sole_missing_rows,
           {f"count(DISTINCT {name})" if name in _CATEGORICAL_PREDICTORS else "NULL"} AS distinct_values,
           min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
           avg({numeric_expr}) FILTER (paid = 1) AS mean_paid,
           avg({numeric_expr}) FILTER (paid = 0) AS mean_unpaid
    FROM modelled
    """


PREDICTOR_PROFILE = f"""
WITH modelled AS MATERIALIZED (SELECT *, {_MISSING_PREDICTOR_COUNT} AS gaps FROM ({MODELLING_TABLE}))
{" UNION ALL ".join(map(_predictor_profile_sql, PREDICTORS))}
"""

REPAYMENT_BY_STATE_MONTH = f"""
SELECT state_code, issue_d, count(*) AS loan_count, sum(paid)::BIGINT AS paid_count,
       sum(paid) / count(*) AS paid_rate, sum(coalesce(loan_amnt, 0)) AS amount,
       sum(coalesce(loan_amnt, 0) * (1 - paid)) AS charged_off_amount,
       tone, unemp_l2, hpi_d1_l2, inc_l2
FROM ({MODELLING_TABLE})
GROUP BY ALL
"""
