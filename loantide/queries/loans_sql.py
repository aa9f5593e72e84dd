"""Independent DuckDB reference queries for the loan jobs."""

from loantide.queries.news_sql import MONTHLY_STATE_TONE
from loantide.queries.parsing_sql import (
    finite_or_null,
    parse_leading_decimal,
    parse_loan_date,
)

_USABLE_INCOME = f"nullif({finite_or_null('annual_inc')}, 0)"

FINISHED_LOAN_FEATURES = f"""
SELECT * EXCLUDE (loan_amnt, installment, income),
       (issue_d - earliest_cr_line)::DOUBLE AS len_cr_history,
       {finite_or_null("loan_amnt / income")} AS lfrac_inc,
       {finite_or_null("installment / income")} AS ifrac_inc
FROM (SELECT loan_id, cohort, addr_state, (loan_status = 'Fully Paid')::INT AS paid,
             length(title)::INT AS len_title,
             {parse_leading_decimal("int_rate", "%")} AS int_rate,
             {parse_leading_decimal("revol_util", "%")} AS revol_util,
             {parse_loan_date("issue_d")} AS issue_d,
             {parse_loan_date("earliest_cr_line")} AS earliest_cr_line,
             {parse_loan_date("last_pymnt_d")} AS last_pymnt_d,
             {parse_loan_date("next_pymnt_d")} AS next_pymnt_d,
             loan_amnt, installment, {_USABLE_INCOME} AS income
      FROM loans
      WHERE loan_status IN ('Fully Paid', 'Charged Off'))
"""

INVALID_LOAN_FIELDS = f"""
FROM (
    SELECT loan_id, field_name,
           if({parse_leading_decimal("raw_text", "%")} IS NULL, 'bad_percent', NULL) AS reason, raw_text
    FROM loans UNPIVOT (raw_text FOR field_name IN (int_rate, revol_util))
    UNION ALL
    SELECT loan_id, field_name,
           CASE WHEN {parse_loan_date("raw_text")} IS NULL THEN 'bad_date'
                WHEN field_name = 'issue_d' AND day({parse_loan_date("raw_text")}) > 1 THEN 'mid_month'
           END, raw_text
    FROM loans
    UNPIVOT (raw_text FOR field_name IN (issue_d, earliest_cr_line, last_pymnt_d, next_pymnt_d))
    UNION ALL
    SELECT loan_id, field_name,
           CASE WHEN NOT isfinite(x) THEN 'not_finite'
                WHEN field_name = 'annual_inc' AND x = 0 THEN 'zero_income' END, NULL
    FROM loans
    UNPIVOT (x FOR field_name IN (loan_amnt, installment, annual_inc, dti, inq_last_6mths,
                                  open_acc, revol_bal, total_acc))
)
WHERE reason IS NOT NULL
"""

LOANS_WITH_TONE = f"""
SELECT loan_id, ym, state_code, paid, tone,
       CASE WHEN loan_id IS NULL THEN 'tone' WHEN records IS NULL THEN 'loan'
            ELSE 'both' END AS side
FROM (SELECT loan_id, paid, strftime(issue_d, '%Y-%m') AS ym, addr_state AS state_code
      FROM ({FINISHED_LOAN_FEATURES}))
FULL JOIN ({MONTHLY_STATE_TONE}) USING (ym, state_code)
"""

LOANS_WITH_PRIOR_TONE = f"""
WITH monthly AS ({MONTHLY_STATE_TONE})
SELECT loan_id, addr_state, issue_d, same.tone AS same_month_tone, earlier.tone AS prior_month_tone,
       same.tone - earlier.tone AS tone_change
FROM ({FINISHED_LOAN_FEATURES})
LEFT JOIN monthly AS same ON same.state_code = addr_state AND same.ym = strftime(issue_d, '%Y-%m')
LEFT JOIN monthly AS earlier
       ON earlier.state_code = addr_state
      AND earlier.ym = strftime(issue_d - INTERVAL 1 MONTH, '%Y-%m')
"""
