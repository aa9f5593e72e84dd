"""Independent DuckDB reference queries for the baseline evaluation metrics."""

from loantide.queries.loans_sql import FINISHED_LOAN_FEATURES
from loantide.queries.modelling_sql import HOLDOUT_SIDES

HARD_LABEL_AUC = """
SELECT *, tp / nullif(tp + fn, 0) AS tpr, tn / nullif(tn + fp, 0) AS tnr, (tpr + tnr) / 2 AS auc
FROM (SELECT cohort,
             count(*) FILTER (repaid AND good) AS tp, count(*) FILTER (repaid AND NOT good) AS fn,
             count(*) FILTER (NOT repaid AND NOT good) AS tn,
             count(*) FILTER (NOT repaid AND good) AS fp
      FROM (SELECT cohort, loan_status = 'Fully Paid' AS repaid, grade IN ('A', 'B', 'C') AS good
            FROM loans
            WHERE loan_status IN ('Fully Paid', 'Charged Off') AND grade IS NOT NULL)
      GROUP BY cohort)
"""


def _rank_sum_auc_sql(score: str) -> str:
    return f"""
    SELECT '{score}' AS score_name, count(*) FILTER (paid = 1) AS paid_rows,
           count(*) FILTER (paid = 0) AS unpaid_rows,
           (sum(paid * mid_rank) - paid_rows * (paid_rows + 1) / 2)
               / nullif(paid_rows * unpaid_rows, 0) AS auc
    FROM (SELECT paid, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
          FROM finished
          WHERE {score} IS NOT NULL
          WINDOW w AS (ORDER BY {score}))
    """


_SCORE_COLUMNS = ("int_rate", "revol_util", "lfrac_inc", "ifrac_inc", "len_cr_history")

RANKING_AUC = f"""
WITH finished AS MATERIALIZED ({FINISHED_LOAN_FEATURES})
{" UNION ALL ".join(map(_rank_sum_auc_sql, _SCORE_COLUMNS))}
"""

RULE_LEADERBOARD = f"""
WITH cutoffs AS (SELECT chr(65 + n::INT // 5) || (1 + n % 5) AS cutoff FROM range(35) AS r(n)),
scores AS (
    SELECT cutoff, repetition,
           (avg((sub_grade <= cutoff)::INT) FILTER (paid = 1)
            + avg((sub_grade > cutoff)::INT) FILTER (paid = 0)) / 2 AS score
    FROM (SELECT *, unnest((SELECT list(cutoff) FROM cutoffs)) AS cutoff
          FROM ({HOLDOUT_SIDES})
          WHERE side = 'test')
    GROUP BY ALL
), board AS (
    SELECT cutoff, count(score)::INT AS repetitions,
           floor(avg(score) * 1e5 + 0.5000001) / 1e5 AS auc
    FROM cutoffs LEFT JOIN scores USING (cutoff)
    GROUP BY cutoff
)
SELECT *, place = 1 AND auc IS NOT NULL AS is_winner
FROM (SELECT *, (row_number() OVER (ORDER BY auc DESC NULLS LAST, cutoff))::INT AS place FROM board)
"""
