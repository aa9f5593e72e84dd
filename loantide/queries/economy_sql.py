"""Independent DuckDB reference queries for the economy jobs."""

from loantide.queries.parsing_sql import finite_or_null, parse_loan_date

_FORWARD_FILL_COLUMNS = (
    "hpi hpi_d1_l2 hpi_d3_l2 hpi_l2 median_income inc_d1_l2 inc_d3_l2 inc_l2".split()
)


def _lags_sql(series_table: str) -> str:
    return f"""
    SELECT *, lag(obs_value, 2) OVER w AS level_l2,
           lag(obs_value, 2) OVER w - lag(obs_value, 3) OVER w AS d1_l2,
           lag(obs_value, 2) OVER w - lag(obs_value, 5) OVER w AS d3_l2
    FROM (SELECT series_id, obs_date, {finite_or_null("obs_value")} AS obs_value FROM {series_table})
    WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
    """


def _aligned_series_sql(series_table: str, regions_table: str, key: str) -> str:
    def measure_join_sql(series_id_expr: str, measure: str, prefix: str) -> str:
        return f"""FULL JOIN (
            SELECT {key}, obs_date, obs_value AS {measure}, d1_l2 AS {prefix}_d1_l2,
                   d3_l2 AS {prefix}_d3_l2, level_l2 AS {prefix}_l2
            FROM lagged JOIN {regions_table} ON series_id = {series_id_expr}) USING ({key}, obs_date)"""

    return f"""
    WITH lagged AS ({_lags_sql(series_table)})
    SELECT *
    FROM (SELECT {key},
                 unnest(generate_series(DATE '2007-01-01', DATE '2016-05-01', INTERVAL 1 MONTH))
                     ::DATE AS obs_date,
                 true AS on_calendar
          FROM {regions_table})
    {measure_join_sql(f"{key} || 'UR'", "unemp", "unemp")}
    {measure_join_sql(f"{key} || 'STHPI'", "hpi", "hpi")}
    {measure_join_sql(f"'MEHOINUS' || {key} || 'A672N'", "median_income", "inc")}
    """


def _panel_sql(series_table: str, regions_table: str, key: str) -> str:
    forward_fill_exprs = ", ".join(
        f"last({column} IGNORE NULLS) OVER w AS {column}"
        for column in _FORWARD_FILL_COLUMNS
    )
    return f"""
    SELECT {key}, obs_date AS month_start, unemp, unemp_d1_l2, unemp_d3_l2, unemp_l2, {forward_fill_exprs}
    FROM ({_aligned_series_sql(series_table, regions_table, key)})
    WINDOW w AS (PARTITION BY {key} ORDER BY obs_date)
    QUALIFY day(obs_date) = 1 AND year(obs_date) >= 2007
    """


MACRO_PANEL = _panel_sql("state_series", "study_states", "state_code")

SERIES_LAGS = _lags_sql("area_series")

ALIGNED_AREA_SERIES = f"""
SELECT area_code, obs_date, coalesce(on_calendar, false) AS on_calendar, unemp, hpi, median_income
FROM ({_aligned_series_sql("area_series", "study_areas", "area_code")})
"""

AREA_MACRO_PANEL = f"""
SELECT area_code, month_start, state_code, panel.* EXCLUDE (area_code, month_start)
FROM ({_panel_sql("area_series", "study_areas", "area_code")}) AS panel
JOIN study_areas USING (area_code)
"""

MERGED_SERIES = f"""
SELECT series_id, obs_date,
       {finite_or_null("if(fetches IS NULL, staged.obs_value, latest.obs_value)")} AS obs_value,
       coalesce(fetches, 0) AS fetches,
       CASE WHEN latest.series_id IS NULL THEN 'kept' WHEN staged.series_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM area_series AS staged
FULL JOIN (SELECT series_id, obs_date, first(obs_value ORDER BY fetched_at DESC) AS obs_value,
                  count(DISTINCT fetched_at) AS fetches
           FROM series_revisions
           GROUP BY ALL) AS latest USING (series_id, obs_date)
"""

CHANGED_PANEL_ROWS = f"""
WITH merged AS ({MERGED_SERIES}),
     saved AS ({_panel_sql("area_series", "study_areas", "area_code")}),
     rebuilt AS ({_panel_sql("merged", "study_areas", "area_code")})
SELECT area_code, month_start, if(saved.area_code IS NULL, 'inserted', 'updated') AS merge_action,
       changed.* EXCLUDE (area_code, month_start)
FROM (FROM rebuilt EXCEPT FROM saved) AS changed
LEFT JOIN saved USING (area_code, month_start)
"""

STATE_SERIES_COVERAGE = """
WITH wanted AS (
    SELECT state_code, unnest(['unemp', 'hpi', 'median_income']) AS measure,
           unnest([state_code || 'UR', state_code || 'STHPI', 'MEHOINUS' || state_code || 'A672N'])
               AS series_id,
           unnest([1, 3, 12]) AS step
    FROM study_states
), found AS (
    SELECT state_code, measure, series_id, step, count(obs_date) AS observations,
           count(obs_date) FILTER (NOT coalesce(isfinite(obs_value), false)) AS missing_values,
           count(*) FILTER (day(obs_date) > 1) AS mid_month,
           min(obs_date) AS first_date, max(obs_date) AS last_date, list(obs_date) AS dates
    FROM wanted LEFT JOIN state_series USING (series_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (step, dates),
       coalesce(len([d FOR d IN generate_series(first_date, last_date, INTERVAL 1 DAY)
                     IF day(d) = 1 AND (month(d) - 1) % step = 0
                        AND NOT list_contains(dates, d::DATE)]), 0) AS gaps
FROM found
"""

LOANS_ASOF_ECONOMY = f"""
WITH known AS (FROM state_series WHERE isfinite(obs_value)),
     dated AS (SELECT loan_id, addr_state, state_code AS code, {parse_loan_date("issue_d")} AS issued
               FROM loans LEFT JOIN study_states ON addr_state = state_code)
SELECT loan_id, addr_state, issued AS issue_d,
       u.obs_value AS unemp, u.obs_date AS unemp_date,
       h.obs_value AS hpi, h.obs_date AS hpi_date,
       i.obs_value AS median_income, i.obs_date AS income_date
FROM dated
ASOF LEFT JOIN known AS u ON u.series_id = code || 'UR' AND issued >= u.obs_date
ASOF LEFT JOIN known AS h ON h.series_id = code || 'STHPI' AND issued >= h.obs_date
ASOF LEFT JOIN known AS i ON i.series_id = 'MEHOINUS' || code || 'A672N' AND issued >= i.obs_date
"""
