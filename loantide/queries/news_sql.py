"""Independent DuckDB SQL reference queries for the news jobs."""

from loantide.queries.parsing_sql import parse_leading_decimal

_IN_PERIOD = "file_date BETWEEN DATE '2013-04-01' AND DATE '2016-05-08'"

STUDY_DAYS = """
SELECT day::DATE AS file_date
FROM generate_series(DATE '2013-04-01', DATE '2016-05-08', INTERVAL 1 DAY) AS days(day)
"""

US_NEWS_SLOTS = f"""
SELECT record_id, file_date, {parse_leading_decimal("tone", ",")} AS score,
       t[3] AS country_1, t[9] AS country_2, t[15] AS country_3,
       right(t[4], 2) AS region_1, right(t[10], 2) AS region_2, right(t[16], 2) AS region_3
FROM (SELECT *, string_split(locations, '#') AS t FROM news_records)
WHERE 'US' IN (t[3], t[9], t[15])
"""

STATE_MENTIONS = f"""
SELECT record_id, file_date, state_code, score,
       CASE state_code WHEN region_1 THEN 1 WHEN region_2 THEN 2 ELSE 3 END AS first_slot,
       coalesce(region_1 = state_code AND country_1 = 'US'
             OR region_2 = state_code AND country_2 = 'US'
             OR region_3 = state_code AND country_3 = 'US', false) AS same_slot
FROM ({US_NEWS_SLOTS}) JOIN study_states ON state_code IN (region_1, region_2, region_3)
"""


def scored_mentions_sql(relation: str) -> str:
    """Build SQL for one row per scored record and mentioned state within the study period."""
    return f"""
    SELECT *
    FROM (SELECT *, string_split(locations, '#') AS t, {parse_leading_decimal("tone", ",")} AS score
          FROM {relation})
    JOIN study_states ON state_code IN (right(t[4], 2), right(t[10], 2), right(t[16], 2))
    WHERE 'US' IN (t[3], t[9], t[15]) AND score IS NOT NULL AND {_IN_PERIOD}
    """


def daily_tone_sql(relation: str) -> str:
    """Build SQL for the mean tone of every state and study day from the records in `relation`."""
    return f"""
    SELECT file_date, state_code, count(score) AS records, avg(score) AS tone
    FROM (SELECT file_date, unnest((SELECT list(state_code) FROM study_states)) AS state_code
          FROM ({STUDY_DAYS}))
    LEFT JOIN ({scored_mentions_sql(relation)}) USING (file_date, state_code)
    GROUP BY ALL
    """


DAILY_STATE_TONE = daily_tone_sql("news_records")

MONTHLY_STATE_TONE = f"""
SELECT strftime(file_date, '%Y-%m') AS ym, state_code, count(tone) AS days_with_tone,
       sum(records)::BIGINT AS records, avg(tone) AS tone
FROM ({DAILY_STATE_TONE})
GROUP BY ALL
"""

DAILY_TONE_ALL_LOCATIONS = f"""
SELECT file_date, state_code, count(*) AS records, avg(score) AS tone
FROM (SELECT file_date, {parse_leading_decimal("tone", ",")} AS score,
             unnest(list_distinct([right(string_split(block, '#')[4], 2)
                                   FOR block IN string_split(locations, ';')
                                   IF string_split(block, '#')[3] = 'US'])) AS state_code
      FROM news_records)
JOIN study_states USING (state_code)
WHERE score IS NOT NULL AND {_IN_PERIOD}
GROUP BY ALL
"""

TONE_WEIGHTING_COMPARISON = f"""
SELECT ym, state_code, records, articles, tone, pooled_tone, article_tone
FROM (SELECT strftime(file_date, '%Y-%m') AS ym, state_code,
             coalesce(sum(numarts) FILTER (numarts > 0), 0)::BIGINT AS articles,
             avg(score) AS pooled_tone,
             sum(numarts * score) FILTER (numarts > 0) / sum(numarts) FILTER (numarts > 0)
                 AS article_tone
      FROM ({scored_mentions_sql("news_records")})
      GROUP BY ALL)
JOIN ({MONTHLY_STATE_TONE}) USING (ym, state_code)
"""

TONE_MAP_ROWS = f"""
SELECT strftime(file_date, '%Y%m%d') AS day_key, state_code, file_date::VARCHAR AS iso_date,
       strftime(file_date, '%Y-%m') AS ym, tone,
       (count(*) OVER (PARTITION BY file_date))::INT AS map_size,
       row_number() OVER (ORDER BY file_date, state_code) AS row_no
FROM ({DAILY_STATE_TONE})
"""

UPSERTED_DAILY_TONE = f"""
SELECT file_date, state_code, count(*) AS records, avg(score) AS tone,
       CASE WHEN min(arrived_at) >= TIMESTAMP '2014-11-15' THEN 'inserted'
            WHEN max(arrived_at) < TIMESTAMP '2014-11-15' THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM ({scored_mentions_sql("news_records")})
GROUP BY file_date, state_code
"""

CLASSIFIED_NEWS_LINES = rf"""
WITH split AS (
    SELECT *, try_strptime(file_name[:8], '%Y%m%d')::DATE AS file_date,
           string_split(line_text, chr(9)) AS fields,
           string_split(first(line_text) OVER (PARTITION BY file_name ORDER BY line_no),
                        chr(9))[:11] AS names
    FROM news_lines
    WHERE regexp_full_match(file_name, '\d{{8}}\.gkg\.csv')
)
SELECT *,
       CASE WHEN contains(line_text, 'DATE' || chr(9) || 'NUMARTS' || chr(9)) THEN 'header'
            WHEN NOT list_has_all(names, ['LOCATIONS', 'TONE']) THEN 'no_header'
            WHEN len(fields) < 11 THEN 'short_line'
            WHEN NOT regexp_full_match(fields[2], ' *[+-]?\d+ *')
                 OR try_cast(fields[2] AS INT) IS NULL THEN 'bad_count'
            WHEN {parse_leading_decimal("fields[list_position(names, 'TONE')]", ",")} IS NULL
                 THEN 'bad_tone'
            ELSE 'good' END AS grade
FROM split
WHERE {_IN_PERIOD}
"""

QUARANTINED_NEWS_LINES = f"""
SELECT file_name, line_no, grade AS reason, len(fields)::INT AS field_count, line_text
FROM ({CLASSIFIED_NEWS_LINES})
WHERE grade NOT IN ('header', 'good')
"""

NEWS_DAY_COVERAGE = f"""
SELECT file_date, strftime(file_date, '%Y%m%d') AS day_key,
       CASE WHEN lag_days IS NULL THEN 'missing' WHEN good_lines = 0 THEN 'unusable'
            WHEN bad_lines > 0 THEN 'damaged' ELSE 'ok' END AS status,
       header_lines, good_lines, bad_lines, lag_days
FROM (SELECT file_date,
             count(*) FILTER (grade = 'header') AS header_lines,
             count(*) FILTER (grade = 'good') AS good_lines,
             count(*) FILTER (grade NOT IN ('header', 'good')) AS bad_lines,
             (max(arrived_at)::DATE - file_date)::INT AS lag_days
      FROM ({STUDY_DAYS}) LEFT JOIN ({CLASSIFIED_NEWS_LINES}) USING (file_date)
      GROUP BY file_date)
"""
