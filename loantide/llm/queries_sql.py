"""What some corpus jobs return, stated plainly in DuckDB's SQL. The tests compare both."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(body) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY body)
"""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS size,
           unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM items
    WHERE len(words) > 0
),
following AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM docs)
),
stretches AS (
    SELECT doc_id, start, ahead[1:size] AS phrase
    FROM following, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc_id, item, unnest(range(start, start + size)) AS position
        FROM stretches JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE
docs AS (SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER three AS shingle
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM docs)
    WINDOW three AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY start = 1 OR count(*) OVER three = 3
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""
