"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

import pytest

from loantide.llm import decontamination, execution, queries, queries_sql
from loantide.llm.decontamination import MatchConfig, find_contamination
from loantide.runtime import create_small_dataframe
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    sort_rows,
    collect_sorted_rows,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = generate_text(30, 30, vocabulary=10**6)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (11, "two, WORDS!"),
    (12, "école"),
    (13, "one two three four five six"),
    (14, "la " * 12),
    (None, "an item without any id"),
    (15, None),
    (16, "?!"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def make_contaminated_rows():
    words = QUESTION.split()
    texts = [
        QUESTION,
        "before " + "-\n".join(words[5:17]).upper() + " after " + " ".join(words[:10]),
        " ".join(words[:9]),
        " ".join(words[21:]),
        replace_random_words(QUESTION, 1, 1),
        "two three four five six",
        "One two three four five six. one two three four five six",
        "la " * 25,
        "here is an item without any id",
        f"{generate_text(1, 20_000)} {QUESTION}",
    ]
    return [*enumerate(texts), *make_edge_case_rows(long_words=10)]


def reference_matches(rows, config):
    windows = {}
    for item_id, text in BENCHMARK_ITEMS:
        words = tokenize_words(text, WORD_PATTERN)
        for start in range(max(len(words) - config.window_words + 1, bool(words))):
            windows.setdefault(tuple(words[start:][: config.window_words]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words, hit_positions, matched_ids = (
            tuple(tokenize_words(text, WORD_PATTERN)),
            set(),
            set(),
        )
        for window, item_ids in windows.items():
            width = min(len(window), config.shingle_words)
            offsets = range(len(window) - width + 1)
            for pos in range(len(words) - len(window) + 1):
                matches = sum(
                    words[pos + i : pos + i + width] == window[i : i + width]
                    for i in offsets
                )
                if 100 * matches >= config.percent * len(offsets):
                    hit_positions.update(range(pos, pos + len(window)))
                    matched_ids.update(item_ids - {None})
        span_starts = sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        )
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids)
        ), span_starts


def assert_matches_reference(spark, config):
    actual = find_contamination(
        documents(spark, make_contaminated_rows()), benchmark(spark), config
    )
    actual = actual.select("doc_id", "n_words", "n_hit", "item_ids", "spans.start")
    assert collect_sorted_rows(actual) == sort_rows(
        list(reference_matches(make_contaminated_rows(), config))
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(8, 2, 70)])
def test_contamination_matches_reference(spark, matching):
    assert_matches_reference(spark, matching)


def test_matches_reference_when_benchmark_exceeds_filter_and_broadcast_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MOST_SIEVE_BITS", 64)
    monkeypatch.setattr(execution, "BROADCAST_BYTES", -1)
    assert_matches_reference(spark, MatchConfig())


def test_empty_benchmark_yields_no_matches(spark):
    actual = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_rows(actual.drop("key")) == [(1, 2, [], 0, [])]


def test_benchmark_overlap_query_matches_duckdb(spark, data_dir):
    expected = run_duckdb_query(queries_sql.BENCHMARK_OVERLAP, data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_overlap(spark, data_dir), expected)
