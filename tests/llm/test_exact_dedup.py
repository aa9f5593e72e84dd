"""Tests for exact deduplication against a reference that groups by normalised text."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from loantide.llm import execution, queries, queries_sql
from loantide.llm.exact_dedup import (
    POLYNOMIALS,
    compute_chunk_hash_terms,
    find_duplicate_groups,
)
from tests.llm.support import documents, id_order, make_edge_case_rows, generate_text
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    sort_rows,
    collect_sorted_rows,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "repeats")


def reference_duplicate_groups(rows):
    groups = {}
    for doc_id, text in rows:
        normalised_text = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups.setdefault(normalised_text, Counter())[doc_id] += 1
    return sort_rows(
        [
            (
                doc_id,
                keep_id := min(counts, key=id_order),
                counts.total(),
                doc_id == keep_id,
                count,
            )
            for counts in groups.values()
            for doc_id, count in counts.items()
        ]
    )


@pytest.mark.parametrize("size", [1, 7, 64, 1000])
def test_combined_chunk_hashes_equal_full_hash(size):
    data = bytes(range(256)) * 3
    chunks = pa.array(
        [data[start : start + size] for start in range(0, len(data), size)]
    )
    terms = compute_chunk_hash_terms(chunks, size, POLYNOMIALS).to_pylist()
    for i, (base, prime) in enumerate(POLYNOMIALS):
        combined = 0
        for chunk_terms in terms:
            combined = (combined * chunk_terms[2 * i + 1] + chunk_terms[2 * i]) % prime
        powers = (pow(base, exponent, prime) for exponent in reversed(range(len(data))))
        assert combined == sum(map(int.__mul__, data, powers)) % prime


@pytest.mark.parametrize("settings", [{}, {"chunk_bytes": 1000, "huge_bytes": 2000}])
def test_handles_edge_cases_long_duplicates_and_large_groups(spark, settings):
    long_text = generate_text(1, 60_000)
    rows = [
        *make_edge_case_rows(),
        (5, long_text.replace(" ", " \n\t")),
        (6, long_text[:-1] + "?"),
        (7, " a"),
        (8, "A"),
        (9, "Two\u00a0words"),
        *((doc_id, "Two words") for doc_id in range(100, 400)),
    ]
    groups = find_duplicate_groups(documents(spark, rows), **settings)
    assert collect_sorted_rows(groups, *COLUMNS) == reference_duplicate_groups(rows)


def test_resolves_hash_collisions_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", -1)
    rows = list(
        enumerate(
            ["xx abc", "xx acb", "xx cba", "xx acb", "xx abc", "xx cba", "xx bac"]
        )
    )
    groups = find_duplicate_groups(
        documents(spark, rows), chunk_bytes=2, polynomials=[(1, 101)]
    )
    assert collect_sorted_rows(groups, *COLUMNS) == reference_duplicate_groups(rows)


def test_exact_duplicates_query_matches_duckdb(spark, data_dir):
    expected = run_duckdb_query(queries_sql.EXACT_DUPLICATES, data_dir)
    assert_same_table(queries.exact_copies(spark, data_dir), expected)
