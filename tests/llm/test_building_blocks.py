"""Tests for word tokenization, staging tables, running totals and connected components."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loantide.llm import execution
from loantide.llm.components import connected_components
from loantide.llm.words import Words, segment_unique
from loantide.runtime import session_settings, create_small_dataframe
from tests.llm.support import (
    find_connected_components,
    documents,
    generate_text,
    shingle_set,
    tokenize_words,
)
from tests.support import physical_plan, collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbé\x00 \n", max_size=40), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_words_and_shingles_match_python_reference(texts, width):
    words = Words.of([text.encode() for text in texts])
    expected = [word.encode() for text in texts for word in tokenize_words(text)]
    assert words.spelled().to_pylist() == expected
    hashes = words.hashes()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
    _, bounds = segment_unique(
        words.shingles(hashes, width), words.shingle_bounds(width)
    )
    assert np.diff(bounds).tolist() == [len(shingle_set(text, width)) for text in texts]


def test_staged_table_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    staged = execution.stage(
        spark.range(10).selectExpr("id", "array(repeat('x', 1000)) AS big")
    )
    assert staged.count == 10 and staged.size > 10_000
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "BroadcastHashJoin" in physical_plan(
            spark.range(5).join(staged.lookup, "id")
        )
    monkeypatch.setattr(execution, "BROADCAST_BYTES", 10_000)
    assert "SortMergeJoin" in physical_plan(spark.range(5).join(staged.lookup, "id"))


def test_running_totals_span_partitions(spark):
    df = spark.range(0, 500, 1, 4).selectExpr("(id * 7) % 500 AS place")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        totals = collect_sorted_rows(
            execution.with_running_total(df, ["place"], "place", "total")
        )
    assert totals == list(
        zip(range(500), accumulate(range(499), initial=0), strict=True)
    )


def test_sums_are_correct_when_keys_exceed_task_buffer(spark):
    def count_words(_, texts):
        words = b" ".join(texts).decode().split()
        return [words, [1] * len(words)]

    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(40)]
    df = documents(spark, rows).select("text")
    sums = execution.sum_text_batches(
        df, count_words, "word string, n bigint", limit=300, held_rows=60
    )
    assert dict(collect_sorted_rows(sums)) == Counter(
        word for _, text in rows for word in text.split()
    )


@pytest.mark.parametrize(("one_task_bytes", "chain"), [(1 << 20, 60), (0, 6)])
def test_connected_components_handles_chains_stars_and_self_loops(
    spark, one_task_bytes, chain
):
    path = random.Random(1).sample(range(100), chain)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(200, 300)),
        (7000, 7001),
    ] * 2
    df = create_small_dataframe(
        spark, [*edges, (900, 900), (901, None)], "a bigint, b bigint"
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_sorted_rows(connected_components(df, one_task_bytes))
    assert actual == sorted(
        (node, min(members)) for node, members in components.items()
    )
