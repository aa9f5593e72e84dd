"""Tests comparing Bloom filter joins with regular joins."""

import pytest

from loantide.llm import execution, sifting
from loantide.llm.corpus import deduplicate_documents, select_keyed_texts, exclude_keys
from loantide.llm.execution import stage
from tests.llm.support import CONFLICTING_COLUMNS, documents, make_edge_case_rows
from tests.support import (
    assert_same_table,
    sort_rows,
    physical_plan,
    collect_sorted_rows,
    shuffled_columns,
)


@pytest.fixture(autouse=True)
def no_list_is_small(monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", -1)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(20_000).selectExpr(
        "nullif(id div 2, 7) AS number", "string(id) AS text"
    )


@pytest.fixture(scope="module")
def listed(spark):
    return stage(
        spark.range(0, 12_000, 25).selectExpr("nullif(id, 50) AS number", "-id AS note")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("masks", [1, 16, 1 << 20])
def test_bloom_join_matches_regular_join_for_any_filter_size(
    monkeypatch, rows, listed, masks, how
):
    monkeypatch.setattr(sifting, "MOST_MASKS", masks)
    joined_df = sifting.bloom_filter_join(rows, listed, "number", how)
    assert_same_table(joined_df, rows.join(listed.rows, "number", how))


def test_one_byte_per_key_leaves_few_false_positives_to_shuffle(
    monkeypatch, rows, listed
):
    monkeypatch.setattr(sifting, "MOST_MASKS", listed.count // 8)
    candidates_df, unmatched_df = sifting.split_by_bloom_filter(rows, listed, "number")
    assert (
        0
        < candidates_df.join(listed.rows, "number", "left_anti").count()
        < 0.06 * rows.count()
    )
    assert not shuffled_columns(physical_plan(candidates_df.union(unmatched_df)))


@pytest.mark.parametrize("dropped", [[], [9000, 9003, None]])
def test_filters_preserve_edge_case_rows_and_all_columns(spark, dropped):
    input_rows = make_edge_case_rows(long_words=100)
    docs = documents(spark, input_rows)
    excluded_keys = select_keyed_texts(
        documents(spark, [row for row in input_rows if row[0] in dropped])
    )
    expected = [
        (*row, *["theirs"] * len(CONFLICTING_COLUMNS))
        for row in input_rows
        if row[0] not in dropped
    ]
    assert collect_sorted_rows(exclude_keys(docs, excluded_keys)) == sort_rows(expected)

    decisions_df = (
        select_keyed_texts(docs)
        .groupBy("key")
        .count()
        .join(excluded_keys, "key", "left")
    )
    deduped_df = deduplicate_documents(
        docs, decisions_df.selectExpr("key", "text IS NULL AS kept", "count AS repeats")
    )
    assert deduped_df.dtypes == docs.dtypes and collect_sorted_rows(
        deduped_df
    ) == sort_rows(set(expected))
