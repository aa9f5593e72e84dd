"""Tests for the corpus pipeline, using synthetic toxic, duplicate and contaminated documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loantide.sources.saved_table import SavedTable
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    token_ids,
)
from tests.support import failing, sort_rows, collect_sorted_rows

QUESTION = generate_text(77, 25, vocabulary=10**6)
PASSAGE = generate_text(78, 60)
CLEAN = [
    (n, f"{generate_text(n, 150)} {PASSAGE * (n % 4 == 0)}") for n in range(100, 220)
]
TOXIC = [(n, f"{generate_text(n, 80)} you worthless idiot") for n in range(300, 330)]
EXACT_DUPLICATES = [(400, CLEAN[1][1].replace(" ", "\n")), (401, CLEAN[1][1])]
NEAR_DUPLICATES = [
    (500, replace_random_words(CLEAN[2][1], 1, 2)),
    (501, CLEAN[3][1].upper()),
]
CONTAMINATED = [(600, f"{generate_text(600, 80)} {QUESTION} {generate_text(601, 80)}")]
EDGE_CASES = make_edge_case_rows()
ROWS = [*CLEAN, *TOXIC, *EXACT_DUPLICATES, *NEAR_DUPLICATES, *CONTAMINATED, *EDGE_CASES]

REPEATED = EDGE_CASES[-4]
UNNAMED_COPY = EDGE_CASES[-2]
EMPTY = EDGE_CASES[1]
DROPPED_BY_STAGE = {
    "toxicity": TOXIC,
    "exact_dedup": [*EXACT_DUPLICATES, REPEATED, UNNAMED_COPY, EMPTY],
    "near_dedup": [*EXACT_DUPLICATES, *NEAR_DUPLICATES, REPEATED, UNNAMED_COPY],
    "decontamination": CONTAMINATED,
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            {"doc_id": n, "text": text, "lang": None if n else "en"} for n, text in ROWS
        ],
        "labels": [
            {"doc_id": n, "toxic": int(n >= 300)} for n, _ in [*CLEAN, *TOXIC][::2]
        ],
        "benchmark": [{"item_id": 1, "text": QUESTION}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), directory / f"{name}.parquet")
    return str(directory)


def rows_excluding(excluded_rows):
    remaining_rows = list(ROWS)
    for row in excluded_rows:
        remaining_rows.remove(row)
    return remaining_rows


@pytest.mark.parametrize("name", DROPPED_BY_STAGE)
def test_filter_stage_drops_expected_rows_and_preserves_columns(
    spark, corpus_dir, name
):
    docs = documents(spark, ROWS)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        (*row, *["theirs"] * len(CONFLICTING_COLUMNS))
        for row in rows_excluding(DROPPED_BY_STAGE[name])
    ]
    assert collect_sorted_rows(filtered_df) == sort_rows(expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus_dir, name):
    assert not dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, []), corpus_dir
    ).collect()


def test_pipeline_packs_exactly_the_documents_passing_all_filters(spark, corpus_dir):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *DROPPED_BY_STAGE,
        "packing",
    ]
    expected = {}
    for doc_id, text in rows_excluding(
        {row for rows in DROPPED_BY_STAGE.values() for row in rows}
    ):
        expected[doc_id] = expected.get(doc_id, 0) + len(token_ids(text))
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert (
        dict(collect_sorted_rows(packed_df.groupBy("doc_id").sum("length"))) == expected
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, monkeypatch, tmp_path
):
    def run_pipeline(dataset, *transforms):
        stages = [
            (f"step{n}", lambda _, docs, __, fn=fn: fn(docs))
            for n, fn in enumerate(transforms)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return collect_sorted_rows(
            corpus_pipeline.run(
                spark, str(tmp_path / dataset), str(tmp_path / "output")
            )
        )

    def keep_odd_ids(docs):
        return docs.filter("doc_id % 2 = 1")

    def keep_ids_above_two(docs):
        return docs.filter("doc_id > 2")

    for dataset, ids in {"first": [1, 2, 3], "second": [5, 6]}.items():
        (tmp_path / dataset).mkdir()
        pq.write_table(
            pa.table({"doc_id": ids}), tmp_path / dataset / "documents.parquet"
        )
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("first", keep_odd_ids, failing)
    assert collect_sorted_rows(
        SavedTable(spark, str(tmp_path / "output/step0")).read()
    ) == [(1,), (3,)]
    assert run_pipeline("first", failing, keep_ids_above_two) == [(3,)]
    assert run_pipeline("second", keep_odd_ids, keep_ids_above_two) == [(5,)]
