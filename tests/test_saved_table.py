"""Tests that full and partition-level SavedTable writes are atomic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from loantide.runtime import session_settings, create_small_dataframe
from loantide.sources import saved_table
from loantide.sources.saved_table import MissingTableError, SavedTable
from tests.support import failing, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return SavedTable(spark, str(tmp_path / "a table"))


def frame(spark, *rows):
    return create_small_dataframe(spark, rows, "part string, x int")


def test_reading_missing_table_raises_descriptive_error(table):
    assert not table.exists()
    assert table.read_or_empty("x int").isEmpty()
    with pytest.raises(MissingTableError, match="a table"):
        table.read()


def test_replace_preserves_previous_snapshot_and_unrelated_files(spark, table):
    table.replace(frame(spark, ("a", 1)))
    snapshot_df = table.read()
    unrelated_file = Path(table.path, "note.txt")
    unrelated_file.write_text("not the table's")
    table.replace(frame(spark, ("b", 2)))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )
    assert unrelated_file.exists()
    assert collect_sorted_rows(spark.read.parquet(*table.superseded_folders())) == [
        ("a", 1)
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = failing(frame(spark, ("b", 2)).repartition(2))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert not table.exists()
    table.replace(frame(spark, ("a", 1)), part_by="part")
    with pytest.raises(PySparkException):
        table.replace_parts(failing_df, cleared=table.read(), run="second")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert not table.has_run("second")


def test_replace_parts_overwrites_only_affected_partitions(spark, table):
    rows = [(None, 0), ("0é" * 200, 1), ("a/b=c%", 2), ("gone", 3), ("kept", 4)]
    table.replace(frame(spark, *rows), part_by="part")
    assert collect_sorted_rows(table.read()) == rows
    updates_df = frame(spark, ("a/b=c%", 20), ("new", 5))
    assert collect_sorted_rows(table.read_parts_of(updates_df)) == [("a/b=c%", 2)]

    initial_files = set(table.read().inputFiles())
    table.replace_parts(
        updates_df.select("x", "part"), cleared=frame(spark, ("gone", 0)), run="update"
    )
    assert collect_sorted_rows(table.read(), "x") == [(0,), (1,), (4,), (5,), (20,)]
    assert len(initial_files & set(table.read().inputFiles())) == 3
    assert table.has_run("update")


def test_upsert_updates_all_duplicates_and_never_matches_null_keys(spark, table):
    initial_rows = [(None, 0), ("a", 1), ("a", 2), ("b", 3), ("kept", 4), ("kept", 4)]
    table.replace(frame(spark, *initial_rows), part_by="part", run="first")
    initial_files = set(table.read().inputFiles())
    table.upsert(frame(spark), ["part"])
    assert (
        set(table.read().inputFiles()) == initial_files
        and not table.superseded_folders()
    )
    table.upsert(frame(spark, (None, 5), ("a", 6), ("b", None), ("c", 7)), ["part"])
    merged_rows = [(None, 0), (None, 5), ("a", 6), ("a", 6), ("b", None), ("c", 7)]
    assert collect_sorted_rows(table.read()) == merged_rows + initial_rows[4:]
    assert len(initial_files & set(table.read().inputFiles())) == 1 and table.has_run(
        "first"
    )


def test_upsert_splits_large_partition_across_tasks(spark, table, monkeypatch):
    monkeypatch.setattr(saved_table, "_FILE_ROWS", 100)
    table.replace(
        spark.range(1).selectExpr("'a' AS part", "id", "0 AS x"), part_by="part"
    )
    for row_count in (1000, 10):
        updates_df = spark.range(row_count).selectExpr(
            "'a' AS part", "id", f"{row_count} AS x"
        )
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
        ):
            table.upsert(updates_df, ["part", "id"])
        task_ids = {Path(path).name.split("-")[1] for path in table.read().inputFiles()}
        assert len(task_ids) > 3
    assert collect_sorted_rows(table.read(), "id", "x") == [
        (n, 10 if n < 10 else 1000) for n in range(1000)
    ]


def test_append_is_idempotent_for_repeated_run_id(spark, table):
    for run_id in ("first", "second", "second", None):
        table.append(frame(spark, (run_id, 1)), run_id)
    assert collect_sorted_rows(table.read(), "part") == [
        (None,),
        ("first",),
        ("second",),
    ]


def test_appends_are_compacted_into_few_directories(spark, table, monkeypatch):
    monkeypatch.setattr(saved_table, "_FOLD_AT", 2)
    for batch_id in [*range(12), 11, 12, 12]:
        table.append(frame(spark, ("a", batch_id)), f"batch-{batch_id}")
        assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 4
    assert collect_sorted_rows(table.read(), "x") == list(zip(range(13)))


def test_finds_latest_version_across_version_directories(spark, table):
    table.replace(frame(spark, ("a", 1)))
    versions_dir = Path(table.path, "versions/v000")
    (versions_dir / "v000/999.json").write_text(
        (versions_dir / "v000/001.json")
        .read_text()
        .replace('"number": 1', '"number": 999')
    )
    (versions_dir / "v001").mkdir()
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(frame(spark, ("b", 2)))
    assert (versions_dir / "v001/000.json").exists() and collect_sorted_rows(
        table.read()
    ) == [("b", 2)]


def test_replace_commits_supplementary_rows_atomically(spark, table):
    with pytest.raises(PySparkException):
        table.replace(frame(spark, ("a", 1)), supplement=failing)
    assert not table.exists()
    table.replace(
        frame(spark, ("a", 1)), supplement=lambda df: df.selectExpr("x + 1 AS x")
    )
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 1)]
