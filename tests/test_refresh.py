"""Tests that incremental updates rewrite only affected data and are safe to rerun or retry."""

from datetime import date, datetime

import pytest

from loantide.operators import economy
from loantide.plans import refresh
from loantide.scope import Period
from loantide.sources.saved_table import SavedTable
from loantide.sources.tables import read_table
from tests.support import (
    places,
    collect_sorted_rows,
    make_staged_df,
    stopped_before,
    write_files,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def table(spark, tmp_path):
    return SavedTable(spark, str(tmp_path / "table"))


def get_partition_files(table, partition_value):
    return {
        path for path in table.read().inputFiles() if f"={partition_value}/" in path
    }


def make_month_start(month):
    return month and date(2014, month, 1)


def make_revisions_df(spark, *revisions):
    rows = [
        {
            "series_id": series_id,
            "obs_date": make_month_start(month),
            "obs_value": value,
        }
        | {"fetched_at": fetch_day and datetime(2017, 1, fetch_day)}
        for series_id, month, value, fetch_day in revisions
    ]
    return make_staged_df(spark, "series_revisions", rows)


def make_series_df(spark, *observations):
    return make_revisions_df(spark, *((*row, None) for row in observations)).drop(
        "fetched_at"
    )


def test_late_news_merge_is_idempotent_and_preserves_other_partitions(
    spark, states, table
):
    def make_news_df(*records):
        rows = [
            {
                "file_date": date(2014, *month_day),
                "locations": places("US/USNY"),
                "tone": tone,
            }
            for month_day, tone in records
        ]
        return make_staged_df(spark, "news_records", rows)

    on_time_df = make_news_df(((1, 1), "1"), ((2, 1), "2"), ((2, 2), "5"))
    refresh.merge_news(table, on_time_df, states, "first")
    january_files = get_partition_files(table, "2014-01")
    late_df = make_news_df(((2, 1), "4"), ((3, 1), "7"))
    with stopped_before(table), pytest.raises(InterruptedError):
        refresh.merge_news(table, late_df, states, "second")
    for _ in range(2):
        refresh.merge_news(table, late_df, states, "second")
        assert [
            row[2:]
            for row in collect_sorted_rows(
                refresh.read_merged_daily_tone(table, "second")
            )
        ] == [
            (1, 1.0, "unchanged"),
            (2, 3.0, "updated"),
            (1, 5.0, "unchanged"),
            (1, 7.0, "inserted"),
        ]
    assert january_files and get_partition_files(table, "2014-01") == january_files


@pytest.mark.parametrize(
    ("records", "cohort_d"),
    [
        ("1,Charged Off\n1,Charged Off\n8,Current\n", [1, 1]),
        ("8,Current\n", []),
        ("A note\n", [2, 3]),
    ],
)
def test_cohort_is_replaced_unless_input_has_no_records(
    spark, table, tmp_path, records, cohort_d
):
    loans = [
        {"loan_id": loan_id, "cohort": cohort, "loan_status": "Fully Paid"}
        for loan_id, cohort in [(1, "a"), (2, "d"), (3, "d"), (4, "D")]
    ]
    refresh.save_loan_features(table, make_staged_df(spark, "loans", loans))
    cohort_a_files = get_partition_files(table, "a")
    header = "Banner\nloan_id,loan_status\n"
    files = {
        "cohort_d_1.csv": header + records,
        "cohort_a_1.csv": header + "9,Fully Paid\n",
    }
    download_dir = write_files(tmp_path / "download", files)
    for _ in range(2):
        refresh.replace_cohort(table, download_dir, "d")
        expected = [("D", 4), ("a", 1), *(("d", loan_id) for loan_id in cohort_d)]
        assert collect_sorted_rows(table.read(), "cohort", "loan_id") == expected
    assert cohort_a_files and get_partition_files(table, "a") == cohort_a_files


def test_merge_keeps_latest_revision_regardless_of_arrival_order(
    spark, table, tmp_path
):
    def make_batch_df(*revisions):
        rows = [
            {"series_id": "x", "obs_date": date(2014, month, 1), "obs_value": value}
            | {"fetched_at": datetime(2017, 1, fetch_day)}
            for month, value, fetch_day in revisions
        ]
        return make_staged_df(spark, "series_revisions", rows)

    revision_log = SavedTable(spark, str(tmp_path / "log"))
    refresh.save_series(
        table, make_batch_df((1, 1.0, 1), (2, 2.0, 1), (3, 3.0, 1)).drop("fetched_at")
    )
    newer_df = make_batch_df((2, None, 9), (2, None, 9), (4, 40.0, 9))
    older_df = make_batch_df((2, 20.0, 5), (3, 3.0, 5), (4, 4.0, 5))
    with stopped_before(table), pytest.raises(InterruptedError):
        refresh.merge_revisions(table, revision_log, newer_df)
    for batch_df in (newer_df, older_df, older_df):
        refresh.merge_revisions(table, revision_log, batch_df)
    assert [row[2:] for row in collect_sorted_rows(table.read())] == [
        (1.0, 0, "kept"),
        (None, 2, "updated"),
        (3.0, 1, "updated"),
        (40.0, 2, "inserted"),
    ]


def test_small_batch_rewrites_few_files_and_replay_is_noop(
    spark, large_dir, table, tmp_path
):
    revision_log = SavedTable(spark, str(tmp_path / "log"))
    series_df = read_table(spark, large_dir, "area_series")
    batch_df = read_table(spark, large_dir, "series_revisions").limit(60)
    refresh.save_series(table, series_df)
    initial_files = set(table.read().inputFiles())
    refresh.merge_revisions(table, revision_log, batch_df)
    assert (
        len(initial_files) / 2
        < len(initial_files & set(table.read().inputFiles()))
        < len(initial_files)
    )
    paths_after_merge = set(tmp_path.rglob("*"))
    refresh.merge_revisions(table, revision_log, batch_df)
    assert set(tmp_path.rglob("*")) == paths_after_merge


def test_refresh_panel_handles_null_keys_duplicates_and_retracted_values(spark, table):
    period = Period(make_month_start(1), make_month_start(2))
    areas_df = make_staged_df(
        spark, "study_areas", [{"area_code": code} for code in ("A", "A", "B", None)]
    )
    duplicated_rows = [
        ("AUR", 1, 1.0),
        ("AUR", 2, 2.0),
        ("BUR", 1, 5.0),
        (None, 1, 7.0),
    ] * 2
    series_df = make_series_df(spark, *duplicated_rows[:4])
    refresh.save_panel(
        table,
        economy.build_macro_panel(series_df, areas_df, "area_code", period),
        "area_code",
    )

    def refresh_and_collect_changes(*batch):
        inputs = (
            make_series_df(spark, *duplicated_rows),
            make_revisions_df(spark, *batch),
            areas_df,
        )
        changes_df = refresh.refresh_panel(table, *inputs, "area_code", period)
        return collect_sorted_rows(
            changes_df, "area_code", "month_start", "merge_action", "unemp", "unemp_l2"
        )

    assert refresh_and_collect_changes() == []
    revisions = [("AUR", 1, 1.0, 5), ("AUR", 2, float("nan"), 5), ("AUR", 2, 9.0, None)]
    revisions += [("AUR", 3, 3.0, 5), ("AUR", None, None, 5), (None, 1, 8.0, 5)]
    assert refresh_and_collect_changes(*revisions, *revisions, ("BUR", 3, None, 5)) == [
        ("A", make_month_start(2), "updated", None, None),
        ("A", make_month_start(3), "inserted", 3.0, 1.0),
        ("B", make_month_start(3), "inserted", None, None),
    ]
    assert collect_sorted_rows(table.read(), "area_code", "month_start", "unemp") == [
        (area, make_month_start(month), value)
        for area, values in [
            (None, [None] * 2),
            ("A", [1.0, None, 3.0]),
            ("B", [5.0, None, None]),
        ]
        for month, value in enumerate(values, 1)
    ]


def test_merge_revisions_handles_null_keys_duplicates_and_empty_batch(
    spark, table, tmp_path
):
    revision_log = SavedTable(spark, str(tmp_path / "log"))
    observations = [
        (None, 1, 1.0),
        ("x", None, 2.0),
        ("x", 1, 3.0),
        ("x", 1, 4.0),
        *[("x", 2, 5.0)] * 2,
    ]
    refresh.save_series(table, make_series_df(spark, *observations))
    refresh.merge_revisions(table, revision_log, make_revisions_df(spark))
    revisions = [
        (None, 1, 6.0, 5),
        ("x", None, 7.0, 5),
        ("x", 1, 8.0, 5),
        ("y", 1, float("inf"), 5),
    ]
    refresh.merge_revisions(
        table, revision_log, make_revisions_df(spark, *revisions, *revisions)
    )
    assert collect_sorted_rows(table.read()) == [
        (None, make_month_start(1), 1.0, 0, "kept"),
        (None, make_month_start(1), 6.0, 1, "inserted"),
        ("x", None, 2.0, 0, "kept"),
        ("x", None, 7.0, 1, "inserted"),
        *[("x", make_month_start(1), 8.0, 1, "updated")] * 2,
        *[("x", make_month_start(2), 5.0, 0, "kept")] * 2,
        ("y", make_month_start(1), None, 1, "inserted"),
    ]
