"""Streaming job tests across micro-batches, failures and restarts. Malformed input is synthetic."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from loantide.runtime import session_settings
from loantide.streaming.news import MonthlyToneJob
from loantide.streaming.progress import read_table_stream
from tests.support import (
    make_arrow_table,
    places,
    collect_sorted_rows,
    stopped_before,
)

NEW_YORK = places("US/USNY")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def write_input_batch(input_dir, table_name, rows):
    pq.write_table(
        make_arrow_table(table_name, rows),
        input_dir / f"{len(os.listdir(input_dir))}.parquet",
    )


def test_late_records_update_monthly_tone_with_days_weighted_equally(
    spark, states, inbox, output
):
    def make_record(file_date, tone):
        return {
            "file_date": file_date,
            "locations": places("US/USNY", "US/USDC"),
            "tone": tone,
        }

    job = MonthlyToneJob(output, states)
    stream_df = read_table_stream(spark, str(inbox), "news_records", files_per_batch=1)
    write_input_batch(
        inbox,
        "news_records",
        [make_record(date(2014, 1, 1), "1"), make_record(date(2014, 1, 2), "8")],
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 999}):
        query = job.start(stream_df)
    query.awaitTermination()
    assert collect_sorted_rows(job.monthly_tone()) == [("2014-01", "NY", 2, 2, 4.5)]
    (state_operator,) = query.lastProgress["stateOperators"]
    assert (
        state_operator["numShufflePartitions"] == spark.sparkContext.defaultParallelism
    )

    write_input_batch(inbox, "news_records", [make_record(date(2016, 1, 1), "2")])
    write_input_batch(inbox, "news_records", [make_record(date(2014, 1, 1), "3")])
    with stopped_before(job.saved("monthly_tone")), pytest.raises(
        StreamingQueryException
    ):
        job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()
    expected = [("2014-01", "NY", 2, 3, 5.0), ("2016-01", "NY", 1, 1, 2.0)]
    assert collect_sorted_rows(job.monthly_tone()) == expected
