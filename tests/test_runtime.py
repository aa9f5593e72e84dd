"""Tests for the shared checkpoint directory, broadcast limits and distributed NumPy helpers."""

import operator
from unittest.mock import Mock

import pyarrow as pa
import pytest

from loantide import runtime
from loantide.models import batches
from tests.support import physical_plan, collect_sorted_rows


def mock_cluster_session(checkpoint_setting):
    """Return a mock cluster session whose SparkContext has no checkpoint directory yet."""
    session = Mock()
    session.conf.get.return_value = checkpoint_setting
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///scratch")
    runtime.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_shared_dir_follows_session_config(spark, tmp_path, monkeypatch):
    original_dir = runtime.get_shared_dir(spark)
    monkeypatch.setattr(
        spark.conf, "get", {runtime.CHECKPOINT_SETTING: f"file://{tmp_path}/"}.get
    )
    try:
        assert runtime.get_shared_dir(spark).startswith(f"file:{tmp_path}/")
        assert runtime.get_shared_dir(spark) == runtime.get_shared_dir(spark)
    finally:
        spark.sparkContext.setCheckpointDir(original_dir)


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_cluster_session(None))


@pytest.mark.parametrize(
    ("limit", "join"), [(20_000, "BroadcastHashJoin"), (9_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    joined_df = spark.range(100).join(
        runtime.broadcast_if_small(lookup_df, limit), "id"
    )
    assert join in physical_plan(joined_df)
    assert joined_df.count() == 10


def test_only_outermost_cached_context_unpersists(spark):
    with runtime.cached(spark.range(5)) as df:
        with runtime.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_reduce_batches_merges_partial_aggregates_in_multiple_stages(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "_MERGE_FAN_IN", 3)

    def sum_ids(df):
        return batches.reduce_batches(
            df, lambda batch: batch["id"].sum().as_py(), operator.add
        )

    assert sum_ids(spark.range(0, 1000, 1, 20).filter("id >= 100")) == sum(
        range(100, 1000)
    )
    assert sum_ids(spark.range(0)) is None


def test_probe_groups_splits_skewed_key_and_passes_full_group_to_each_call(spark):
    def report_input_sizes(group, probes):
        sizes = {"group_rows": group.num_rows, "probes_in_call": probes.num_rows}
        columns = {
            name: pa.repeat(size, probes.num_rows) for name, size in sizes.items()
        }
        return pa.table({"probe_id": probes["probe_id"], **columns})

    result = batches.probe_groups(
        spark.range(30).selectExpr("id % 10 AS key", "id"),
        spark.range(1000).selectExpr(
            "if(id < 900, 0, id % 10) AS key", "id AS probe_id"
        ),
        "key",
        report_input_sizes,
        "probe_id bigint, group_rows bigint, probes_in_call bigint",
        partitions=4,
        probe_count=1000,
        probes_per_task=100,
    ).toArrow()
    assert collect_sorted_rows(result, "probe_id", "group_rows") == [
        (probe_id, 3) for probe_id in range(1000)
    ]
    assert max(result["probes_in_call"].to_pylist()) < 130
