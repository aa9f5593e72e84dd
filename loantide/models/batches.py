"""Helpers for running NumPy on Arrow batches while Spark handles partitioning and shuffling."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from loantide.functions.sql import with_expr_columns, aliased_columns
from loantide.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    session_settings,
)

ROWS_PER_TASK = 100_000

_MERGE_FAN_IN = 64


def to_feature_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert the `features` column of a non-empty batch to a matrix with one row per loan."""
    return pc.list_flatten(batch["features"]).to_numpy().reshape(batch.num_rows, -1)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which Spark transfers far faster than an array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def unpack_rows(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Rebuild the matrix from a non-empty column produced by `pack_rows`."""
    values = column.combine_chunks()
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:end], dtype).reshape(len(values), -1)


def to_struct_lists(lengths: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Split equal-length `fields` into lists of structs with the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int = ROWS_PER_TASK
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about `size` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def extend_schema(rows: DataFrame, columns: str) -> StructType:
    """Return the schema of `rows` with the columns of a DDL string appended."""
    return StructType([*rows.schema, *StructType.fromDDL(columns)])


def with_group(
    rows: DataFrame, output_col: str, assign_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add an integer column that `assign_fn` computes from the feature matrix."""

    def append_group_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                output_col, pa.array(assign_fn(to_feature_matrix(batch)), pa.int32())
            )

    return rows.mapInArrow(
        append_group_column, extend_schema(rows, f"{output_col} int")
    )


def reduce_batches(
    rows: DataFrame, map_fn: Callable, merge_fn: Callable, read_fn: Callable = iter
):
    """Map each batch to a partial aggregate and merge them; return None if there are no rows.

    Partials are merged within each task and then tree-reduced, so only a few reach the driver
    regardless of the partition count. `read_fn` optionally converts a task's batches first.
    """

    def merge_and_serialize(partials: Iterator) -> Iterator[pa.RecordBatch]:
        if (first := next(partials, None)) is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge_fn, partials, first))]}
            )

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator:
        return (
            pickle.loads(value.as_py())
            for batch in batches
            for value in batch["summary"]
        )

    partials_df = rows.mapInArrow(
        lambda batches: merge_and_serialize(map(map_fn, read_fn(batches))),
        "summary binary",
    )
    num_partitions = rows.rdd.getNumPartitions()
    while num_partitions > _MERGE_FAN_IN:
        num_partitions = -(-num_partitions // _MERGE_FAN_IN)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)), "summary binary"
        )
    partials = [pickle.loads(row.summary) for row in partials_df.collect()]
    return reduce(merge_fn, partials) if partials else None


def assign_probe_ids(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add a stable `probe_id`, unique even if `loan_id` isn't; return the rows and their count."""
    return materialize_with_count(
        with_expr_columns(rows, probe_id="monotonically_increasing_id()")
    )


def partition_by_key(rows: DataFrame, key: str, partitions: int) -> DataFrame:
    """Materialize rows partitioned and sorted by `key`, so `probe_groups` can skip both steps."""
    # A checkpoint preserves partitioning and sort order only if its plan doesn't use AQE.
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": False}):
        return materialize(rows.repartition(partitions, key).sortWithinPartitions(key))


def probe_groups(
    groups_df: DataFrame,
    probes_df: DataFrame,
    key: str,
    probe_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    *,
    partitions: int,
    probe_count: int,
    probes_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Cogroup by `key` and call `probe_fn(group, probes)`; each group is a bounded model shard.

    Probes may be skewed. If `probe_count`, the upper bound on probes per key, exceeds
    `probes_per_task`, skewed keys are salted by `probe_id` and their group is replicated per salt.
    Keys without probes are skipped, and keys without a group receive an empty table.
    """

    def probe_if_nonempty(group: pa.Table, probes: pa.Table) -> pa.Table:
        return probe_fn(group, probes) if probes.num_rows else pa.table({})

    def apply_cogrouped(dfs: tuple[DataFrame, DataFrame], *keys: str) -> DataFrame:
        left, right = (df.repartition(partitions, *keys).groupBy(*keys) for df in dfs)
        return left.cogroup(right).applyInArrow(probe_if_nonempty, schema)

    partitions = max(partitions, -(-probe_count // ROWS_PER_TASK))
    skewed_keys_df = (
        _find_skewed_keys(probes_df, key, probes_per_task)
        if probe_count > probes_per_task
        else None
    )
    if skewed_keys_df is None:
        return apply_cogrouped((groups_df, probes_df), key)
    replicated_df = with_expr_columns(
        groups_df.join(skewed_keys_df, key), salt="explode(sequence(0, salts - 1))"
    )
    salted_df = with_expr_columns(
        probes_df.join(skewed_keys_df, key), salt="pmod(xxhash64(probe_id), salts)"
    )
    unsalted_df = probes_df.join(skewed_keys_df, key, "left_anti")
    return apply_cogrouped((groups_df, unsalted_df), key).union(
        apply_cogrouped((replicated_df, salted_df), key, "salt")
    )


def _find_skewed_keys(
    probes_df: DataFrame, key: str, probes_per_task: int
) -> DataFrame | None:
    """Return keys exceeding `probes_per_task` with their salt count `salts`, or None if none do."""
    salt_counts_df = probes_df.groupBy(key).agg(
        *aliased_columns(salts=f"ceil(count(*) / {probes_per_task})")
    )
    observation = Observation()
    skewed_keys_df = broadcast_if_small(
        salt_counts_df.filter("salts > 1").observe(
            observation, *aliased_columns(keys="count(*)")
        )
    )
    return skewed_keys_df if observation.get["keys"] else None
