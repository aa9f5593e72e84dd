"""Execution utilities for corpus jobs: staged tables, running totals and Arrow batch processing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from loantide.functions.sql import identifier, aliased_columns
from loantide.runtime import materialize_columnar, create_small_dataframe

BROADCAST_BYTES = 24 << 20
TEXT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class StagedTable:
    """A temporary table in shared storage, with the metrics observed while writing it."""

    rows: DataFrame
    count: int
    size: int
    measures: dict

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    @property
    def lookup(self) -> DataFrame:
        """The rows with a join hint: broadcast if the table is small, otherwise sort-merge.

        Adaptive query execution can split skewed keys in a shuffle join against a plain table.
        """
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")


def stage(rows: DataFrame, /, **metrics: str) -> StagedTable:
    """Materialize `rows` to a table that survives executor loss, observing `metrics` on write."""
    row_size = " + ".join(
        _estimate_size_bytes(identifier(field.name), field.dataType)
        for field in rows.schema
    )
    aggregates = aliased_columns(
        count="count(*)", size=f"coalesce(sum(8 + {row_size}), 0)", **metrics
    )
    observation = Observation()
    table = materialize_columnar(rows.observe(observation, *aggregates))
    observed = dict(observation.get)
    return StagedTable(table, observed.pop("count"), observed.pop("size"), observed)


def _estimate_size_bytes(expr: str, kind: DataType) -> str:
    """Return a SQL expression that estimates the in-memory size of `expr` in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(kind, StructType):
        field_sizes = (
            _estimate_size_bytes(f"{expr}.{identifier(field.name)}", field.dataType)
            for field in kind
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(kind, ArrayType):
        element_size = _estimate_size_bytes("element", kind.elementType)
        if "element" not in element_size:
            return f"24L + ({element_size}) * coalesce(array_size({expr}), 0)"
        return f"24L + coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size}), 0)"
    return "8L"


def with_running_total(
    rows: DataFrame, order_by: Sequence[str], amount: str, output_col: str
) -> DataFrame:
    """Add the sum of `amount` over all preceding rows, avoiding a single-partition window.

    Rows are range-partitioned on `order_by` and summed per partition. Only one total per partition
    is collected to the driver.
    """
    partitioned = stage(
        rows.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    ).rows
    totals = sorted(
        partitioned.groupBy("range").agg(F.expr(f"sum({amount})")).collect()
    )
    prefix_sums = accumulate((total for _, total in totals), initial=0)
    offsets = create_small_dataframe(
        rows.sparkSession,
        zip((partition_id for partition_id, _ in totals), prefix_sums, strict=False),
        "range int, before bigint",
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum(F.expr(amount)).over(window), F.lit(0))
    return partitioned.join(F.broadcast(offsets), "range").select(
        *rows.columns, (F.col("before") + local_sum).alias(output_col)
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-bound work that must not be coalesced by data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *parts: object
) -> Callable[[], T]:
    """Broadcast `parts` and return a getter for `factory(*parts)`, cached per Python worker."""
    broadcast = spark.sparkContext.broadcast({"parts": parts})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["parts"])
        return cache["built"]

    return get_or_create


def batch_by_size(
    texts: pa.Array, limit: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Split texts into batches of about `limit` bytes to bound the size of derived arrays."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    batch_ids = np.cumsum(pc.binary_length(encoded).to_numpy()) // limit
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(encoded)]):
        yield slice(start, end), encoded[start:end].to_pylist()


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split record batches with `batch_by_size`, yielding each slice and its `text` as UTF-8."""
    for batch in batches:
        for row_slice, texts in batch_by_size(batch["text"], limit):
            yield batch[row_slice], texts


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch, list[bytes]], Sequence],
    schema: str,
    limit: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each batch and its `text` values. It must return the columns of `schema`."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches, limit):
            yield pa.record_batch(list(func(batch, texts)), schema=output_schema)

    return rows.mapInArrow(map_partition, schema)


def sum_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch, list[bytes]], Sequence],
    schema: str,
    limit: int = TEXT_BATCH_BYTES,
    held_rows: int = 1 << 19,
) -> DataFrame:
    """Apply `func` as in `map_text_batches`, then group by the first column and sum the others.

    Tasks pre-aggregate their batches in bounded memory, so a hot key is shuffled once per task
    rather than once per batch.
    """
    output_schema = arrow_schema(schema)
    key, *value_cols = output_schema.names

    def sum_by_key(parts: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(parts).group_by(key, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in value_cols])
        return pa.table(
            [sums[key], *(sums[f"{name}_sum"] for name in value_cols)],
            schema=output_schema,
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = [output_schema.empty_table()]
        for batch, texts in iter_text_batches(batches, limit):
            parts.append(pa.table(list(func(batch, texts)), schema=output_schema))
            if sum(map(len, parts[1:])) > held_rows:
                parts = [sum_by_key(parts)]
            if len(parts[0]) > held_rows:
                yield from parts[0].to_batches()
                parts = [output_schema.empty_table()]
        yield from sum_by_key(parts).to_batches()

    partial_sums = rows.mapInArrow(aggregate_partition, schema)
    return partial_sums.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def score_text_column(
    score: Callable[[list[bytes]], np.ndarray], text: Column
) -> Column:
    """Return a double column computed by applying `score` to `text` in batches."""

    @F.arrow_udf("double")
    def score_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([[], *(score(texts) for _, texts in batch_by_size(column))])
        )

    return score_udf(text)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)
