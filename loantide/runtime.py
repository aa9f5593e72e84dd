"""Utilities for Spark sessions, shared scratch storage and size-checked broadcasts."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loantide.filesystem import qualify_path
from loantide.functions.sql import identifier, aliased_columns

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 64 << 20

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("loantide")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring their previous state on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out. It then gets a temporary folder that is
    removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            f"{qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="loantide-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame, *columns: str) -> Iterator[DataFrame]:
    """Temporarily persist `rows`, or only the given `columns`, unless `rows` is already cached."""
    selected_df = rows.select(*columns) if columns else rows
    if rows.is_cached:
        yield selected_df
        return
    try:
        yield selected_df.persist()
    finally:
        selected_df.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return it with global aggregates observed in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, rows="count(*)")
    return materialized_df, metrics["rows"]


def materialize_columnar(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as scratch Parquet, so each reader scans only the data it needs."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a lookup table of scalar columns and broadcast it if it fits in `limit_bytes`.

    Adaptive query execution (AQE) only knows the size of a derived table after it has started
    shuffling both sides of the join. Measuring first avoids shuffling the large side. Above the
    limit, a sort-merge join is used and AQE handles skewed keys.
    """
    string_size_exprs = [
        f"coalesce(octet_length({identifier(field.name)}), 0)"
        for field in lookup.schema
        if isinstance(field.dataType, StringType)
    ]
    row_size_expr = " + ".join([str(8 * (len(lookup.columns) + 1)), *string_size_exprs])
    lookup, metrics = materialize_with_metrics(
        lookup, total=f"coalesce(sum({row_size_expr}), 0)"
    )
    return (
        F.broadcast(lookup) if metrics["total"] <= limit_bytes else lookup.hint("merge")
    )


def estimate_num_partitions(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a partition count that targets `rows_per_task`, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. coefficients) without a Python worker."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct)
    table = pa.table([pa.array(column) for column in columns], names=struct.names)
    return spark.createDataFrame(table, struct)
