"""File source, trigger and checkpoint helpers shared by all streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from loantide.runtime import session_settings
from loantide.sources.tables import SCHEMAS

BYTES_PER_BATCH = 64 << 30


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader for new files, which must arrive atomically by move or upload.

    Each micro-batch reads about `BYTES_PER_BATCH`, unless `files_per_batch` is set.
    """
    if files_per_batch is None:
        reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    else:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores a file whose timestamp is a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d")


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under `path`, using the schema of `table_name`."""
    reader = build_file_stream_reader(spark, files_per_batch).schema(
        SCHEMAS[table_name]
    )
    return reader.parquet(path, recursiveFileLookup=True)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Process the available input, or run indefinitely at an `interval` such as '10 minutes'."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    # Each micro-batch writes a state file per shuffle partition, and these jobs have little state.
    # Use one partition per core instead of the thousands that suit the session's batch jobs.
    num_cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": num_cores}):
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
