"""Line-based text readers that use input splits to read large files in parallel."""

import io
from collections.abc import Iterator
from contextlib import AbstractContextManager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from loantide.filesystem import get_arrow_fs_and_path
from loantide.functions.sql import with_expr_columns, aliased_columns
from loantide.runtime import session_settings

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit parallel file listing to one task per core instead of one per path."""
    return session_settings(
        spark, {_LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
    )


def scan_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Batch-read the files currently under `input_dir` using `read_lines`."""
    with batched_listing(spark):
        return read_lines(spark.read, input_dir)


def read_lines(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read lines from the files under `input_dir` as a batch or streaming DataFrame.

    Lines end at LF or CRLF, and invalid UTF-8 becomes U+FFFD. `split_start` is the byte offset of a
    line's input split. A filter on `file_name` prunes the listing, so other files aren't opened.
    """
    strip_cr_expr = (
        "if(endswith(value, '\\r'), substr(bytes, 1, length(bytes) - 1), bytes)"
    )
    raw_lines = reader.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    return with_expr_columns(raw_lines, bytes="binary(value)").selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
        f"make_valid_utf8(string({strip_cr_expr})) AS line_text",
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a `position` column that is consecutive within each split. Call before any shuffle.

    Positions are not stable across evaluations: materialize the result before reusing it.
    """
    return with_expr_columns(lines, position="monotonically_increasing_id()")


def number_lines(selected_lines: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Add `line_no`, the 1-based line number within each file, to a subset of lines.

    `line_counts` must cover all lines of the same scan, with `lines` and `first_position` per group.
    """
    splits = line_counts.groupBy("file_path", "split_start").agg(
        *aliased_columns(first_position="min(first_position)", lines="sum(lines)")
    )
    lines_before = (
        "sum(lines) OVER (PARTITION BY file_path ORDER BY split_start) - lines"
    )
    offsets = splits.selectExpr(
        "file_path", "split_start", f"{lines_before} - first_position + 1 AS shift"
    )
    lines_with_offsets = selected_lines.join(offsets, ["file_path", "split_start"])
    return with_expr_columns(lines_with_offsets, line_no="position + shift").drop(
        "shift"
    )


def read_first_lines(
    spark: SparkSession, input_dir: str, file_filter: str
) -> DataFrame:
    """Return `file_path` and `first_line` for each file whose `file_name` satisfies `file_filter`.

    Only the start of each file is read, which avoids a second full scan.
    """
    with batched_listing(spark):
        files = spark.read.format("binaryFile").load(
            input_dir, recursiveFileLookup=True
        )
    paths = files.selectExpr("_metadata.file_path", "_metadata.file_name").filter(
        file_filter
    )
    return paths.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        _read_first_line_batches, "file_path string, first_line string"
    )


def _read_first_line_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [
            _read_first_line(unquote(uri)) for uri in batch["file_path"].to_pylist()
        ]
        yield pa.record_batch({"file_path": batch["file_path"], "first_line": lines})


def _read_first_line(path: str) -> str:
    fs, fs_path = get_arrow_fs_and_path(path)
    with io.BufferedReader(fs.open_input_file(fs_path)) as stream:
        line = stream.readline()
    return line.removesuffix(b"\n").removesuffix(b"\r").decode(errors="replace")
