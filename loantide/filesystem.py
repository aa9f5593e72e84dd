"""Filesystem operations not covered by DataFrame readers and writers.

The driver accesses storage through Hadoop, exactly as Spark does. Python workers have no JVM
access and use Arrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
"""

import uuid
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Map Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark would resolve it."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_directory(spark: SparkSession, directory: str) -> None:
    """Create the directory and its parents if they don't exist."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, directory)
    filesystem.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """List entry names non-recursively, or return an empty list if the directory is missing."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has already published {path}")


def get_arrow_fs_and_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a path from `qualify_path` to an Arrow filesystem and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    return arrow_fs.FileSystem.from_uri(uri)
