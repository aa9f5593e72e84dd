"""Test helpers for building small inputs and comparing results."""

import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loantide import filesystem
from loantide.sources.saved_table import SavedTable
from loantide.sources.tables import SCHEMAS, table_path


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the staged table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_staged_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write the tables to `data_dir` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(str(data_dir), name))
    return str(data_dir)


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    """Write each file to its relative path under `directory` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def places(*codes: str) -> str:
    """Build a delimited location list from country/region codes such as 'US/USNY'."""
    return ";".join(f"3#Town#{code.replace('/', '#')}#1.5#2.5#7" for code in codes)


def make_news_line(locations: str, tone: str, numarts: str = "1") -> str:
    """Build a tab-separated line matching the standard header of a daily news file."""
    return "\t".join(
        ["20140101", numarts, "", "", locations, "", "", tone, "", "", "u"]
    )


def make_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, selecting only `columns` if given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    return sort_rows(list(zip(*table.to_pydict().values(), strict=True)))


def sort_rows(rows: Sequence[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values, breaking ties with their rounded floats."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [(x is not None, 0 if isinstance(x, float) else x) for x in row]
        return exact_values, [round(x, 7) for x in row if isinstance(x, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(
    actual: Sequence[tuple], expected: Sequence[Sequence], rel: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats with relative tolerance `rel`."""
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=False
    ):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(x, rel=rel) if isinstance(x, float) else x
                for x in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (
        actual_table.schema.names == expected_table.schema.names
    ), f"{actual_table.schema} is not {expected_table.schema}"
    assert (
        actual_table.schema.types == expected_table.schema.types
    ), f"{actual_table.schema} is not {expected_table.schema}"
    assert_rows(collect_sorted_rows(actual_table), collect_sorted_rows(expected_table))


def physical_plan(rows: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


@contextmanager
def recorded_plans(module: ModuleType, function_name: str) -> Iterator[list[str]]:
    """Patch a module's function to capture the plan of each DataFrame passed as its first argument."""
    plans = []
    original = getattr(module, function_name)

    def record_plan(rows: DataFrame, *args, **kwargs):
        plans.append(physical_plan(rows))
        return original(rows, *args, **kwargs)

    with patch.object(module, function_name, record_plan):
        yield plans


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame that is written."""
    plans, original = [], DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, rows: DataFrame) -> None:
        plans.append(physical_plan(rows))
        original(writer, rows)

    with patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


def shuffle_keys(plan: str) -> list[list[str]]:
    """Return the hash partitioning columns of each exchange in a formatted plan."""
    partition_specs = re.findall(
        r"^Arguments: hashpartitioning\((.*)", plan, re.MULTILINE
    )
    return [re.findall(r"(\w+)#", spec) for spec in partition_specs]


def shuffled_columns(plan: str) -> set[str]:
    """Return the input column names of all exchanges in a formatted plan."""
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def failing(rows: DataFrame) -> DataFrame:
    """Add a filter that raises on evaluation to simulate an interrupted job."""
    return rows.where("rand() > 2 OR raise_error('stopped') IS NULL")


@contextmanager
def stopped_before(table: SavedTable) -> Iterator[None]:
    """Interrupt any job after it writes its rows for `table` but before it publishes them."""
    original_publish = filesystem.publish_text

    def publish_or_interrupt(spark: SparkSession, path: str, text: str) -> None:
        if path.startswith(f"{table.path}/"):
            raise InterruptedError("stopped")
        original_publish(spark, path, text)

    with patch.object(filesystem, "publish_text", publish_or_interrupt):
        yield
