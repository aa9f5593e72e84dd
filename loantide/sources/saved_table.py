"""Versioned Parquet tables for stage outputs, with atomic table and partition overwrites.

Spark's overwrite modes delete the old files before the new ones are in place, so a job that fails
in between loses the table. Here every write goes to a new directory and is committed by a small
version manifest listing the table's directories. An interrupted write leaves the previous
version intact. Nothing is deleted; `superseded_folders` lists the directories eligible for cleanup.
Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loantide import filesystem
from loantide.functions.sql import with_expr_columns, full_match, identifier
from loantide.runtime import new_scratch_path, create_small_dataframe
from loantide.sources.text_files import batched_listing

_PARTITION_COLUMN = "table_part"
_UNPARTITIONED = ""
# Compaction threshold: this many appended partitions in a tier merge into one in the next tier.
_FOLD_AT = 8
# Maximum rows per file in an upsert. Partitions with multiple files are split across tasks.
_FILE_ROWS = 250_000


class MissingTableError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    part_by: str | None
    folders: dict[str, str]
    runs: list[str]


@dataclass(frozen=True)
class SavedTable:
    """A versioned Parquet table stored under `path`."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest() is not None

    def has_run(self, run: str) -> bool:
        """Return whether the current version includes `run`, so that a retry can be skipped."""
        version = self._latest()
        return version is not None and run in version.runs

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        version = self._current()
        return self._read(version, version.folders)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it doesn't exist."""
        return (
            self.read()
            if self.exists()
            else create_small_dataframe(self.spark, [], schema)
        )

    def part_rule(self) -> str | None:
        """Return the table's partition expression."""
        return self._current().part_by

    def read_parts_of(self, rows: DataFrame) -> DataFrame:
        """Read only the existing partitions that `rows` map to."""
        version = self._current()
        return self._read(
            version,
            _collect_partition_names(rows, version.part_by) & version.folders.keys(),
        )

    def replace(
        self,
        rows: DataFrame,
        part_by: str | None = None,
        run: str | None = None,
        supplement: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the entire table with `rows`.

        `part_by` is a low-cardinality SQL expression, such as a month. It defines partitions that
        `replace_parts` can overwrite individually. For an unpartitioned table, `supplement` can
        derive additional rows from the written data; both are committed in the same version.
        """
        latest = self._latest()
        version_number = latest.number + 1 if latest else 1
        folders = self._write(rows, part_by)
        version = _Version(
            version_number,
            rows.schema.jsonValue(),
            part_by,
            folders,
            [run] if run else [],
        )
        if supplement:
            supplement_df = supplement(self._read(version, [_UNPARTITIONED]))
            folders["supplement"] = self._write(supplement_df, None)[_UNPARTITIONED]
        self._publish(version)

    def replace_parts(
        self, rows: DataFrame, cleared: DataFrame | None = None, run: str | None = None
    ) -> None:
        """Overwrite the partitions that `rows` map to, leaving all other partitions untouched.

        Partitions that `cleared` maps to are truncated even if `rows` has no data for them.
        """
        current = self._current()
        dropped = (
            set()
            if cleared is None
            else _collect_partition_names(cleared, current.part_by)
        )
        retained = {
            name: folder
            for name, folder in current.folders.items()
            if name not in dropped
        }
        written = self._write(
            rows.select(StructType.fromJson(current.schema).names), current.part_by
        )
        runs = current.runs + [run] if run else current.runs
        self._publish(
            _Version(
                current.number + 1,
                current.schema,
                current.part_by,
                retained | written,
                runs,
            )
        )

    def upsert(
        self, changes: DataFrame, key: Sequence[str], /, **on_update: str
    ) -> None:
        """Update existing rows that match `changes` on `key`, and insert the unmatched changes.

        The key must determine a row's partition, and keys containing a null never match. Only
        affected partitions are rewritten, and a single shuffle serves both matching and writing.
        Updated rows take their values from `changes`, except for columns overridden in `on_update`
        as `name="expression"`, which is evaluated against the existing row.
        """
        current = self._current()
        partition_expr = _partition_name_sql(current.part_by)
        columns = StructType.fromJson(current.schema).names
        change_counts = dict(
            changes.selectExpr(f"{partition_expr} AS part")
            .groupBy("part")
            .count()
            .collect()
        )
        if not change_counts:
            return
        existing_df = self._read(current, change_counts.keys() & current.folders.keys())
        combined_df = with_expr_columns(existing_df, is_change="false").union(
            with_expr_columns(changes.select(columns), is_change="true")
        )
        key_hash = f"xxhash64({', '.join(map(identifier, key))})"
        shuffle_keys = {
            _PARTITION_COLUMN: partition_expr,
            "part_slice": f"pmod({key_hash}, {_tasks_per_partition_sql(existing_df, change_counts)})",
        }
        merged_df = _merged(
            with_expr_columns(combined_df, **shuffle_keys).repartition(*shuffle_keys),
            [*shuffle_keys, *key],
            on_update,
        )
        folder = f"data-{uuid.uuid4().hex}"
        writer = merged_df.select(*columns, _PARTITION_COLUMN).write.option(
            "maxRecordsPerFile", _FILE_ROWS
        )
        writer.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        folders = current.folders | self._parts_in(folder)
        self._publish(
            _Version(
                current.number + 1,
                current.schema,
                current.part_by,
                folders,
                current.runs,
            )
        )

    def append(self, rows: DataFrame, run: str | None = None) -> None:
        """Append `rows` as a new partition. Retrying the latest named run overwrites its rows.

        Earlier partitions are compacted in tiers, so after n appends a read opens O(log n)
        directories and each row has been rewritten O(log n) times.
        """
        current = self._latest() or _Version(0, rows.schema.jsonValue(), None, {}, [])
        new_partition = f"0/{run or uuid.uuid4().hex}"
        folders = {
            name: folder
            for name, folder in current.folders.items()
            if name != new_partition
        }
        version, tier = (
            _Version(current.number + 1, current.schema, None, folders, current.runs),
            0,
        )
        while (
            len(
                tier_partitions := [
                    name for name in folders if name.startswith(f"{tier}/")
                ]
            )
            >= _FOLD_AT
        ):
            compacted_folder = self._write(
                self._read(version, tier_partitions).hint("rebalance"), None
            )[_UNPARTITIONED]
            for name in tier_partitions:
                del folders[name]
            tier += 1
            folders[f"{tier}/{compacted_folder}"] = compacted_folder
        folders[new_partition] = self._write(rows, None)[_UNPARTITIONED]
        self._publish(version)

    def superseded_folders(self) -> list[str]:
        """List data directories unreferenced by the current version (old or uncommitted writes).

        Only the latest version manifest is ever read.
        """
        referenced = {
            folder.partition("/")[0] for folder in self._current().folders.values()
        }
        unreferenced = (
            set(filesystem.list_directory(self.spark, self.path)) - referenced
        )
        return [
            f"{self.path}/{name}"
            for name in sorted(unreferenced)
            if name.startswith("data-")
        ]

    def _write(self, rows: DataFrame, part_by: str | None) -> dict[str, str]:
        folder = f"data-{uuid.uuid4().hex}"
        target_path = f"{self.path}/{folder}"
        if part_by is None:
            rows.write.parquet(target_path)
            return {_UNPARTITIONED: folder}
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = with_expr_columns(
            rows, **{_PARTITION_COLUMN: _partition_name_sql(part_by)}
        ).hint("rebalance", _PARTITION_COLUMN)
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(target_path)
        return self._parts_in(folder)

    def _parts_in(self, folder: str) -> dict[str, str]:
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in filesystem.list_directory(self.spark, f"{self.path}/{folder}")
            if name.startswith(_PARTITION_COLUMN)
        }

    def _read(self, version: _Version, parts: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{version.folders[name]}" for name in sorted(parts)]
        with batched_listing(self.spark):
            return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
                *paths
            )

    def _publish(self, version: _Version) -> None:
        """Commit the manifest, sharding by version number to cap directories at 1,000 entries."""
        digits = f"{version.number:09d}"
        path = f"{self.path}/versions/v{digits[:3]}/v{digits[3:6]}/{digits[6:]}.json"
        filesystem.publish_text(self.spark, path, json.dumps(asdict(version)))

    def _latest(self, folder: str = "versions") -> _Version | None:
        names = filesystem.list_directory(self.spark, f"{self.path}/{folder}")
        for name in sorted(names, reverse=True):
            if name.endswith(".json"):
                text = filesystem.read_text(self.spark, f"{self.path}/{folder}/{name}")
                return _Version(**json.loads(text))
            if name.startswith("v") and (version := self._latest(f"{folder}/{name}")):
                return version
        return None

    def _current(self) -> _Version:
        version = self._latest()
        if version is None:
            raise MissingTableError(f"no complete table has been saved in {self.path}")
        return version


def get_output_table(spark: SparkSession, output: str | None, name: str) -> SavedTable:
    """Return the table `name` under `output`, or a new scratch table if `output` is not set."""
    return SavedTable(
        spark, f"{output}/{name}" if output else new_scratch_path(spark, name)
    )


def _merged(
    rows: DataFrame, key: Sequence[str], on_update: Mapping[str, str]
) -> DataFrame:
    """Merge rows flagged `is_change` into the existing rows by key, inserting unmatched changes."""
    key_columns = [identifier(name) for name in key]
    update_exprs = {
        identifier(name): on_update.get(name, f"new_values.{identifier(name)}")
        for name in rows.columns
        if name not in (*key, "is_change")
    }
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    key_window = f"OVER (PARTITION BY {', '.join(key_columns)})"
    flagged_df = with_expr_columns(
        rows,
        is_matched=f"{key_not_null} AND max(is_change) {key_window} AND NOT min(is_change) {key_window}",
        new_values=f"first(if(is_change, struct({', '.join(update_exprs)}), NULL), true) {key_window}",
    )
    return flagged_df.filter("NOT (is_change AND is_matched)").selectExpr(
        *key_columns,
        *(
            f"if(is_matched, {expr}, {column}) AS {column}"
            for column, expr in update_exprs.items()
        ),
    )


def _tasks_per_partition_sql(
    existing_df: DataFrame, change_counts: dict[str, int]
) -> str:
    """Build SQL for each partition's task count: one per existing or estimated incoming file."""
    file_counts = Counter(
        path.split("/")[-2].partition("=")[2] for path in existing_df.inputFiles()
    )
    file_counts.update(
        {
            partition: row_count // _FILE_ROWS
            for partition, row_count in change_counts.items()
        }
    )
    when_clauses = " ".join(
        f"WHEN '{partition}' THEN {count}"
        for partition, count in file_counts.items()
        if count > 1
    )
    return (
        f"CASE {_PARTITION_COLUMN} {when_clauses} ELSE 1 END" if when_clauses else "1"
    )


def _collect_partition_names(rows: DataFrame, part_by: str) -> set[str]:
    return {
        name
        for (name,) in rows.selectExpr(_partition_name_sql(part_by))
        .distinct()
        .collect()
    }


def _partition_name_sql(part_by: str) -> str:
    """Build SQL for a partition's directory name: its value if path-safe, otherwise a hash."""
    value = f"coalesce(string({part_by}), '')"
    return f"if({full_match(value, '[0-9a-z_-]{1,30}')}, {value}, md5({value}))"
