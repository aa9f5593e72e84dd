"""Helpers for reading corpus tables and for keying, splitting and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.llm.execution import StagedTable, stage
from loantide.llm.sifting import bloom_filter_join
from loantide.sources.tables import table_path

DOC_ID = "cast(doc_id AS bigint)"
TEXT = "coalesce(cast(text AS string), '')"

# Document keys are non-null and deterministic, and distinguish different texts that share an id.
# Keys sort by id, with null ids last.
DOC_KEY = f"named_struct('unnamed', doc_id IS NULL, 'doc_id', {DOC_ID}, 'version', xxhash64({TEXT}))"
DOC_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, version: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document `key` and `text`, replacing null text with an empty string."""
    return docs.selectExpr(f"{DOC_KEY} AS key", f"{TEXT} AS text")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; false if null."""
    return F.expr(f"crc32(cast(doc_id AS string)) % {n_folds} <=> {fold}")


def stage_consistent_labels(labels: DataFrame) -> StagedTable:
    """Stage one binary `label` per `doc_id` for joining to documents.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are dropped.
    """
    consistent_labels = (
        labels.selectExpr(f"{DOC_ID} AS doc_id", "try_cast(label AS int) AS given")
        .filter("doc_id IS NOT NULL AND given IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("given").alias("label"), F.max("given").alias("highest"))
        .filter("label = highest")
    )
    return stage(consistent_labels.select("doc_id", "label"))


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `docs` by document key against the `key` column of `keys`."""
    return bloom_filter_join(
        _to_keyed_structs(docs), stage(keys.select("key")), "key", "left_anti"
    ).select("row.*")


def deduplicate_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of `docs` per document marked as kept in `decisions(key, kept, repeats)`.

    Only dropped or duplicated keys are joined, so most other rows avoid a shuffle.
    """
    affected_keys = stage(
        decisions.filter("NOT kept OR repeats > 1").select("key", "kept"),
        repeated="count_if(kept)",
    )
    joined = bloom_filter_join(_to_keyed_structs(docs), affected_keys, "key", "left")
    deduped = joined.filter("kept IS NULL").select("row")
    if affected_keys.measures["repeated"]:
        deduped = deduped.union(
            joined.filter("kept").dropDuplicates(["key"]).select("row")
        )
    return deduped.select("row.*")


def _to_keyed_structs(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct alongside its key to avoid collisions with input column names."""
    return docs.selectExpr(f"{DOC_KEY} AS key", "struct(*) AS row")
