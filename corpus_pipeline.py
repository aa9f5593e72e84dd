"""Pipeline that turns raw documents into packed training sequences.

Each stage is called as `stage(spark, docs, sf_dir)`, where the data directory contains `labels`
and `benchmark`. All stages but the last are filters that preserve every input column, regardless
of its name. Null text is treated as empty, and null ids sort last when breaking ties. Duplicate
rows get the same outcome in the toxicity and decontamination stages, are reduced to one row by
either deduplication stage, and are packed individually. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from loantide.filesystem import qualify_path
from loantide.llm import queries
from loantide.llm.corpus import read_table
from loantide.llm.decontamination import drop_contaminated
from loantide.llm.exact_dedup import drop_exact_duplicates
from loantide.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from loantide.sources.saved_table import get_output_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised classifier flags as toxic."""
    return queries.train_toxicity_model(spark, docs, sf_dir).drop_toxic(
        docs, queries.TOXIC_FROM
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster linked by 80% Jaccard similarity of five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all if shorter."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and its offset in that sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet.

    If `output` is set, results are persisted there as tables named after their stages. A rerun on
    the same data directory resumes after the last completed stage, so use a new `output` whenever
    the input tables change.
    """
    docs = read_table(spark, sf_dir, "documents")
    source_path = qualify_path(spark, sf_dir)
    for name, stage in STAGES:
        output_table = get_output_table(spark, output, name)
        if not output_table.has_run(source_path):
            output_table.replace(stage(spark, docs, sf_dir), run=source_path)
        docs = output_table.read()
    return docs
