"""Corpus jobs with their production settings. Each is called as `job(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.functions.sql import with_expr_columns, aliased_columns
from loantide.llm import packing
from loantide.llm.corpus import in_fold, read_table
from loantide.llm.decontamination import find_contamination
from loantide.llm.exact_dedup import find_duplicate_groups
from loantide.llm.jaccard_join import SimilarityConfig, find_similar_groups
from loantide.llm.language_model import score_documents
from loantide.llm.quality import fit_quality
from loantide.llm.token_counts import count_tokens
from loantide.llm.token_shards import write_shards
from loantide.llm.toxicity import ToxicityModel, fit_toxicity
from loantide.llm.url_filter import classify_urls, create_rule_table
from loantide.llm.vocabularies import get_tokenizer_path
from loantide.runtime import new_scratch_path

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_TOKENS = 1024
CONTEXT_TOKENS = 4096
GOOD_FROM, TOXIC_FROM = 0.7, 0.5

# The fold held out from each model's training data, as (fold, number of folds).
LANGUAGE_HOLDOUT = (1, 5)
QUALITY_HOLDOUT = (2, 4)
TOXICITY_HOLDOUT = (0, 5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the rules that match its URL and its aliases."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed position of each piece of `docs`, with a checksum replacing its token ids."""
    pieces = packing.tokenize_into_pieces(
        docs, get_tokenizer_path(BYTE_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        with_expr_columns(pieces, ids_crc32="crc32(ids)").drop("ids"), SEQUENCE_TOKENS
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability over all subword segmentations and under a word model."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(
        docs, get_tokenizer_path(PIECE_TOKENIZER), in_fold(*LANGUAGE_HOLDOUT)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        *aliased_columns(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
            contaminated="n_hit > 0",
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*QUALITY_HOLDOUT)
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(model.score(docs), held_out, GOOD_FROM)


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, and read back each document's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "shards")
    shards = write_shards(docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER), END_ID)
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication of whitespace-normalized text."""
    groups = find_duplicate_groups(
        read_table(spark, data_dir, "documents"), text_sha256="sha2(text, 256)"
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_toxicity_model(spark, docs, data_dir).score(docs)
    return _select_predictions(scores, in_fold(*TOXICITY_HOLDOUT), TOXIC_FROM)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity classifier on `docs` using the labeling functions and 80% of the labels."""
    held_out = in_fold(*TOXICITY_HOLDOUT)
    return fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic", held_out))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_TOKENIZER)
    )
    return with_expr_columns(counts, over_limit=f"n_tokens > {CONTEXT_TOKENS}")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 90% Jaccard similarity on word 3-grams."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_similar_groups(docs, SimilarityConfig(words=3, percent=90))
    return groups.select("doc_id", "n_shingles", "component_id")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
