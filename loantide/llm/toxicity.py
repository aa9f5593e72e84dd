"""A toxicity classifier trained by weak supervision.

1. Labeling functions (lexicons and patterns) vote on every document. If labels are available, more
   lexicons of words and stems are mined from them to cover other languages and local slang.
2. A generative label model estimates the labeling functions' accuracies and correlations from
   their votes on the whole corpus. It assigns every document a probability of being toxic.
3. A logistic regression on words and stems is fitted to these soft labels. Only this model is used
   for scoring, and it generalizes to terms that no labeling function covers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loantide.functions.sql import aliased_columns
from loantide.llm.corpus import DOC_ID, TEXT, stage_consistent_labels, select_texts
from loantide.llm.execution import (
    to_list_array,
    map_text_batches,
    to_numpy,
    stage,
    sum_text_batches,
    score_text_column,
)
from loantide.llm.label_model import LabelModel
from loantide.llm.sifting import bloom_filter_join
from loantide.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    LabelingFunctionApplier,
    Lexicon,
    TermIndex,
    LabelingFunction,
    is_stem,
    extract_term_sets,
)
from loantide.llm.words import Words, mix64, segment_sums
from loantide.runtime import create_small_dataframe

MAX_EXAMPLES = 20_000
MAX_TERMS = 8192
MAX_LABELING_FUNCTIONS = 20

# Minimum log-likelihood ratio to select a term. About 1 in 30,000 terms reaches it by chance.
_MIN_EVIDENCE = 8.0
# Minimum term precision for a high-confidence lexicon, any lexicon, and a classifier feature.
_SURE, _LIKELY, _POSSIBLE = 0.9, 0.6, 0.4
_HIGH_CONFIDENCE_LEXICONS = 3
_SKETCH_SIZE = 8
_REGULARIZATION = 0.05
_FIT_TASK_BYTES = 8 << 20


@dataclass(frozen=True)
class _Sample:
    """A training sample of `text` and `target` rows, with the row count and the sum of targets."""

    rows: DataFrame
    count: int
    toxic: float


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted classifier, with the labeling functions and label model used to train it."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and toxicity probability `score` for all rows, even empty or duplicate."""
        return docs.select(
            *aliased_columns(doc_id=DOC_ID), self._chance().alias("score")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below `threshold`, with all columns and without a shuffle."""
        return docs.filter(self._chance() < threshold)

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Report each labeling function's estimated accuracy, firing rates and dependency."""
        model, rows = self.label_model, []
        for index, (labeling_function, parent) in enumerate(
            zip(self.voters, model.parents, strict=True)
        ):
            dependency = (self.voters[parent].name, model.correlations[index, parent])
            rates = (model.accuracies[index], *model.firing_rates[:, index])
            rows.append(
                (
                    labeling_function.name,
                    *rates,
                    *(dependency if parent != index else (None, None)),
                )
            )
        schema = (
            "voter string, accuracy double, rate_if_clean double, rate_if_toxic double, "
            "depends_on string, correlation double"
        )
        return create_small_dataframe(spark, rows, schema)

    def _chance(self) -> Column:
        term_index = TermIndex(self.terms)
        weights = self.weights
        intercept = self.intercept

        def predict_proba(texts: list[bytes]) -> np.ndarray:
            feature_indices, offsets = term_index.found_in(texts)
            return np.exp(
                -np.logaddexp(
                    0, -intercept - segment_sums(weights[feature_indices], offsets)
                )
            )

        return score_text_column(predict_proba, F.expr(TEXT))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    labeling_functions: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on `docs`, with optional 0/1 `labels(doc_id, label)` for a subset.

    The label model is fitted on the votes for all documents. Lexicons are mined from about
    `max_examples` labeled texts. The classifier is fitted on a corpus sample of the same size, using
    the labeling functions' terms plus the `max_terms` most discriminative terms. Both samples are
    drawn by text hash and drop near-duplicates, whose shared words would otherwise look predictive.

    Null and conflicting labels are ignored. If no labeling function fires, every text scores low.
    """
    if labels is None:
        labels = create_small_dataframe(
            docs.sparkSession, [], "doc_id bigint, label int"
        )
    known_labels = stage_consistent_labels(labels)
    examples = bloom_filter_join(select_texts(docs), known_labels, "doc_id")
    labeling_functions = (
        *labeling_functions,
        *_mine_lexicons(
            _sample_examples(examples, examples.count(), max_examples), max_terms
        ),
    )
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"needs 1 to {MAX_LABELING_FUNCTIONS} voters, those mined from labels included"
        )

    applier = LabelingFunctionApplier(labeling_functions)
    label_model, num_docs = _fit_label_model(
        select_texts(docs), known_labels.lookup, applier
    )

    def predict_soft_labels(texts: list[bytes]) -> np.ndarray:
        return label_model.posterior(applier.spelled_out(applier.votes(texts)))

    docs_with_labels = select_texts(docs).join(known_labels.lookup, "doc_id", "left")
    sample = _sample_examples(
        docs_with_labels, num_docs, max_examples, predict_soft_labels
    )
    terms = np.union1d(
        _select_discriminative_terms(sample, _POSSIBLE, max_terms)[0], applier.terms
    )
    return ToxicityModel(
        terms, *_fit_classifier(sample, terms), labeling_functions, label_model
    )


def _fit_label_model(
    docs: DataFrame, known_labels: DataFrame, applier: LabelingFunctionApplier
) -> tuple[LabelModel, int]:
    """Return the fitted label model and document count. Only vote pattern counts are collected."""
    doc_votes = map_text_batches(
        docs,
        lambda batch, texts: [batch["doc_id"], applier.votes(texts)],
        "doc_id bigint, votes bigint",
    )
    patterns = (
        doc_votes.join(known_labels, "doc_id", "left")
        .groupBy("label", "votes")
        .count()
        .toArrow()
    )
    patterns = patterns.sort_by([("label", "ascending"), ("votes", "ascending")])
    labels, votes, counts = (
        to_numpy(patterns[name]) for name in ("label", "votes", "count")
    )
    return LabelModel.fit(
        applier.spelled_out(votes), labels.astype(float), counts
    ), int(counts.sum())


def _sample_examples(
    docs: DataFrame,
    num_docs: int,
    sample_size: int,
    fallback_labeler: Callable | None = None,
) -> _Sample:
    """Sample about `sample_size` rows as `text` and `target` (the label, else `fallback_labeler`).

    A text is dropped as a near-duplicate if earlier texts share at least half its MinHash values.
    """

    def compute_sketches(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        words = Words.of([text + b" ." for text in texts])
        shingles = words.shingles(words.hashes(), 3)
        start_offsets = words.shingle_bounds(3)[:-1]
        min_hashes = [
            np.minimum.reduceat(mix64(shingles + np.uint64(seed)), start_offsets).view(
                np.int64
            )
            for seed in range(_SKETCH_SIZE)
        ]
        sketches = to_list_array(
            np.column_stack(min_hashes).ravel(),
            np.arange(len(texts) + 1) * _SKETCH_SIZE,
        )
        target = (
            pc.coalesce(batch["label"], fallback_labeler(texts))
            if fallback_labeler
            else batch["label"]
        )
        return [batch["draw"], target, batch["text"], sketches]

    sampled = (
        docs.filter(f"pmod(xxhash64(text), {max(num_docs, 1)}) < {sample_size}")
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
        .withColumn("draw", F.xxhash64("text"))
    )
    schema = "draw bigint, target double, text string, sketch array<bigint>"
    sampled = stage(map_text_batches(sampled, compute_sketches, schema)).rows
    representatives = stage(
        sampled.selectExpr("draw", "target", "explode(sketch) AS least")
        .withColumn("earliest", F.min("draw").over(Window.partitionBy("least")))
        .groupBy("draw", "target")
        .agg(F.expr("count_if(draw = earliest) AS own"))
        .filter(f"own > {_SKETCH_SIZE // 2}"),
        toxic="coalesce(sum(target), 0D)",
    )
    deduplicated = sampled.join(representatives.lookup, "draw", "left_semi").select(
        "target", "text"
    )
    return _Sample(
        deduplicated, representatives.count, representatives.measures["toxic"]
    )


def _select_discriminative_terms(
    sample: _Sample, min_precision: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly associated with toxicity, and the precision of each."""

    def count_terms(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        terms, offsets = extract_term_sets(texts)
        return [
            terms,
            np.repeat(to_numpy(batch["target"]), np.diff(offsets)),
            np.ones(len(terms)),
        ]

    base_rate = (sample.toxic + 0.5) / (sample.count + 1)
    log_likelihood_ratio = (
        f"toxic * ln(share / {base_rate}D)"
        f" + (texts - toxic) * ln(greatest(1 - share, 1e-12) / {1 - base_rate}D)"
    )
    top_terms = (
        sum_text_batches(
            sample.rows, count_terms, "term bigint, toxic double, texts double"
        )
        .withColumn("share", F.expr("toxic / texts"))
        .filter(f"share >= {max(min_precision, base_rate)}D")
        .withColumn("evidence", F.expr(log_likelihood_ratio))
        .filter(f"evidence >= {_MIN_EVIDENCE}")
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return to_numpy(top_terms["term"]), to_numpy(top_terms["share"])


def _mine_lexicons(sample: _Sample, max_terms: int) -> list[Lexicon]:
    """Build lexicons of discriminative terms, grouped by type (word or stem) and confidence."""
    terms, precisions = _select_discriminative_terms(sample, _LIKELY, max_terms)
    stem_mask = is_stem(terms)
    high_confidence = precisions >= _SURE
    buckets = (terms >> 1) % _HIGH_CONFIDENCE_LEXICONS
    masks = {
        f"sure words {n + 1}": ~stem_mask & high_confidence & (buckets == n)
        for n in range(_HIGH_CONFIDENCE_LEXICONS)
    }
    masks["likely words"] = ~stem_mask & ~high_confidence
    masks |= {
        "sure stems": stem_mask & high_confidence,
        "likely stems": stem_mask & ~high_confidence,
    }
    return [
        Lexicon(name, tuple(terms[mask].tolist()))
        for name, mask in masks.items()
        if mask.any()
    ]


def _fit_classifier(sample: _Sample, terms: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize cross-entropy against the targets.

    Texts with the same terms are aggregated into one row per class, weighted by their summed class
    probabilities. Weights are non-negative so that adding benign words can't mask toxic content.
    """
    term_index = TermIndex(terms)
    training_data = stage(
        map_text_batches(
            sample.rows,
            lambda batch, texts: [
                batch["target"],
                to_list_array(*term_index.found_in(texts)),
            ],
            "target double, places array<int>",
        )
        .groupBy("places")
        .agg(F.expr("array(sum(1 - target), sum(target)) AS weights"))
        .selectExpr(
            "cast(places AS array<string>)", "posexplode(weights) AS (label, weight)"
        ),
        with_terms="count_if(size(places) > 0)",
    )
    if not training_data.measures["with_terms"] or not 0 < sample.toxic < sample.count:
        odds = (sample.toxic + 0.1) / (sample.count - sample.toxic + 1)
        return np.zeros(len(terms)), float(np.log(odds))
    vocabulary = [str(index) for index in range(len(terms))]
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "places", "features"
    ).transform(training_data.rows)
    model = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION / sample.count,
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(terms), np.zeros(len(terms))),
    ).fit(vectors.coalesce(-(-training_data.size // _FIT_TASK_BYTES)))
    return model.coefficients.toArray(), model.intercept
