"""An NBSVM quality classifier: an SVM on Naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of word and word-shape n-grams. Each binary feature is scaled by
its log-count ratio between good and bad texts, and a linear hinge-loss model is fitted on the
scaled features.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.llm.corpus import stage_consistent_labels, select_texts
from loantide.llm.execution import (
    to_list_array,
    map_text_batches,
    to_numpy,
    stage,
    sum_text_batches,
    score_text_column,
)
from loantide.llm.hinge import fit_hinge
from loantide.llm.sifting import bloom_filter_join
from loantide.llm.words import (
    Words,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    segment_unique,
    segment_sums,
)

MAX_EXAMPLES = 20_000

# Use separate hash spaces so that the many word features can't collide with the few shapes.
_WORD_BITS, _SHAPE_BITS = 18, 16
_BIAS_INDEX = (1 << _WORD_BITS) + (1 << _SHAPE_BITS)
_BLOCK_BYTES = 32 << 20
_CALIBRATION_FOLDS = 5
_PRIOR_SIGMOID = np.array([3.0, 0.0])
_OTHER_LETTERS = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_SHAPE_OF_BYTE = bytes.maketrans(
    string.ascii_uppercase.encode() + _OTHER_LETTERS + string.digits.encode(),
    b"A" * 26 + b"a" * len(_OTHER_LETTERS) + b"0" * 10,
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model whose log odds of good quality are the sum of a text's n-gram `weights`."""

    weights: np.ndarray
    duality_gap: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, P(label = 1), for every row, even empty or duplicate ones."""
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_proba(texts: list[bytes]) -> np.ndarray:
            features, offsets = extract_ngram_sets(texts)
            return _sigmoid(segment_sums(broadcast_weights.value[features], offsets))

        return select_texts(docs).select(
            "doc_id", score_text_column(predict_proba, F.col("text")).alias("score")
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 0.01,
    rounds: int = 8,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train the classifier on the documents that have a 0/1 label in `labels(doc_id, label)`.

    Log-count ratios use all labeled documents. The SVM, with penalty `cost` and `rounds` of
    descent, is fitted on about `max_examples` distinct examples, sampled by text hash. A fifth of
    that sample is held out from both steps to calibrate margins into probabilities (Platt scaling).

    Null and conflicting labels are ignored. If there are no labels, every text scores 0.5.
    """

    def featurize(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        return [
            batch["draw"],
            batch["label"],
            to_list_array(*extract_ngram_sets(texts)),
        ]

    labeled_df = bloom_filter_join(
        select_texts(docs), stage_consistent_labels(labels), "doc_id"
    )
    labeled_df = labeled_df.selectExpr("xxhash64(text) AS draw", "label", "text")
    is_sampled = F.expr(f"pmod(draw, {max(labeled_df.count(), 1)}) < {max_examples}")
    is_held_out = is_sampled & F.expr(f"pmod(hash(draw), {_CALIBRATION_FOLDS}) = 0")
    ratios = _log_count_ratios(labeled_df.filter(~is_held_out))

    schema = "draw bigint, label int, features array<int>"
    examples = stage(
        map_text_batches(labeled_df.filter(is_sampled).distinct(), featurize, schema)
    )
    num_blocks = max(-(-examples.size // _BLOCK_BYTES), 1)
    svm = fit_hinge(
        examples.rows.filter(~is_held_out), ratios, cost, rounds, num_blocks
    )
    weights = svm.weights * ratios
    slope, intercept = _calibrate(examples.rows.filter(is_held_out), weights)
    weights *= slope
    weights[_BIAS_INDEX] += intercept
    return QualityModel(weights, svm.duality_gap)


def extract_ngram_sets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array and its offsets.

    The features are lowercased word 1- and 2-grams, word-shape 1- to 3-grams, and a bias term. A
    shape distinguishes uppercase letters, other letters and digits, preserves punctuation, and
    flags whether the word repeats the previous one.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds] = False
    shapes = _word_shapes(texts, words) << np.uint64(1) | is_repeat[:-1]

    ngram_specs = [(hashes, n, _WORD_BITS, 0) for n in (1, 2)]
    ngram_specs += [(shapes, n, _SHAPE_BITS, 1 << _WORD_BITS) for n in (1, 2, 3)]
    offsets = sizes_to_offsets(len(ngram_specs) * words.counts + 1)
    features = np.full(offsets[-1], _BIAS_INDEX, np.int32)
    starts = offsets[:-1]
    for values, n, hash_bits, base_index in ngram_specs:
        sizes = np.diff(words.shingle_bounds(n))
        buckets = mix64(words.shingles(values, n)) >> np.uint64(64 - hash_bits)
        features[concat_ranges(starts, sizes)] = buckets.view(np.int64) + base_index
        starts = starts + sizes
    return segment_unique(features, offsets)


def _word_shapes(texts: Sequence[bytes], words: Words) -> np.ndarray:
    """Pack the character classes of each word's first byte and last two bytes into an integer."""
    char_classes = np.frombuffer(
        b" ".join([b"", *texts]).translate(_SHAPE_OF_BYTE), np.uint8
    )
    positions = (words.starts, np.maximum(words.ends - 2, words.starts), words.ends - 1)
    first, second_last, last = (
        char_classes[position].astype(np.uint64) for position in positions
    )
    return first << np.uint64(16) | second_last << np.uint64(8) | last


def _log_count_ratios(labeled_df: DataFrame) -> np.ndarray:
    """Compute the log ratio of each feature's relative document frequency in good vs. bad texts.

    Both frequencies get the same smoothing, so the log ratio of a rare feature stays near 0.
    """

    def count_features(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        features, offsets = extract_ngram_sets(texts)
        is_positive = np.repeat(to_numpy(batch["label"]) == 1, np.diff(offsets))
        neg_counts, pos_counts = (
            np.bincount(features[mask], minlength=_BIAS_INDEX + 1)
            for mask in (~is_positive, is_positive)
        )
        observed = np.flatnonzero(neg_counts + pos_counts > 0)
        return [observed, neg_counts[observed], pos_counts[observed]]

    table = sum_text_batches(
        labeled_df, count_features, "feature bigint, bad bigint, good bigint"
    ).toArrow()
    counts = np.zeros((2, _BIAS_INDEX + 1))
    counts[:, to_numpy(table["feature"])] = to_numpy(table["bad"]), to_numpy(
        table["good"]
    )
    class_counts = np.maximum(counts[:, _BIAS_INDEX:], 1)
    neg_freqs, pos_freqs = counts / class_counts + 1 / class_counts.min()
    ratios = np.log(pos_freqs / neg_freqs)
    ratios[_BIAS_INDEX] = 1
    return ratios


def _calibrate(examples_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept to the examples' margins using Newton's method."""
    broadcast_weights = examples_df.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def compute_margin(features: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(to_numpy(features.value_lengths()))
        return pa.array(
            segment_sums(broadcast_weights.value[to_numpy(features.flatten())], offsets)
        )

    table = examples_df.select(
        "label", compute_margin("features").alias("margin")
    ).toArrow()
    design_matrix = np.column_stack([to_numpy(table["margin"]), np.ones(len(table))])
    params = _PRIOR_SIGMOID
    for _ in range(100):
        probs = _sigmoid(design_matrix @ params)
        gradient = (
            design_matrix.T @ (probs - to_numpy(table["label"]))
            + params
            - _PRIOR_SIGMOID
        )
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = params - step / max(2 * np.abs(step).max(), 1)
    return params


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
