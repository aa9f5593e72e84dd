"""Score documents by their marginal probability under a unigram model of subword pieces.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word
lattices, and its log probability is the sum of theirs. Each distinct word is therefore scored only
once. The most frequent words are broadcast for a map-side lookup, which also removes the hot keys
from the join that handles the remaining words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.sql import aliased_columns
from loantide.llm.corpus import DOC_ID, TEXT
from loantide.llm.execution import (
    to_list_array,
    map_text_batches,
    to_numpy,
    broadcast_per_worker,
    stage,
    sum_text_batches,
)
from loantide.llm.lattice import Lattices, PieceTrie, load_vocabulary
from loantide.llm.words import Words, segment_sums

MAX_BROADCAST_WORDS = 1 << 18

_BROADCAST_WORD_BYTES = 32
_LOOKUP_BATCH_BYTES = 4 << 20
_LATTICE_BATCH_BYTES = 1 << 18
# Strength of the vocabulary prior, as a pseudo-count of observed pieces.
_PRIOR_PIECES = 10_000
_PRIOR_END_PROBABILITY = 0.001


def score_documents(
    docs: DataFrame,
    model_path: str,
    held_out: Column | None = None,
    rounds: int = 1,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Compute the log10 probability of each row's text, training on rows that aren't `held_out`.

    Tokens are the words split on ASCII whitespace, with A-Z lowercased, plus one end-of-sequence
    (EOS) token. The SentencePiece model supplies the pieces and their initial weights. Each of the
    `rounds` of expectation maximization fits the weights to the training texts; pieces are fixed.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    (N), `base_score` and `score`. The baseline is a word model that gives a token seen c times the
    probability (c + 0.5) / (N + 0.5 (V + 1)), with V distinct training tokens. A null or empty
    text is scored as EOS only. Duplicate rows are each counted and scored. Without training rows,
    the vocabulary's weights apply unchanged. `broadcast_words` only affects performance.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts_df = docs.select(
        *aliased_columns(doc_id=DOC_ID, text=TEXT), is_held_out.alias("held_out")
    )
    word_counts = stage(
        _count_words(texts_df),
        tokens="coalesce(sum(count), 0)",
        distinct="count_if(count > 0)",
        ends="coalesce(sum(if(length(word) = 0, count, 0)), 0)",
    )
    num_tokens, vocab_size, eos_count = (
        word_counts.measures[name] for name in ("tokens", "distinct", "ends")
    )
    words_df = word_counts.rows.filter("length(word) > 0")

    pieces, prior = load_vocabulary(model_path)
    get_trie = broadcast_per_worker(docs.sparkSession, PieceTrie, pieces)
    weights = _fit_piece_weights(
        words_df.filter("count > 0"), eos_count, get_trie, prior, rounds
    )
    word_scores = stage(_score_words(words_df, get_trie, weights))
    frequent_words = (
        word_scores.rows.filter(f"length(word) <= {_BROADCAST_WORD_BYTES}")
        .filter(F.col("count") > num_tokens // (32 * broadcast_words + 1))
        .orderBy(F.desc("count"), "word")
        .limit(broadcast_words)
        .toArrow()
    )
    partial_scores_df = stage(_sum_frequent_word_scores(texts_df, frequent_words)).rows
    rare_scores_df = (
        partial_scores_df.selectExpr("row", "explode(rare) AS word")
        .join(word_scores.lookup, "word")
        .groupBy("row")
        .agg(
            *aliased_columns(
                rare_known="count_if(count > 0)",
                rare_base="sum(log10(count + 0.5D))",
                rare_score="sum(score)",
            )
        )
    )
    eos_log_count, log_normalizer = np.log10(
        [eos_count + 0.5, num_tokens + 0.5 * (vocab_size + 1)]
    ).tolist()
    return partial_scores_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "held_out",
        *aliased_columns(
            n_tokens="n_words + 1",
            n_known=f"known + coalesce(rare_known, 0) + {min(eos_count, 1)}",
            train_tokens=f"{num_tokens}L",
            base_score=f"base + coalesce(rare_base, 0) + {eos_log_count}D - (n_words + 1) * {log_normalizer}D",
            score=f"score + coalesce(rare_score, 0) + {float(weights[-1] / np.log(10))}D",
        ),
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    """Return every `word` in the corpus with its training `count`. The empty word denotes EOS."""

    def count_batch(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        words = Words.of(texts)
        is_training = ~to_numpy(batch["held_out"])
        encoded = words.spelled().dictionary_encode()
        train_word_ids = to_numpy(encoded.indices)[np.repeat(is_training, words.counts)]
        counts = np.bincount(train_word_ids, minlength=len(encoded.dictionary))
        vocab = pa.concat_arrays(
            [encoded.dictionary, pa.array([b""], pa.large_binary())]
        )
        return [vocab, np.append(counts, is_training.sum())]

    return sum_text_batches(
        texts_df.select("held_out", "text"), count_batch, "word binary, count bigint"
    )


def _fit_piece_weights(
    words_df: DataFrame,
    eos_count: int,
    get_trie: Callable[[], PieceTrie],
    prior: np.ndarray,
    rounds: int,
) -> np.ndarray:
    """Fit each piece's natural log probability with EM. The last entry is for EOS."""
    prior = np.append(prior * (1 - _PRIOR_END_PROBABILITY), _PRIOR_END_PROBABILITY)
    weights = np.log(prior)
    for _ in range(rounds):
        piece_counts = _PRIOR_PIECES * prior + _expected_piece_counts(
            words_df, get_trie, weights
        )
        piece_counts[-1] += eos_count
        weights = np.log(piece_counts / piece_counts.sum())
    return weights


def _expected_piece_counts(
    words_df: DataFrame, get_trie: Callable[[], PieceTrie], weights: np.ndarray
) -> np.ndarray:
    def compute_expected_counts(batch: pa.RecordBatch, words: list[bytes]) -> tuple:
        piece_counts = Lattices(get_trie(), words).expected_uses(
            weights, to_numpy(batch["count"])
        )
        return np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]

    input_df = words_df.selectExpr("word AS text", "count")
    table = sum_text_batches(
        input_df,
        compute_expected_counts,
        "piece bigint, uses double",
        _LATTICE_BATCH_BYTES,
    ).toArrow()
    return np.bincount(to_numpy(table["piece"]), to_numpy(table["uses"]), len(weights))


def _score_words(
    words_df: DataFrame, get_trie: Callable[[], PieceTrie], weights: np.ndarray
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch, words: list[bytes]) -> list:
        scores = Lattices(get_trie(), words).log_probabilities(weights) / np.log(10)
        return [batch["text"], batch["count"], scores]

    input_df = words_df.selectExpr("word AS text", "count")
    return map_text_batches(
        input_df,
        score_batch,
        "word binary, count bigint, score double",
        _LATTICE_BATCH_BYTES,
    )


def _sum_frequent_word_scores(
    texts_df: DataFrame, frequent_words: pa.Table
) -> DataFrame:
    """Sum the scores of each row's frequent words and list its remaining words in `rare`."""
    counts = to_numpy(frequent_words["count"])
    terms = (counts > 0, np.log10(counts + 0.5), to_numpy(frequent_words["score"]))
    vocab = frequent_words["word"].combine_chunks().cast(pa.large_binary())
    broadcast_lookup = texts_df.sparkSession.sparkContext.broadcast(
        (vocab, [np.append(term, 0) for term in terms])
    )

    def sum_batch_scores(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        words, (vocab, terms) = Words.of(texts), broadcast_lookup.value
        word_ids = to_numpy(pc.index_in(words.spelled(), vocab).fill_null(len(vocab)))
        sums = [segment_sums(term[word_ids], words.bounds) for term in terms]
        rare_indices = np.flatnonzero(word_ids == len(vocab))
        rare_words = to_list_array(
            words.spelled(rare_indices), np.searchsorted(rare_indices, words.bounds)
        )
        return [batch["doc_id"], batch["held_out"], words.counts, *sums, rare_words]

    schema = (
        "doc_id bigint, held_out boolean, n_words bigint, "
        "known bigint, base double, score double, rare array<binary>"
    )
    sums_df = map_text_batches(texts_df, sum_batch_scores, schema, _LOOKUP_BATCH_BYTES)
    return sums_df.withColumn("row", F.monotonically_increasing_id())
