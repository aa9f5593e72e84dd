"""Tests for lattice probabilities against a reference that enumerates every segmentation."""

import math
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loantide.llm import queries
from loantide.llm.language_model import score_documents
from loantide.llm.lattice import Lattices, PieceTrie, load_vocabulary
from loantide.llm.vocabularies import WORD_BOUNDARY_MARKER, get_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    tokenize_words,
)
from tests.support import assert_rows, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
WORD_MARK_BYTES = WORD_BOUNDARY_MARKER.encode()


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_TOKENIZER)


def segmentations(text, pieces):
    if not text:
        yield []
    for piece_id, piece in enumerate(pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(text[len(piece) :], pieces)
            )


def make_unigram_model(piece_probs):
    """Serialize a SentencePiece unigram model protobuf with short synthetic pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, kind):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )

    normal, unknown = 1, 2
    pieces = (
        encode_piece(text, math.log(prob), normal) for text, prob in piece_probs.items()
    )
    return encode_piece("<unk>", 0, unknown) + b"".join(pieces)


def reference_word_model_rows(rows, is_held_out):
    docs = [(doc_id, [*tokenize_words(text), " end"]) for doc_id, text in rows]
    counts = Counter(
        t for doc_id, tokens in docs if not is_held_out(doc_id) for t in tokens
    )
    total = counts.total()
    denominator = total + 0.5 * (len(counts) + 1)
    for doc_id, tokens in docs:
        score = sum(math.log10((counts[token] + 0.5) / denominator) for token in tokens)
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            t in counts for t in tokens
        ), total, score


@pytest.mark.parametrize("copies", [1, 10, 30, 50, 130])
def test_forward_backward_sums_over_all_segmentations(copies):
    pieces = [
        WORD_MARK_BYTES,
        WORD_MARK_BYTES + b"a",
        b"a",
        b"b",
        b"ab",
        b"aba",
        b"bab",
        b"aa",
        b"x",
    ]
    words = [b"a", b"abab", b"aaaaab", b"babaab", b"abab" + b"x" * 200 + b"aaba"]
    weights = np.log(np.arange(1, 10) / 45)
    counts = np.array([1, 2, 3, 4, 5])
    log_probs = []
    piece_counts = np.zeros(len(pieces))
    for word, count in zip(words, counts, strict=True):
        paths = list(segmentations(WORD_MARK_BYTES + word, pieces))
        log_probs.append(np.logaddexp.reduce([weights[path].sum() for path in paths]))
        for path in paths:
            np.add.at(
                piece_counts, path, count * np.exp(weights[path].sum() - log_probs[-1])
            )
    lattices = Lattices(PieceTrie(pieces), words * copies)
    assert lattices.log_probabilities(weights) == pytest.approx(log_probs * copies)
    assert lattices.expected_uses(weights, np.tile(counts, copies)) == pytest.approx(
        piece_counts * copies
    )


def test_very_long_word_does_not_underflow():
    lattices = Lattices(PieceTrie([WORD_MARK_BYTES, b"x"]), [b"x" * 20_000])
    assert lattices.log_probabilities(np.log([0.5, 0.5])) == pytest.approx(
        20_001 * np.log(0.5)
    )


def test_counts_pieces_spanning_chunk_boundaries_in_long_words():
    # With these probabilities, 2/3 of positions end a piece, and both pieces are equally frequent.
    size, weights = 100_000, np.log([1, 0.5, 0.5])
    lattices = Lattices(
        PieceTrie([WORD_MARK_BYTES, b"x", b"xx"]), [b"x" * size, b"x" * (size + 1)]
    )
    assert lattices.log_probabilities(weights) == pytest.approx(np.log([2 / 3, 2 / 3]))
    marker_count, x_count, xx_count = lattices.expected_uses(weights, np.ones(2))
    assert (marker_count, x_count + 2 * xx_count) == pytest.approx(
        (2, 2 * size + 1), rel=1e-9
    )
    assert x_count == pytest.approx(xx_count, abs=2)


def test_untrained_score_matches_full_lattice_marginal(spark, model_path):
    piece_probs = dict(zip(*load_vocabulary(model_path), strict=True))
    assert sum(piece_probs.values()) == pytest.approx(1)
    assert (
        piece_probs["▁the".encode()]
        > piece_probs["▁Harbor".encode()]
        > piece_probs[b"\xff"]
    )
    rows = [(1, "The cat's  École 𐍈"), (2, None)]
    expected = []
    for doc_id, text in rows:
        data, forward = b"".join(
            WORD_MARK_BYTES + word.encode() for word in tokenize_words(text)
        ), [1.0]
        for end in range(1, len(data) + 1):
            terms = (
                forward[start] * piece_probs.get(data[start:end], 0)
                for start in range(end)
            )
            forward.append(0.999 * sum(terms))
        expected.append((doc_id, 0, math.log10(0.001 * forward[-1])))
    scored = score_documents(documents(spark, rows), model_path, F.lit(True))
    assert_rows(collect_sorted_rows(scored, "doc_id", "n_known", "score"), expected)


def test_unigram_score_matches_sentencepiece_nbest_marginal(spark, tmp_path):
    piece_probs = {
        "▁": 0.1,
        "▁a": 0.2,
        "a": 0.25,
        "b": 0.15,
        "ab": 0.2,
        "bab": 0.1,
        "z": 1e-12,
    }
    path = tmp_path / "unigram.model"
    text = "abab bab aab"
    path.write_bytes(make_unigram_model(piece_probs))
    nbest = SentencePieceProcessor(model_file=str(path)).nbest_encode_as_pieces(
        text, 500
    )
    assert 20 < len(nbest) < 500
    marginal = sum(
        math.prod(0.999 * piece_probs[piece] for piece in pieces) for pieces in nbest
    )
    scored = score_documents(documents(spark, [(1, text)]), str(path), rounds=0)
    assert scored.first().score == pytest.approx(math.log10(0.001 * marginal))


def test_broadcast_and_join_scores_match_on_edge_cases(spark, model_path):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, 50)) for doc_id in range(30)),
    ]
    docs = documents(spark, rows)
    held_out = F.col("doc_id") % 3 == 1
    join_scores = score_documents(
        docs, model_path, held_out, broadcast_words=5
    ).toArrow()
    expected = reference_word_model_rows(rows, lambda doc_id: (doc_id or 0) % 3 == 1)
    assert_rows(collect_sorted_rows(join_scores, *BASE_COLUMNS), list(expected))
    assert_rows(
        collect_sorted_rows(join_scores),
        collect_sorted_rows(score_documents(docs, model_path, held_out)),
    )


def test_training_improves_held_out_score_without_leakage(spark, model_path):
    def score_held_out(extra_text, rounds):
        rows = [
            *((doc_id, generate_text(doc_id, 300)) for doc_id in range(40)),
            (-1, extra_text),
        ]
        scored = score_documents(
            documents(spark, rows), model_path, F.col("doc_id") < 1, rounds
        )
        return scored.filter("doc_id = 0").first().score

    trained_score = score_held_out("", 1)
    assert trained_score > 0.8 * score_held_out("", 0)
    assert trained_score == pytest.approx(
        score_held_out(generate_text(0, 300), 1), rel=1e-12
    )


def test_empty_input_yields_no_scores(spark, model_path):
    assert score_documents(documents(spark, []), model_path).isEmpty()


def test_lattice_scores_query_matches_reference_word_model(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = reference_word_model_rows(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1
    )
    scored = queries.lattice_scores(spark, data_dir).toArrow()
    assert_rows(collect_sorted_rows(scored, *BASE_COLUMNS), list(expected))
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())
