"""Compute word probabilities under a unigram subword model, summed over all segmentations.

A word's lattice has a node at each byte boundary and an edge for each piece that matches at that
position. The forward algorithm sums over all paths in log space.
"""

from collections.abc import Iterator, Sequence
from itertools import chain
from math import exp, inf, log1p

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from loantide.llm.vocabularies import WORD_BOUNDARY_MARKER, get_piece_scores
from loantide.llm.words import sizes_to_offsets, offsets_to_segment_ids, concat_ranges

_MIN_VECTORIZED_WORDS = 128
_CHUNK_BYTES = 1 << 14
_RANK_OFFSET = 10

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


def load_vocabulary(model_path: str) -> tuple[list[bytes], np.ndarray]:
    """Load the pieces of a SentencePiece model and convert their scores to probabilities.

    Unigram scores are log probabilities. BPE scores are negative ranks, which are converted using
    Zipf's law. Bytes missing from the vocabulary are added with the minimum probability, so that
    every text has a segmentation.
    """
    piece_scores = get_piece_scores(SentencePieceProcessor(model_file=model_path))
    scores = np.array(list(piece_scores.values()))
    if np.array_equal(scores, scores.round()):
        weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + _RANK_OFFSET)
    else:
        weights = np.exp(scores)
    weight_by_piece = dict.fromkeys(
        (bytes([code]) for code in range(256)), weights.min()
    )
    weight_by_piece.update(
        zip((piece.encode() for piece in piece_scores), weights, strict=True)
    )
    weights = np.array(list(weight_by_piece.values()))
    return list(weight_by_piece), weights / weights.sum()


class PieceTrie:
    """A trie for finding the pieces that match at a byte offset. Node 0 is the root."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [-1, *(node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:])]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def edges_from(
        self, byte_values: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[Edges]:
        """Yield (starts, ends, piece ids) for the matches at `starts`, by increasing length."""
        nodes = np.zeros(len(starts), np.int64)
        ends = starts
        while len(nodes):
            nodes = self._steps.get_indexer(nodes << 8 | byte_values[ends])
            ends = ends + 1
            pieces = np.where(nodes > 0, self._piece_at[nodes], -1)
            matched = np.flatnonzero(pieces >= 0)
            yield starts[matched], ends[matched], pieces[matched]
            active = np.flatnonzero((nodes > 0) & (ends < limits))
            nodes = nodes[active]
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]


class Lattices:
    """Segmentation lattices for a batch of words, each prefixed with the word boundary marker.

    Processing is vectorized across words. Once only a few long words remain, their edges are
    generated in chunks and processed sequentially, so memory grows only with their node count.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        marker = WORD_BOUNDARY_MARKER.encode()
        self._trie = trie
        self._codes = np.frombuffer(
            b"".join(marker + word + b" " for word in words), np.uint8
        )
        self._bounds = sizes_to_offsets([len(marker) + len(word) + 1 for word in words])
        self._firsts, self._lasts = self._bounds[:-1], self._bounds[1:] - 1

        self._arrays: list[Edges] = []
        starts, limits = self._firsts, self._lasts
        while len(starts) >= _MIN_VECTORIZED_WORDS:
            self._arrays.extend(trie.edges_from(self._codes, starts, limits))
            active = starts + 1 < limits
            starts = starts[active] + 1
            limits = limits[active]
        self._tails = concat_ranges(starts, limits - starts)

    def log_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, given the piece log probabilities."""
        return self._forward(weights)[self._lasts]

    def expected_uses(self, weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by `word_counts`."""
        forward = self._forward(weights)
        forward += (np.log(word_counts) - forward[self._lasts])[
            offsets_to_segment_ids(self._bounds)
        ]
        backward = np.full(len(forward), -np.inf)
        backward[self._lasts] = 0
        for starts, ends, pieces in self._tail_edges(step=-1):
            _accumulate_edges_sequentially(backward, ends, starts, weights[pieces])
        for starts, ends, pieces in reversed(self._arrays):
            backward[starts] = np.logaddexp(
                backward[starts], backward[ends] + weights[pieces]
            )
        piece_counts = np.zeros(len(weights))
        for starts, ends, pieces in chain(self._arrays, self._tail_edges(step=1)):
            np.add.at(
                piece_counts,
                pieces,
                np.exp(forward[starts] + weights[pieces] + backward[ends]),
            )
        return piece_counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.full(len(self._codes), -np.inf)
        forward[self._firsts] = 0
        for starts, ends, pieces in self._arrays:
            forward[ends] = np.logaddexp(
                forward[ends], forward[starts] + weights[pieces]
            )
        for starts, ends, pieces in self._tail_edges(step=1):
            _accumulate_edges_sequentially(forward, starts, ends, weights[pieces])
        return forward

    def _tail_edges(self, step: int) -> Iterator[Edges]:
        """Yield long words' remaining edges in chunks, ordered by start. `step=-1` reverses."""
        for offset in range(0, len(self._tails), _CHUNK_BYTES)[::step]:
            starts = self._tails[offset : offset + _CHUNK_BYTES]
            limits = self._lasts[np.searchsorted(self._lasts, starts)]
            edges = np.hstack(list(self._trie.edges_from(self._codes, starts, limits)))
            if edges.size:
                yield tuple(edges[:, np.argsort(edges[0], kind="stable")[::step]])


def _accumulate_edges_sequentially(
    log_sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    """Accumulate dependent edges into `log_sums` in place, using Python floats for speed."""
    first = min(sources.min(), targets.min())
    last = max(sources.max(), targets.max())
    chunk = log_sums[first : last + 1].tolist()
    edges = (sources - first).tolist(), (targets - first).tolist(), weights.tolist()
    for source, target, weight in zip(*edges, strict=True):
        incoming = chunk[source] + weight
        current = chunk[target]
        if incoming > current:
            chunk[target] = incoming + log1p(exp(current - incoming))
        elif incoming > -inf:
            chunk[target] = current + log1p(exp(incoming - current))
    log_sums[first : last + 1] = chunk
