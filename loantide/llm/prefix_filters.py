"""Shingle sets, prefix filtering, and the similarity join within a bounded tile of sets.

If two sets have a Jaccard similarity of at least t, then under any global token ordering their
first n - ceil(t * n) + 1 tokens overlap. Each ordering thus gives a filter with no false negatives,
and so does the intersection of several. Prefixes extended by k tokens share at least k + 1.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from loantide.llm.words import (
    Words,
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    segment_unique,
)

WORD_BUCKETS = 1 << 18
SHUFFLED_ORDERS = 2


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its bucket in a fixed-size count table."""
    return hashes.view(np.int64) & WORD_BUCKETS - 1


def prefix_slack(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return how many tokens of an extended prefix a set may skip (about 10%, chosen arbitrarily)."""
    return sizes * min(threshold_pct, 100 - threshold_pct) // 800


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set `i` is `tokens[bounds[i]:bounds[i + 1]]`, sorted ascending."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], shingle_size: int, frequency_levels: np.ndarray
    ) -> "ShingleSets":
        """Build the shingle set of each text.

        `frequency_levels` holds one byte per word bucket that increases with word frequency. A
        token is the mean level of the shingle's words, followed by 56 bits of hash. Token values
        therefore define a global ordering with the shingles of rare words first.
        """
        words = Words.of(texts)
        hashes = words.hashes()
        level_sums = words.shingles(
            frequency_levels[word_buckets(hashes)].astype(np.uint32),
            shingle_size,
            np.add,
        )
        tokens = mix64(words.shingles(hashes, shingle_size)) >> np.uint64(8)
        tokens |= (level_sums // shingle_size).astype(np.uint64) << np.uint64(56)
        return cls(*segment_unique(tokens, words.shingle_bounds(shingle_size)))

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each set."""
        return np.diff(self.bounds)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.bounds[index] : self.bounds[index + 1]]

    def reordered(self, ranks: np.ndarray) -> "ShingleSets":
        """Return the sets with each token replaced by its rank in another ordering."""
        return ShingleSets(*segment_unique(ranks, self.bounds))

    def prefixes(self, threshold_pct: int, generous: bool = False) -> "ShingleSets":
        """Return prefixes long enough to overlap for any two sets at least `threshold_pct` similar.

        With `generous`, prefixes are extended so that they still overlap after both sets skip up
        to `prefix_slack` tokens.
        """
        sizes = self.sizes
        lengths = sizes - (sizes * threshold_pct + 99) // 100 + 1
        if generous:
            lengths += prefix_slack(sizes, threshold_pct) + prefix_slack(
                sizes * 100 // threshold_pct, threshold_pct
            )
        lengths = np.minimum(lengths, sizes)
        return ShingleSets(
            self.tokens[concat_ranges(self.bounds[:-1], lengths)],
            sizes_to_offsets(lengths),
        )

    def with_last(self, index: int) -> "ShingleSets":
        """Return the sets under an ordering that sorts the tokens of set `index` last."""
        is_last = np.isin(self.tokens, self[index]).astype(np.uint64)
        return self.reordered(self.tokens >> np.uint64(1) | is_last << np.uint64(63))

    def overlapping(self) -> np.ndarray:
        """Return a boolean matrix of the set pairs that share a token. Sets must be non-empty."""
        num_sets = len(self.bounds) - 1
        unique_tokens, token_ids = np.unique(self.tokens, return_inverse=True)
        postings = _build_bit_matrix(
            token_ids, offsets_to_segment_ids(self.bounds), len(unique_tokens), num_sets
        )
        overlap_bits = np.bitwise_or.reduceat(
            postings[token_ids], self.bounds[:-1]
        ).view(np.uint8)
        return np.unpackbits(
            overlap_bits, axis=1, count=num_sets, bitorder="little"
        ).view(bool)


def filter_candidate_pairs(
    sets: ShingleSets, threshold_pct: int, candidates: np.ndarray
) -> np.ndarray:
    """Filter a candidate pair matrix by set size and by prefix overlap under every ordering."""
    size_mask = sets.sizes[:, None] * 100 >= sets.sizes * threshold_pct
    candidates = candidates & size_mask & size_mask.T
    orderings = _iter_token_orderings(sets)
    while candidates.any() and (ordered_sets := next(orderings, None)) is not None:
        candidates &= ordered_sets.prefixes(threshold_pct).overlapping()
    return candidates


def _iter_token_orderings(sets: ShingleSets) -> Iterator[ShingleSets]:
    """Yield the sets in pseudorandom orders, then rare words first, then locally rarest first."""
    for seed in range(SHUFFLED_ORDERS):
        yield sets.reordered(mix64(sets.tokens + np.uint64(seed)))
    yield sets
    _, token_ids, doc_freqs = np.unique(
        sets.tokens, return_inverse=True, return_counts=True
    )
    yield sets.reordered(doc_freqs[token_ids] << 32 | token_ids)


def verify_pairs(
    sets: ShingleSets,
    threshold_pct: int,
    candidates: np.ndarray,
    component_ids: np.ndarray | None,
) -> list[tuple[int, int]]:
    """Return the pairs in `candidates` whose exact Jaccard similarity is at least `threshold_pct`.

    If `component_ids` is given (one per set), only edges that merge two components are returned.
    There are then fewer edges than sets, however many pairs are similar.
    """
    if not candidates.any():
        return []
    _, token_ids, doc_freqs = np.unique(
        sets.tokens, return_inverse=True, return_counts=True
    )
    token_columns = np.cumsum(doc_freqs > 1)
    is_shared = doc_freqs[token_ids] > 1
    sizes = sets.sizes
    set_ids = offsets_to_segment_ids(sets.bounds)
    bitmaps = _build_bit_matrix(
        set_ids[is_shared],
        token_columns[token_ids[is_shared]],
        len(sizes),
        token_columns[-1] + 1,
    )
    edges = []
    for i in np.flatnonzero(candidates.any(axis=1)).tolist():
        candidate_ids = np.flatnonzero(
            candidates[i] & (component_ids is None or component_ids != component_ids[i])
        )
        overlaps = np.bitwise_count(bitmaps[candidate_ids] & bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidate_ids[
            100 * overlaps
            >= threshold_pct * (sizes[i] + sizes[candidate_ids] - overlaps)
        ]
        if component_ids is not None and len(matches):
            merged_ids, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            component_ids = np.where(
                np.isin(component_ids, merged_ids), component_ids[i], component_ids
            )
            matches = matches[first_indices]
        edges += [(i, j) for j in matches.tolist()]
    return edges


def _build_bit_matrix(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, num_columns: int
) -> np.ndarray:
    """Build a uint64-packed bit matrix with the given positions set. Positions must be unique."""
    bits = np.zeros((num_rows, -(-num_columns // 64)), "<u8")
    masks = np.uint64(1) << (columns & 63).astype(np.uint64)
    np.add.at(bits.reshape(-1), rows * bits.shape[1] + (columns >> 6), masks)
    return bits
