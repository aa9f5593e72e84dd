"""Vectorized word tokenization and shingling for batches of texts, using NumPy."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: bytes, lowercase: bool = True) -> bytes:
    """Build a byte translation table that maps separators to spaces and, optionally, A-Z to a-z."""
    upper = string.ascii_uppercase.encode() if lowercase else b""
    return bytes.maketrans(separators + upper, b" " * len(separators) + upper.lower())


WHITESPACE_TABLE = make_translation_table(WHITESPACE)
PUNCTUATION_TABLE = make_translation_table(NOT_ALPHANUMERIC)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each sequence prefix with the hash of its next element."""
    return mix64(prefix_hashes) + next_hashes


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    sums[nonempty_idx] = np.add.reduceat(
        values, offsets[nonempty_idx], dtype=sums.dtype
    )
    return sums


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and the new segment offsets."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return sorted_values[unique_idx], np.searchsorted(unique_idx, offsets)


def read_uint64(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to 8 bytes at each start as a uint64. `data` needs 7 bytes after the last start."""
    unaligned = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return unaligned[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return the bytes between consecutive offsets as a zero-copy Arrow array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word `w` is `data[starts[w]:ends[w]]`, and text `i` contains words `bounds[i]:bounds[i+1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], table: bytes = WHITESPACE_TABLE) -> "Words":
        """Tokenize UTF-8 texts using a table from `make_translation_table`."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelled(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return all words, or those at `indices`, as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = split_at_offsets(self.data, offsets)
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, or of its prefix, in 8-byte chunks."""
        lengths = self.ends - self.starts
        if prefix_bytes is not None:
            lengths = np.minimum(lengths, prefix_bytes)
        hashes = mix64(read_uint64(self.data, self.starts, lengths))
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_chunks)
        chunks = read_uint64(
            self.data, self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, mix64(chain(chunks, offsets.view(np.uint64))))
        return hashes + lengths.view(np.uint64)

    def shingle_bounds(self, width: int) -> np.ndarray:
        """Return per-text shingle offsets, analogous to `bounds` for words."""
        counts = self.counts
        return sizes_to_offsets(np.maximum(counts - width + 1, counts > 0))

    def shingles(
        self, values: np.ndarray, width: int, combine_fn: Callable = chain
    ) -> np.ndarray:
        """Reduce per-word values over a sliding window of `width` words within each text.

        A non-empty text with fewer than `width` words yields a single zero-padded shingle.
        """
        text_starts = self.bounds[:-1] + (width - 1) * np.arange(len(self.counts))
        length = len(values) + (width - 1) * len(text_starts)
        padded = np.zeros(length + width, values.dtype)
        padded[concat_ranges(text_starts, self.counts)] = values
        acc = padded[:length]
        for shift in range(1, width):
            acc = combine_fn(acc, padded[shift : length + shift])
        return acc[concat_ranges(text_starts, np.diff(self.shingle_bounds(width)))]
