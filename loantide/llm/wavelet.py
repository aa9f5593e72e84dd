"""Shard file format: a sequence of token ids stored as a compressed wavelet matrix.

Token ids are mapped to codes by frequency. Bit plane 0 holds the most significant bit of every
code. Each later plane holds the next bit, after a stable sort of the codes by the previous bit
("The Wavelet Matrix", SPIRE 2012). Planes are compressed in blocks, and the index stores each
block's popcount. Reading a token (access), counting an id (rank) or locating an occurrence (select)
therefore decompresses only a few blocks per plane.

    header   magic, token count, document count, distinct id count, bits per block, index bytes
    index    one zstd frame of 64-bit integers: token ids by code, document ids, their null mask,
             document lengths, popcount of each block, compressed size of each block in bytes
    blocks   one zstd frame each, plane by plane

Integers are little-endian, and every frame has a checksum.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from loantide.llm.execution import to_numpy
from loantide.llm.words import sizes_to_offsets

BLOCK_BITS = 1 << 16

_MAGIC = b"WAVEMAT1"
_HEADER = "<8s5q"
_HEADER_BYTES = struct.calcsize(_HEADER)


def serialize_shard(
    token_ids: np.ndarray,
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    block_bits: int = BLOCK_BITS,
) -> bytes:
    """Serialize the documents' concatenated token ids as a shard. Requires at least one token."""
    counts = np.bincount(token_ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    id_to_code[alphabet] = np.arange(len(alphabet))
    codes = id_to_code[token_ids]

    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    frames, popcounts = [], []
    for shift in reversed(range(_bit_plane_count(len(alphabet)))):
        zero_codes, one_codes = [], []
        for start in range(0, len(codes), block_bits):
            block_codes = codes[start : start + block_bits]
            bits = (block_codes & 1 << shift) != 0
            zero_codes.append(block_codes.take(np.flatnonzero(~bits)))
            one_codes.append(block_codes.take(np.flatnonzero(bits)))
            frames.append(compress(np.packbits(bits)))
            popcounts.append(len(one_codes[-1]))
        codes = np.concatenate(zero_codes + one_codes)

    doc_sections = [
        to_numpy(doc_ids.fill_null(0)),
        to_numpy(doc_ids.is_null()),
        doc_lengths,
    ]
    sections = [alphabet, *doc_sections, popcounts, [len(frame) for frame in frames]]
    index = compress(np.concatenate(sections).astype("<i8").tobytes())
    sizes = (len(token_ids), len(doc_lengths), len(alphabet), block_bits, len(index))
    return b"".join([struct.pack(_HEADER, _MAGIC, *sizes), index, *frames])


def _bit_plane_count(alphabet_size: int) -> int:
    return max((alphabet_size - 1).bit_length(), 1)


class Shard:
    """Shard file reader. Document `i` has id `doc_ids[i]` and spans `bounds[i]:bounds[i + 1]`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        header = file.read_at(_HEADER_BYTES, 0)
        if not header.startswith(_MAGIC):
            raise ValueError("not a token shard")
        sizes = struct.unpack(_HEADER, header)[1:]
        self.size, num_docs, alphabet_size, self._block_bits, index_bytes = sizes
        index = np.frombuffer(
            self._decompress(file.read_at(index_bytes, _HEADER_BYTES)), "<i8"
        )
        self._alphabet = index[:alphabet_size]
        doc_sections, block_sections = np.split(index[alphabet_size:], [3 * num_docs])
        doc_ids, is_null, doc_lengths = doc_sections.reshape(3, -1)
        self.doc_ids = pa.array(doc_ids, mask=is_null > 0)
        self.bounds = sizes_to_offsets(doc_lengths)

        self._planes = _bit_plane_count(alphabet_size)
        popcounts, frame_bytes = block_sections.reshape(2, self._planes, -1)
        self._blocks = popcounts.shape[1]
        self._ones_before = np.array([sizes_to_offsets(plane) for plane in popcounts])
        self._zeros = self.size - self._ones_before[:, -1]
        self._frames = (
            _HEADER_BYTES + index_bytes + sizes_to_offsets(frame_bytes.ravel())
        )

    def ids(self) -> np.ndarray:
        """Decode all token ids in order by inverting each plane's sort, from last to first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self._alphabet)))
        for plane in reversed(range(self._planes)):
            zero_codes, one_codes = np.split(codes, [self._zeros[plane]])
            one_codes |= 1 << self._planes - 1 - plane
            codes = np.empty_like(codes)
            for block in range(self._blocks):
                bits = self._bits(plane, block)
                start = block * self._block_bits
                zero_idx = np.flatnonzero(~bits)
                one_idx = np.flatnonzero(bits)
                codes[start:][zero_idx], zero_codes = (
                    zero_codes[: len(zero_idx)],
                    zero_codes[len(zero_idx) :],
                )
                codes[start:][one_idx], one_codes = (
                    one_codes[: len(one_idx)],
                    one_codes[len(one_idx) :],
                )
        return self._alphabet.astype("<u4")[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < self.size:
            raise IndexError("position outside the shard")
        codes = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.append(positions, positions + 1)), 2
            )
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def count(self, token_id: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token_id` before each position in `ends`."""
        if (code_bits := self._path(token_id)) is None:
            return np.zeros(len(ends), np.int64)
        positions = self._descend(code_bits, np.append(0, ends))
        return positions[1:] - positions[0]

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of `token_id` in ascending order."""
        if (code_bits := self._path(token_id)) is None:
            return np.empty(0, np.int64)
        positions = np.arange(*self._descend(code_bits, np.array([0, self.size])))
        for plane, bit in reversed(list(enumerate(code_bits))):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def _path(self, token_id: int) -> list[int] | None:
        """Return the token's code as one bit per plane, or None if it is not in the shard."""
        codes = np.flatnonzero(self._alphabet == token_id)
        return (
            [int(bit) for bit in f"{codes[0]:0{self._planes}b}"] if len(codes) else None
        )

    def _descend(self, code_bits: list[int], positions: np.ndarray) -> np.ndarray:
        for plane, bit in enumerate(code_bits):
            ranks = self._rank(plane, positions)
            positions = self._zeros[plane] + ranks if bit else positions - ranks
        return positions

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits in `plane` before each position."""
        blocks = np.minimum(positions // self._block_bits, self._blocks - 1)
        ranks = self._ones_before[plane, blocks]
        for block, query_idx in _group_indices_by_value(blocks):
            offsets_in_block = positions[query_idx] - block * self._block_bits
            ranks[query_idx] += sizes_to_offsets(self._bits(plane, block))[
                offsets_in_block
            ]
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions in `plane` where `bit` occurs with the given zero-based ranks."""
        block_ranks = self._ones_before[plane, :-1]
        if not bit:
            block_ranks = np.arange(self._blocks) * self._block_bits - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        positions = blocks * self._block_bits
        for block, query_idx in _group_indices_by_value(blocks):
            match_offsets = np.flatnonzero(self._bits(plane, block) == bit)
            positions[query_idx] += match_offsets[ranks[query_idx] - block_ranks[block]]
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, end = self._frames[plane * self._blocks + block :][:2].tolist()
        packed = np.frombuffer(
            self._decompress(self._file.read_at(end - start, start)), np.uint8
        )
        length = min(self._block_bits, self.size - block * self._block_bits)
        return np.unpackbits(packed, count=length).view(bool)


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    unique_values, group_starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, group_starts[1:]), strict=False)
