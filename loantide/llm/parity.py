"""Parity sketches of about one bit per token, for pruning set pairs below a similarity threshold.

Each token flips one bit of its set's sketch. Shared tokens cancel out, so the Hamming distance
between two sketches is a lower bound on the size of the sets' symmetric difference (the bitmap
filter of Sandes, Teodoro and Melo). Widths are powers of two, and XORing the two halves of a sketch
gives the sketch at half the width.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from loantide.llm.prefix_filters import ShingleSets
from loantide.llm.words import sizes_to_offsets, split_at_offsets


def build_parity_sketches(sets: ShingleSets, threshold_pct: int) -> pa.Array:
    """Build each set's sketch, with at least three bits per token by which a match may differ."""
    sizes = sets.sizes
    max_distances = np.minimum(sizes * (100 - threshold_pct) // threshold_pct, sizes)
    widths = 1 << np.ceil(np.log2(3 * max_distances + 32)).astype(np.int64)
    offsets = sizes_to_offsets(widths)
    bit_positions = sets.tokens.view(np.int64) & np.repeat(widths - 1, sizes)
    flip_counts = np.bincount(
        np.repeat(offsets[:-1], sizes) + bit_positions, minlength=offsets[-1]
    )
    return split_at_offsets(
        np.packbits(flip_counts & 1, bitorder="little").tobytes(), offsets // 8
    )


def may_have_match(
    sizes: Sequence[int], sketches: Sequence[bytes], threshold_pct: int
) -> list[bool]:
    """Flag the sets that may be `threshold_pct` similar to another. Sizes must be ascending."""
    bitmaps = [int.from_bytes(sketch, "little") for sketch in sketches]
    is_candidate = [False] * len(sizes)
    for i, size in enumerate(sizes):
        folded, width = bitmaps[i], 8 * len(sketches[i])
        for j in reversed(range(i)):
            if 100 * sizes[j] < threshold_pct * size:
                break
            while width > 8 * len(sketches[j]):
                width //= 2
                folded = (folded >> width) ^ (folded & (1 << width) - 1)
            hamming_distance = (folded ^ bitmaps[j]).bit_count()
            if (100 + threshold_pct) * hamming_distance <= (100 - threshold_pct) * (
                size + sizes[j]
            ):
                is_candidate[i] = is_candidate[j] = True
    return is_candidate
