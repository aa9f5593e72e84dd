"""Bloom filter joins between wide rows, such as texts, and a key table too large to broadcast.

A Bloom filter of the keys is broadcast instead, as a table of 64-bit masks. Only the rows that pass
it are shuffled, and the exact join resolves false positives, so the filter never changes the result.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.sql import identifier, aliased_columns
from loantide.llm.execution import StagedTable, stage

# At 24 bytes per row, this matches the size limit for other broadcast tables.
MOST_MASKS = 1 << 20

# Above this many keys per mask, the false positive rate would exceed 50%.
_MAX_KEYS_PER_MASK = 32
_BITS_PER_KEY = 3


def bloom_filter_join(
    rows: DataFrame,
    key_table: StagedTable,
    key: str,
    how: Literal["inner", "left", "left_anti"] = "inner",
) -> DataFrame:
    """Join on `key`, which must have the same type on both sides, shuffling few unmatched rows.

    A small key table is broadcast, and one that would saturate the filter uses a regular join.
    Otherwise, left and anti joins scan `rows` twice, which is cheaper than shuffling them.
    """
    if key_table.is_small or key_table.count > MOST_MASKS * _MAX_KEYS_PER_MASK:
        return rows.join(key_table.lookup, key, how)
    candidates, unmatched = split_by_bloom_filter(rows, key_table, key)
    joined = candidates.join(key_table.lookup, key, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, key_table: StagedTable, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on `key`, without shuffling them."""
    key_hash = f"xxhash64({identifier(key)})"
    mask_index = f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {MOST_MASKS})"
    key_bits = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    masks = key_table.rows.groupBy(*aliased_columns(mask_place=mask_index)).agg(
        *aliased_columns(mask=f"bit_or({key_bits})")
    )
    probed = rows.join(
        F.broadcast(stage(masks).rows), F.expr(f"mask_place = {mask_index}"), "left"
    )
    might_match = F.expr(f"(({key_bits}) & ~coalesce(mask, 0L)) = 0")
    return probed.filter(might_match).drop(*masks.columns), probed.filter(
        ~might_match
    ).drop(*masks.columns)
