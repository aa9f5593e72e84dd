"""Compact columnar blocks of training data, for algorithms that make many passes over it.

Spark converts an array column element by element on every pass, and uses eight bytes even for a
dummy variable. A block is one binary value that losslessly stores thousands of loans by column.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loantide.models import batches
from loantide.runtime import cached

_BLOCK_ROWS = 30_000
_BLOCK_COLUMN = "block_of_loans"
# Transpose in chunks small enough to fit in the CPU cache.
_TRANSPOSE_CHUNK_ROWS = 512


@dataclass(frozen=True)
class Block:
    """One array per feature (uint8 where lossless), with the other columns by name in `others`."""

    features: list[np.ndarray]
    others: dict[str, np.ndarray]

    def bins(self, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of bin indices per feature, mapping each value to the first edge >= it."""
        return np.array(
            [_assign_bins(*pair) for pair in zip(self.features, bin_edges, strict=True)]
        )


@contextmanager
def packed(train_df: DataFrame) -> Iterator[DataFrame]:
    """Pack loans into blocks and cache them for the duration of the context, unless already cached.

    Blocks hold the features, `paid` and, if `loan_id` is present, its hash as `draw`.
    """
    hash_exprs = ["xxhash64(loan_id) AS draw"] if "loan_id" in train_df.columns else []
    blocks_df = train_df.selectExpr("features", "paid", *hash_exprs).mapInArrow(
        _pack_blocks, f"{_BLOCK_COLUMN} binary"
    )
    if blocks_df.storageLevel.useMemory:
        yield blocks_df
    else:
        with cached(blocks_df):
            yield blocks_df


def get_block_reader(
    rows: DataFrame,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[Block]]:
    """Return a per-task block reader for `rows`, which may be `packed` or have plain `features`."""
    return partial(_read, is_packed(rows))


def is_packed(rows: DataFrame) -> bool:
    """Return whether the DataFrame holds packed blocks."""
    return rows.columns == [_BLOCK_COLUMN]


def reduce_blocks(rows: DataFrame, map_fn: Callable, merge_fn: Callable):
    """Map each block to a partial aggregate and merge them; return None if there are no loans."""
    return batches.reduce_batches(rows, map_fn, merge_fn, get_block_reader(rows))


def _read(already_packed: bool, rows: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    if already_packed:
        return (
            Block(*pickle.loads(value.as_buffer()))
            for batch in rows
            for value in batch[_BLOCK_COLUMN]
        )
    return (
        Block(*_to_column_arrays(table))
        for table in batches.coalesce_batches(rows, _BLOCK_ROWS)
    )


def _pack_blocks(loans: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in batches.coalesce_batches(loans, _BLOCK_ROWS):
        yield pa.record_batch(
            {
                _BLOCK_COLUMN: pa.array(
                    [pickle.dumps(_to_column_arrays(table))], pa.binary()
                )
            }
        )


def _to_column_arrays(
    loans: pa.Table,
) -> tuple[list[np.ndarray], dict[str, np.ndarray]]:
    x = batches.to_feature_matrix(loans)
    transposed = np.empty(x.shape[::-1])
    for start in range(0, len(x), _TRANSPOSE_CHUNK_ROWS):
        transposed[:, start : start + _TRANSPOSE_CHUNK_ROWS] = x[
            start : start + _TRANSPOSE_CHUNK_ROWS
        ].T
    other_columns = {
        name: loans[name].to_numpy()
        for name in loans.column_names
        if name != "features"
    }
    return list(map(_downcast_if_lossless, transposed)), other_columns


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        downcast = values.astype(np.uint8)
    return downcast if np.array_equal(downcast, values) else values


def _assign_bins(values: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    if values.dtype == np.uint8:
        return np.searchsorted(bin_edges, np.arange(256)).astype(np.uint8).take(values)
    # With so few edges, a linear scan is faster than binary search, which branches unpredictably.
    bins = np.full(len(values), len(bin_edges), np.uint8)
    for edge in bin_edges:
        bins -= (values <= edge).view(np.uint8)
    return bins
