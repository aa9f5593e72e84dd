"""Bin-pack tokenized documents into training sequences with an island-model genetic algorithm.

Pieces are sorted by length and assigned to blocks round-robin, so every block has the length
distribution of the whole corpus. Each block is evolved on several islands in separate tasks.
Between epochs, each island's best packing migrates to the next island in a ring. The search uses
only lengths, so it never shuffles token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.sql import with_expr_columns, identifier, aliased_columns
from loantide.llm.bin_evolution import Island
from loantide.llm.corpus import select_texts
from loantide.llm.encoder import TOKEN_ID_DTYPE, broadcast_encoder
from loantide.llm.execution import (
    arrow_schema,
    map_text_batches,
    to_numpy,
    stage,
    with_running_total,
)
from loantide.llm.words import (
    sizes_to_offsets,
    split_at_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from loantide.runtime import estimate_num_partitions

_ISLANDS_PER_TASK = 64


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings for `pack_pieces`. Each block always packs at least as well as best fit."""

    block_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.block_pieces, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "block_pieces, islands, population and epochs must be positive"
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split it into the fewest pieces that fit `capacity`.

    Only a document's first piece can be shorter than `capacity`. Returns `doc_id`, `piece`
    (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian uint32).
    A null or empty text yields only `eos_id`. Duplicate rows each produce their own pieces.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id)

    def tokenize_batch(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        token_ids, offsets = get_encoder().encode(texts)
        doc_lengths = np.diff(offsets)
        num_pieces = -(-doc_lengths // capacity)
        doc_idx = offsets_to_segment_ids(sizes_to_offsets(num_pieces))
        piece_idx = concat_ranges(np.zeros_like(num_pieces), num_pieces)
        ends = doc_lengths[doc_idx] - capacity * (num_pieces[doc_idx] - 1 - piece_idx)
        lengths = np.minimum(ends, capacity)
        piece_bytes = split_at_offsets(
            token_ids.tobytes(), sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
        )
        return [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            ends - lengths,
            lengths,
            piece_bytes,
        ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_text_batches(select_texts(docs), tokenize_batch, schema)


def pack_pieces(
    pieces_df: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `pieces_df(doc_id, piece, length, ...)`.

    Pieces are contiguous from offset 0, and no sequence exceeds `capacity`. Existing `sequence_id`
    and `offset` columns are replaced; all others are preserved. Ties in length are broken by
    `doc_id` and `piece`, so the result doesn't depend on partitioning. Raises `ValueError` if a
    length is not between 1 and `capacity`.
    """
    items = stage(
        pieces_df.select(
            "doc_id",
            "piece",
            "length",
            *aliased_columns(item="monotonically_increasing_id()", row="struct(*)"),
        ),
        short=f"count_if(length < {capacity})",
        fitting=f"count_if(length >= 1 AND length <= {capacity})",
    )
    if items.measures["fitting"] < items.count:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    sort_cols = ["length", "doc_id", "piece", "item"]
    ranked_df = stage(
        with_running_total(items.rows.select(sort_cols), sort_cols, "1", "rank")
    ).rows
    num_blocks = max(-(-items.measures["short"] // config.block_pieces), 1)

    short_pieces_df = with_expr_columns(
        ranked_df.filter(f"length < {capacity}"),
        block=f"rank % {num_blocks}",
        place=f"rank div {num_blocks}",
    )
    sizes_df = short_pieces_df.groupBy("block").agg(
        F.expr("sort_array(collect_list(int(length))) AS sizes")
    )
    bins_df = _find_best_packings(sizes_df, num_blocks, capacity, config)
    bins_df = bins_df.selectExpr("block", "posexplode(packing) AS (place, bin)")
    bin_window = Window.partitionBy("block", "bin").orderBy(F.desc("rank"))
    assignments_df = short_pieces_df.join(
        bins_df.hint("merge"), ["block", "place"]
    ).select(
        "item",
        F.first("rank").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
    )
    full_pieces_df = ranked_df.filter(f"length = {capacity}").selectExpr(
        "item", "rank", "0L"
    )
    passthrough_cols = [
        name
        for name in pieces_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return items.rows.join(
        stage(assignments_df.union(full_pieces_df)).lookup, "item"
    ).select(
        *(f"row.{identifier(name)}" for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `sequence_id`, `ids` and per-piece `doc_ids` and `offsets`."""
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            *aliased_columns(
                ids="aggregate(parts, X'', (joined, part) -> concat(joined, part.ids))",
                doc_ids="parts.doc_id",
                offsets="parts.offset",
            ),
        )
    )


def _find_best_packings(
    sizes_df: DataFrame, num_blocks: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the best `packing` across all islands for each `block` in `sizes_df`."""
    num_partitions = estimate_num_partitions(
        sizes_df.sparkSession, num_blocks * config.islands, _ISLANDS_PER_TASK
    )
    islands_df = with_expr_columns(
        sizes_df,
        island=f"explode(sequence(0, {config.islands - 1}))",
        population="cast(array() AS array<array<int>>)",
    )
    for epoch in range(config.epochs):
        if epoch:
            islands_df = _migrate(islands_df, config.islands)
        islands_df = stage(
            _evolve_islands(
                islands_df.repartition(num_partitions), capacity, config, epoch
            )
        ).rows
    best_packing_expr = (
        "min_by(population[0], struct(bins, evenness, island)) AS packing"
    )
    return islands_df.groupBy("block").agg(F.expr(best_packing_expr))


def _migrate(islands_df: DataFrame, num_islands: int) -> DataFrame:
    """Add each island's best packing to the population of the next island in the ring."""
    elites_df = islands_df.selectExpr(
        "block", f"(island + 1) % {num_islands} island", "population[0] elite"
    )
    joined_df = islands_df.join(elites_df.hint("merge"), ["block", "island"])
    return with_expr_columns(
        joined_df, population="array_append(population, elite)"
    ).drop("elite")


def _evolve_islands(
    islands_df: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Run one epoch. The RNG is seeded per island and epoch, so task retries are deterministic."""
    schema = (
        "block bigint, island int, sizes array<int>, population array<array<int>>, "
        "bins bigint, evenness bigint"
    )
    output_schema = arrow_schema(schema)

    def evolve_island(row: pa.RecordBatch) -> pa.RecordBatch:
        block_id = row["block"][0].as_py()
        island_id = row["island"][0].as_py()
        sizes = to_numpy(row["sizes"].flatten()).astype(np.int64)
        rng = np.random.default_rng([config.seed, block_id, island_id, epoch])
        island = Island(sizes, capacity, rng)
        previous_population = [
            to_numpy(packing.values).astype(np.int64)
            for packing in row["population"][0]
        ]
        population = previous_population or island.founders(config.population)
        population = island.evolve(population, config.population, config.children)
        packings = [packing.astype(np.int32) for packing in population]
        values = [
            block_id,
            island_id,
            sizes.astype(np.int32),
            packings,
            *island.cost(population[0]),
        ]
        return pa.record_batch([[value] for value in values], schema=output_schema)

    def evolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (evolve_island(batch.slice(i, 1)) for i in range(len(batch)))

    return islands_df.mapInArrow(evolve_partition, schema)
