"""Linear SVM on sparse features, trained with distributed dual coordinate descent.

Each task runs the algorithm of Hsieh et al. (2008) on the dual variables of its own block. Updates
from all blocks are summed, with damping so that the sum still improves the dual objective (CoCoA+,
Ma et al., 2015). Only weights and dual variables are exchanged between rounds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loantide.llm.execution import arrow_schema, to_numpy, stage
from loantide.llm.words import sizes_to_offsets
from loantide.runtime import estimate_num_partitions

_PASSES_PER_ROUND = 3
_GAP_TOLERANCE = 0.01


@dataclass(frozen=True)
class HingeModel:
    """Fitted weights and the relative `duality_gap`, which bounds their suboptimality."""

    weights: np.ndarray
    duality_gap: float


def fit_hinge(
    examples: DataFrame,
    scales: np.ndarray,
    cost: float,
    max_rounds: int,
    num_blocks: int,
) -> HingeModel:
    """Minimise |w|^2 / 2 + cost * sum(max(0, 1 - y w.x)) over `examples(draw, label, features)`.

    `features` holds distinct feature indices, where feature `f` has the value `scales[f]`. `draw`
    is a hash that assigns the example to a block. Training stops after `max_rounds`, or earlier
    once the duality gap is within tolerance.
    """
    blocks = stage(_blocks(examples, num_blocks)).rows
    weights, duals = np.zeros(len(scales)), {}
    for completed_rounds in range(max_rounds + 1):
        results = _run_round(blocks, num_blocks, scales, cost, weights, duals)
        primal = weights @ weights / 2 + cost * sum(result.loss for result in results)
        dual = sum(values.sum() for values in duals.values()) - weights @ weights / 2
        gap = float((primal - dual) / primal) if primal else 0.0
        if gap <= _GAP_TOLERANCE or completed_rounds == max_rounds:
            break
        for result in results:
            weights += np.frombuffer(result.change, np.float32)
            duals[result.block] = np.frombuffer(result.duals)
    return HingeModel(weights, gap)


def run_dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
    duals: np.ndarray,
    cost: float,
    damping: int,
    order: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise the dual variables one at a time and return them with the weight delta.

    Each row holds feature indices and their values, multiplied by the sign of the label.
    """
    local_weights = weights.copy()
    duals = duals.tolist()
    for i in order.tolist():
        indices, values = rows[i]
        gradient = local_weights.take(indices) @ values - 1
        if duals[i] > 0 or gradient < 0:
            new_dual = min(
                max(duals[i] - gradient / (damping * (values @ values)), 0), cost
            )
            local_weights[indices] += damping * (new_dual - duals[i]) * values
            duals[i] = new_dual
    return np.array(duals, float), (local_weights - weights) / damping


def _blocks(examples: DataFrame, num_blocks: int) -> DataFrame:
    """Pack each block into one row of arrays, sorted so the order is independent of partitioning."""
    schema = "block bigint, signs binary, bounds binary, features binary"

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("draw", "ascending"), ("label", "ascending")])
        features = block["features"].combine_chunks()
        arrays = (
            2.0 * to_numpy(block["label"]) - 1,
            sizes_to_offsets(to_numpy(features.value_lengths())),
            to_numpy(features.flatten()),
        )
        columns = [block["block"][:1], *([array.tobytes()] for array in arrays)]
        return pa.table(columns, names=["block", "signs", "bounds", "features"])

    assigned = examples.withColumn(
        "block", F.pmod(F.xxhash64("draw"), F.lit(num_blocks))
    )
    num_partitions = estimate_num_partitions(examples.sparkSession, num_blocks, 1)
    return (
        assigned.repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(pack_block, schema)
    )


def _run_round(
    blocks: DataFrame,
    num_blocks: int,
    scales: np.ndarray,
    cost: float,
    weights: np.ndarray,
    duals: dict,
) -> list[Row]:
    """Return each block's hinge loss at `weights`, updated dual variables and weight delta."""
    schema = "block bigint, loss double, duals binary, change binary"
    output_schema = arrow_schema(schema)
    broadcast = blocks.sparkSession.sparkContext.broadcast((scales, weights, duals))

    def train_block(block: dict) -> pa.RecordBatch:
        scales, weights, duals = broadcast.value
        signs = np.frombuffer(block["signs"])
        offsets = np.frombuffer(block["bounds"], np.int64)
        features = np.split(np.frombuffer(block["features"], np.int32), offsets[1:-1])
        rows = [
            (indices, sign * scales.take(indices))
            for indices, sign in zip(features, signs, strict=True)
        ]
        loss = sum(
            max(1 - weights.take(indices) @ values, 0.0) for indices, values in rows
        )
        rng = np.random.default_rng(block["block"])
        order = np.concatenate(
            [rng.permutation(len(rows)) for _ in range(_PASSES_PER_ROUND)]
        )
        old_duals = duals.get(block["block"], np.zeros(len(rows)))
        new_duals, delta = run_dual_coordinate_descent(
            rows, weights, old_duals, cost, num_blocks, order
        )
        fields = [
            block["block"],
            loss,
            new_duals.tobytes(),
            delta.astype(np.float32).tobytes(),
        ]
        return pa.record_batch([[field] for field in fields], schema=output_schema)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(train_block, batch.to_pylist())

    results = blocks.mapInArrow(train_partition, schema).collect()
    broadcast.unpersist()
    return sorted(results, key=lambda result: result.block)
