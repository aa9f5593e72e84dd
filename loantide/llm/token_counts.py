"""Exact token counts from a compiled transducer run over chunks, without materializing tokens.

Most documents are counted in the task that reads them. Long documents are split into segments that
are distributed across tasks. Each segment yields a transition map from entry state to exit state
and token count, and adjacent maps are composed pairwise until one remains.
"""

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.sql import aliased_columns
from loantide.llm.corpus import select_texts
from loantide.llm.execution import (
    StagedTable,
    map_text_batches,
    broadcast_per_worker,
    stage,
)
from loantide.llm.transducer import INITIAL_STATE, Transducer
from loantide.llm.vocabularies import get_piece_scores
from loantide.runtime import estimate_num_partitions

SEGMENT_CHARACTERS = 1 << 16

_LOOK_BACK = 64
_SEGMENTS_PER_TASK = 1024
_SEGMENT_KEYS = ["row", "segment"]


def count_tokens(
    docs: DataFrame, model_path: str, segment_characters: int = SEGMENT_CHARACTERS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and the SentencePiece token count `n_tokens` per row.

    No BOS or EOS token is added. Null or empty text has zero tokens, and duplicate rows are
    preserved. Raises `ValueError` unless the model is BPE with byte fallback.
    """
    model_proto = Path(model_path).read_bytes()
    _validate_transducer(Transducer(model_proto))
    get_transducer = broadcast_per_worker(docs.sparkSession, Transducer, model_proto)
    segments = stage(
        _first_pass(docs, get_transducer, segment_characters),
        last="coalesce(max(segment), 0)",
    )
    first_segments = segments.rows.filter("segment = 0")
    if not segments.measures["last"]:
        return first_segments.selectExpr(
            "doc_id", "n_bytes", "emitted + pending AS n_tokens"
        )

    transitions = _build_segment_transitions(segments.rows, get_transducer)
    for _ in range(segments.measures["last"].bit_length()):
        transitions = stage(_compose_adjacent_segments(transitions)).rows
    totals = stage(transitions.selectExpr("row", "emitted + pending AS total"))
    return first_segments.join(totals.lookup, "row", "left").selectExpr(
        "doc_id", "n_bytes", "coalesce(total, emitted + pending) AS n_tokens"
    )


def _validate_transducer(transducer: Transducer) -> None:
    """Check the token count against SentencePiece on concatenated pieces and unknown characters."""
    probe = (
        "".join(sorted(get_piece_scores(transducer.model))[::61])
        + "\U0010fffd\U0010fffc"
    )
    (result,) = transducer.run([transducer.normalize(probe.encode())], [INITIAL_STATE])
    if result.emitted + result.pending != len(transducer.model.encode(probe)):
        raise ValueError(
            "only a SentencePiece BPE model with byte fallback can be compiled"
        )


def _first_pass(
    docs: DataFrame, get_transducer: Callable[[], Transducer], segment_size: int
) -> DataFrame:
    """Split documents into one row per segment.

    A document's first segment is counted here, and `state` is its exit state. Later segments keep
    their `text`, and `state` is their entry state as predicted from the preceding characters.
    """

    def split_batch(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        normalized = [get_transducer().normalize(text) for text in texts]
        segment_starts = [
            (doc_index, offset)
            for doc_index, text in enumerate(normalized)
            for offset in range(0, len(text) or 1, segment_size)
        ]
        inputs = [
            normalized[doc_index][max(offset - _LOOK_BACK, 0) : offset or segment_size]
            for doc_index, offset in segment_starts
        ]
        results = get_transducer().run(inputs, [INITIAL_STATE] * len(inputs))
        doc_indices = [doc_index for doc_index, _ in segment_starts]
        return [
            batch["row"].take(doc_indices),
            batch["doc_id"].take(doc_indices),
            [len(texts[doc_index]) for doc_index in doc_indices],
            [offset // segment_size for _, offset in segment_starts],
            [
                max(len(normalized[doc_index]) - 1, 0) // segment_size
                for doc_index in doc_indices
            ],
            [
                (
                    normalized[doc_index][offset : offset + segment_size]
                    if offset
                    else None
                )
                for doc_index, offset in segment_starts
            ],
            *zip(*results, strict=True),
        ]

    schema = (
        "row bigint, doc_id bigint, n_bytes bigint, segment int, last int, text string, "
        "state binary, emitted bigint, pending bigint"
    )
    return map_text_batches(
        select_texts(docs).withColumn("row", F.monotonically_increasing_id()),
        split_batch,
        schema,
    )


def _build_segment_transitions(
    segments: DataFrame, get_transducer: Callable[[], Transducer]
) -> DataFrame:
    """Return one transition per segment and candidate entry state, for multi-segment documents.

    Iterates until every exit state is an entry state of the next segment. Missing states are
    propagated with an exponentially growing lookahead, so long repeated runs converge in few rounds.
    """
    transitions = segments.filter("segment = 0 AND last > 0").selectExpr(
        *_SEGMENT_KEYS, "last", "X'' AS entry", "state AS exit", "emitted", "pending"
    )
    predicted_entries = segments.filter("segment > 0").selectExpr(
        *_SEGMENT_KEYS, "state AS entry"
    )
    missing_entries = stage(predicted_entries)
    lookahead = 1
    while missing_entries.count:
        transitions = stage(
            transitions.union(_run_segments(segments, missing_entries, get_transducer))
        ).rows
        known_entries = transitions.select(*_SEGMENT_KEYS, "entry")
        lookahead_expr = f"explode(sequence(segment, int(least(segment + {lookahead - 1}L, last)))) AS segment"
        missing_entries = stage(
            transitions.filter("segment < last")
            .selectExpr("row", "segment + 1 AS segment", "last", "exit AS entry")
            .join(known_entries, known_entries.columns, "left_anti")
            .selectExpr("row", lookahead_expr, "entry")
            .subtract(known_entries)
        )
        lookahead = min(8 * lookahead, 1 << 31)
    return transitions.drop("last")


def _run_segments(
    segments: DataFrame,
    entry_states: StagedTable,
    get_transducer: Callable[[], Transducer],
) -> DataFrame:
    def run_batch(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        results = get_transducer().run(
            [text.decode() for text in texts], batch["entry"].to_pylist()
        )
        return [
            *(batch[name] for name in (*_SEGMENT_KEYS, "last", "entry")),
            *zip(*results, strict=True),
        ]

    num_partitions = estimate_num_partitions(
        segments.sparkSession, entry_states.count, _SEGMENTS_PER_TASK
    )
    inputs = (
        segments.filter("segment > 0")
        .select(*_SEGMENT_KEYS, "last", "text")
        .join(entry_states.lookup, _SEGMENT_KEYS)
    )
    schema = (
        "row bigint, segment int, last int, entry binary, "
        "exit binary, emitted bigint, pending bigint"
    )
    return map_text_batches(inputs.repartition(num_partitions), run_batch, schema)


def _compose_adjacent_segments(transitions: DataFrame) -> DataFrame:
    """Halve the segment count by joining each even segment's exit state to the next one's entry."""
    odd_segments = transitions.filter("segment % 2 = 1").selectExpr(
        "row",
        "segment - 1 AS segment",
        "entry AS exit",
        "struct(exit, emitted, pending) AS later",
    )
    return (
        transitions.filter("segment % 2 = 0")
        .join(odd_segments, [*_SEGMENT_KEYS, "exit"], "left")
        .select(
            "row",
            "entry",
            *aliased_columns(
                segment="shiftright(segment, 1)",
                exit="coalesce(later.exit, exit)",
                emitted="emitted + coalesce(later.emitted, 0)",
                pending="coalesce(later.pending, pending)",
            ),
        )
    )
