"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is represented as a set of shingles with their offsets. A document
span that contains enough of them must contain one of the window's rarest shingles, its prefix, so
only prefix shingles are joined. Candidates are pruned by length and positional filters, then
verified by comparing their words. Document texts are scanned twice and never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.sql import (
    with_pushdown_barrier,
    with_expr_columns,
    aliased_columns,
)
from loantide.llm.corpus import DOC_KEY_TYPE, TEXT, select_keyed_texts, exclude_keys
from loantide.llm.execution import (
    StagedTable,
    arrow_schema,
    to_list_array,
    map_text_batches,
    to_numpy,
    stage,
    sum_text_batches,
    iter_text_batches,
)
from loantide.llm.words import (
    PUNCTUATION_TABLE,
    Words,
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)

_MOST_SIEVE_BITS = 1 << 26
_MATCH_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark window against a document.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches where a document contains at least `percent`% of its `shingle_words`-word shingles at
    the same relative offsets. A `percent` of 100 requires an exact word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 4
    percent: int = 100

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingles must fit into a window, and percent must be 1 to 100"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the spans in each row of `docs` that match `benchmark(item_id, text)`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Returns
    `key`, `doc_id`, `n_words`, `spans` (matched word ranges, as `start` and exclusive `end`),
    `n_hit` (the number of words in those spans) and `item_ids` (sorted as strings).

    Null or empty text has no words or windows. Duplicate document rows each get their own result.
    Item ids are deduplicated. Items with a null id contribute to spans but not to `item_ids`.
    """
    windows = stage(
        _build_benchmark_windows(benchmark, config), widths="collect_set(width)"
    )
    widths = sorted(windows.measures["widths"])
    texts = select_keyed_texts(docs)
    prefixes = stage(
        _select_prefix_shingles(windows.rows, texts, widths, config.percent)
    )
    scanned = stage(
        _scan_candidate_shingles(texts, _sieve(prefixes), widths, config)
    ).rows
    matches = stage(
        _verify_matches(scanned.join(prefixes.lookup, ["token", "width"]))
    ).rows

    matched_items = (
        matches.select("row", "words")
        .distinct()
        .join(windows.lookup, "words")
        .groupBy("row")
        .agg(F.expr("sort_array(collect_set(item_id)) AS item_ids"))
    )
    hits = stage(_merge_spans(matches).join(matched_items, "row"))
    return (
        scanned.filter("token IS NULL")
        .join(hits.lookup, "row", "left")
        .select(
            "key",
            *aliased_columns(
                doc_id="key.doc_id",
                n_words="n_words",
                spans="coalesce(spans, array())",
                n_hit="coalesce(n_hit, 0)",
                item_ids="coalesce(item_ids, array())",
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that match any benchmark window, preserving all columns."""
    return exclude_keys(
        docs, find_contamination(docs, benchmark, config).filter("n_hit > 0")
    )


def _hash_shingles(
    words: Words, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with its shingle hashes."""
    hashes = words.hashes()
    for width in widths:
        yield width, mix64(words.shingles(hashes, width)).view(np.int64)


def _join_word_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Join the words in each range with single spaces."""
    byte_ranges = zip(
        words.starts[starts].tolist(), words.ends[ends - 1].tolist(), strict=True
    )
    return [b" ".join(words.data[start:end].split()) for start, end in byte_ranges]


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per item window, with its `words` and ordered shingle hashes (`tokens`)."""

    def split_windows(batch: pa.RecordBatch, texts: list[bytes]) -> list:
        words = Words.of(texts, PUNCTUATION_TABLE)
        window_bounds = words.shingle_bounds(config.window_words)
        item_idx = offsets_to_segment_ids(window_bounds)
        starts = np.arange(len(item_idx)) - window_bounds[item_idx]
        lengths = np.minimum(words.counts[item_idx], config.window_words)
        widths = np.minimum(lengths, config.shingle_words)
        sizes = lengths - widths + 1
        tokens = np.empty(sizes.sum(), np.int64)
        for width, shingles in _hash_shingles(words, np.unique(widths).tolist()):
            mask = widths == width
            idx = concat_ranges(
                (words.shingle_bounds(width)[item_idx] + starts)[mask], sizes[mask]
            )
            tokens[np.repeat(mask, sizes)] = shingles[idx]
        starts += words.bounds[item_idx]
        phrases = _join_word_ranges(words, starts, starts + lengths)
        return [
            batch["item_id"].take(item_idx),
            phrases,
            widths,
            to_list_array(tokens, sizes_to_offsets(sizes)),
        ]

    items = benchmark.selectExpr(
        "cast(item_id AS string) AS item_id", f"{TEXT} AS text"
    )
    schema = "item_id string, words binary, width int, tokens array<bigint>"
    return with_expr_columns(
        map_text_batches(items, split_windows, schema),
        words="split(cast(words AS string), ' ')",
    )


def _sieve(tokens: StagedTable) -> Callable[[np.ndarray], np.ndarray]:
    """Build a prefilter that returns the indices of hashes that may be in the `token` column.

    It uses a broadcast bitmap of at most 8 MB. A larger benchmark sends more false positives to
    the join but never causes false negatives.
    """
    n_bits = min(1 << (2048 * tokens.count + 64).bit_length(), _MOST_SIEVE_BITS)
    bitmasks = (
        tokens.rows.groupBy(F.expr(f"shiftright(token & {n_bits - 1}, 6) AS place"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(token & 63 AS int))) AS mask"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[to_numpy(bitmasks["place"])] = to_numpy(bitmasks["mask"])
    bitmap_bc = tokens.rows.sparkSession.sparkContext.broadcast(bitmap)

    def prefilter(hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            bitmap_bc.value[(hashes & n_bits - 1) >> 6] >> (hashes & 63) & 1 == 1
        )

    return prefilter


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: list[int], percent: int
) -> DataFrame:
    """Select each distinct window's rarest shingles in the corpus, enough to catch every match."""
    shingles = stage(
        windows.select("words", "width", "tokens")
        .distinct()
        .selectExpr(
            "words",
            "width",
            "size(tokens) AS size",
            "posexplode(tokens) AS (offset, token)",
        )
    )
    prefilter = _sieve(shingles)

    def count_shingles(_: pa.RecordBatch, batch_texts: list[bytes]) -> tuple:
        words = Words.of(batch_texts, PUNCTUATION_TABLE)
        candidates = [
            tokens[prefilter(tokens)] for _, tokens in _hash_shingles(words, widths)
        ]
        return np.unique(
            np.concatenate([np.empty(0, np.int64), *candidates]), return_counts=True
        )

    counts = stage(
        sum_text_batches(
            texts.select("text"), count_shingles, "token bigint, occurrences bigint"
        )
    )
    by_frequency = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("occurrences"), "offset"
    )
    return (
        shingles.rows.join(counts.lookup, "token", "left")
        .withColumn("needed", F.expr(f"(size * {percent} + 99) div 100"))
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter("rank <= size - needed + 1 AND occurrences > 0")
        .select("token", "width", "offset", "words", "size", "needed")
    )


def _scan_candidate_shingles(
    texts: DataFrame, prefilter: Callable, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Emit one null-token row per document and one row per shingle that passes the prefilter.

    Shingle rows include a `context` of all words that a window containing the shingle could cover.
    `lead` is the number of context words before the shingle.
    """
    schema = (
        f"row bigint, n_words bigint, key {DOC_KEY_TYPE}, "
        "token bigint, width int, position bigint, lead int, context binary"
    )
    output_schema = arrow_schema(schema)

    def build_batch(**arrays: Sequence) -> pa.RecordBatch:
        n_rows = len(arrays["row"])
        columns = [
            arrays.get(field.name, pa.nulls(n_rows, field.type))
            for field in output_schema
        ]
        return pa.record_batch(columns, schema=output_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_batches(batches):
            words = Words.of(batch_texts, PUNCTUATION_TABLE)
            yield build_batch(row=batch["row"], n_words=words.counts, key=batch["key"])
            for width, tokens in _hash_shingles(words, widths):
                margin = (
                    config.window_words - width if width == config.shingle_words else 0
                )
                bounds = words.shingle_bounds(width)
                candidate_idx = prefilter(tokens)
                for batch_start in range(0, len(candidate_idx), _MATCH_BATCH_SIZE):
                    shingle_idx = candidate_idx[
                        batch_start : batch_start + _MATCH_BATCH_SIZE
                    ]
                    doc_idx = np.searchsorted(bounds, shingle_idx, side="right") - 1
                    position = shingle_idx - bounds[doc_idx]
                    lead = np.minimum(position, margin)
                    word_idx = words.bounds[doc_idx] + position
                    end = np.minimum(
                        word_idx + width + margin, words.bounds[doc_idx + 1]
                    )
                    yield build_batch(
                        row=batch["row"].take(doc_idx),
                        n_words=words.counts[doc_idx],
                        token=tokens[shingle_idx],
                        width=np.full(len(doc_idx), width),
                        position=position,
                        lead=lead,
                        context=_join_word_ranges(words, word_idx - lead, end),
                    )

    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        scan_partition, schema
    )


def _verify_matches(candidates: DataFrame) -> DataFrame:
    """Verify prefix shingle candidates and return the matches as `row`, `start` and `words`.

    A shingle's offset determines where its window would start. The window must start inside the
    document (positional filter) and fit within the remaining words (length filter).
    """
    aligned = with_expr_columns(
        candidates, start="position - offset", context="split(string(context), ' ')"
    )
    is_shingle_match = (
        "slice(context, lead - offset + i, width) = slice(words, i, width)"
    )
    return (
        with_pushdown_barrier(
            aligned.filter("start >= 0 AND start + size(words) <= n_words"), "context"
        )
        .filter(f"size(filter(sequence(1, size), i -> {is_shingle_match})) >= needed")
        .select("row", "start", "words")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent matches into `spans` and count the words covered."""
    by_position = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.selectExpr("row", "start", "start + size(words) AS end")
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(by_position))
        .groupBy("row", "span")
        .agg(*aliased_columns(start="min(start)", end="max(end)"))
        .groupBy("row")
        .agg(
            *aliased_columns(
                spans="sort_array(collect_list(struct(start, end)))",
                n_hit="sum(end - start)",
            )
        )
    )
