"""A tokenized corpus stored as a directory of wavelet-matrix shards, searchable without decoding.

Tasks write shards under unique file names, and Spark then commits a manifest that lists them.
Orphan files from failed or retried tasks are not in the manifest, so they are never read.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide import filesystem
from loantide.llm.corpus import select_texts
from loantide.llm.encoder import TOKEN_ID_DTYPE, broadcast_encoder
from loantide.llm.execution import (
    arrow_schema,
    stage,
    iter_text_batches,
    with_running_total,
)
from loantide.llm.wavelet import Shard, serialize_shard
from loantide.llm.words import split_at_offsets
from loantide.runtime import estimate_num_partitions

SHARD_TOKENS = 1 << 22

_SHARDS_PER_TASK = 8
_LOOKUP_BUCKET_TOKENS = 1 << 20
_MANIFEST_SCHEMA = "file string, first_doc_id bigint, n_docs bigint, n_tokens bigint, n_bytes bigint, start bigint"


@dataclass(frozen=True)
class TokenShards:
    """Reader for the output of `write_shards`. Positions are zero-based corpus-wide token offsets."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per shard, with its size and the position of its first token as `start`."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32) per document."""

        def read_documents(shard: Shard, entry: dict) -> Iterator[list]:
            token_ids = split_at_offsets(
                shard.ids().tobytes(), shard.bounds * TOKEN_ID_DTYPE.itemsize
            )
            yield [
                shard.doc_ids,
                entry["start"] + shard.bounds[:-1],
                np.diff(shard.bounds),
                token_ids,
            ]

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._per_shard(self.manifest(), read_documents, schema)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the occurrences of each `token_id` using only rank queries."""

        def count_occurrences(shard: Shard, _: dict) -> Iterator[list]:
            for token_id in set(token_ids):
                yield [[token_id], shard.count(token_id, np.array([shard.size]))]

        shard_counts = self._per_shard(
            self.manifest(), count_occurrences, "token_id bigint, occurrences bigint"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each `position` of `token_id`, with its `doc_id` and `offset` in that document."""

        def find_occurrences(shard: Shard, entry: dict) -> Iterator[list]:
            local_positions = shard.occurrences(token_id)
            doc_indices = (
                np.searchsorted(shard.bounds, local_positions, side="right") - 1
            )
            yield [
                entry["start"] + local_positions,
                shard.doc_ids.take(doc_indices),
                local_positions - shard.bounds[doc_indices],
            ]

        schema = "position bigint, doc_id bigint, offset bigint"
        return self._per_shard(self.manifest(), find_occurrences, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each distinct `position`, skipping out-of-range positions."""
        first_bucket, last_bucket = (
            f"({bound}) div {_LOOKUP_BUCKET_TOKENS}"
            for bound in ("start", "start + n_tokens")
        )
        shard_buckets = self.manifest().selectExpr(
            "*", f"explode(sequence({first_bucket}, {last_bucket})) stretch"
        )
        positions_by_shard = (
            positions.selectExpr(
                "position", f"position div {_LOOKUP_BUCKET_TOKENS} AS stretch"
            )
            .join(stage(shard_buckets).lookup, "stretch")
            .filter("position >= start AND position < start + n_tokens")
            .groupBy("file", "start")
            .agg(F.collect_set("position").alias("positions"))
        )

        def read_tokens(shard: Shard, entry: dict) -> Iterator[list]:
            yield [
                entry["positions"],
                shard.access(np.array(entry["positions"]) - entry["start"]),
            ]

        return self._per_shard(
            positions_by_shard, read_tokens, "position bigint, token_id bigint"
        )

    def _per_shard(
        self,
        entries: DataFrame,
        process_shard: Callable[[Shard, dict], Iterable[list]],
        schema: str,
    ) -> DataFrame:
        shard_dir = filesystem.qualify_path(self.spark, self.folder)
        output_schema = arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = filesystem.get_arrow_fs_and_path(shard_dir)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{root}/{entry['file']}") as file:
                    for columns in process_shard(Shard(file), entry):
                        yield pa.record_batch(columns, schema=output_schema)

        num_partitions = estimate_num_partitions(
            self.spark, self.manifest().count(), _SHARDS_PER_TASK
        )
        return entries.repartition(num_partitions).mapInArrow(process_partition, schema)


def write_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each row, append `eos_id`, and write shards in ascending `doc_id` order.

    A shard holds whole documents and is closed once it reaches `shard_tokens`. Null or empty text
    encodes to just `eos_id`. Duplicate rows are preserved, `doc_id` ties are broken by text hash,
    and null ids sort last. `output_dir` must be new or empty, and shared by all executors.
    """
    spark = docs.sparkSession
    output_dir = filesystem.qualify_path(spark, output_dir)
    if filesystem.list_directory(spark, output_dir):
        raise FileExistsError(f"{output_dir} isn't empty")
    filesystem.make_directory(spark, output_dir)
    get_encoder = broadcast_encoder(spark, tokenizer_path, eos_id)
    schema = _MANIFEST_SCHEMA.replace("start", "serial")
    output_schema = arrow_schema(schema)

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, np.ndarray]]:
        for batch, texts in iter_text_batches(batches):
            token_ids, offsets = get_encoder().encode(texts)
            key_columns = (batch["serial"].to_pylist(), batch["doc_id"].to_pylist())
            yield from zip(
                *key_columns, np.split(token_ids, offsets[1:-1]), strict=True
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem.get_arrow_fs_and_path(output_dir)
        for documents in _batch_by_token_count(encode_documents(batches), shard_tokens):
            serials, doc_ids, token_ids = zip(*documents, strict=True)
            lengths = np.array([len(doc_tokens) for doc_tokens in token_ids])
            content = serialize_shard(
                np.concatenate(token_ids), pa.array(doc_ids, pa.int64()), lengths
            )
            file_name = f"shard-{serials[0]:016x}-{uuid.uuid4().hex}.wavelet"
            with fs.open_output_stream(f"{root}/{file_name}") as file:
                file.write(content)
            entry = [
                file_name,
                doc_ids[0],
                len(token_ids),
                lengths.sum(),
                len(content),
                serials[0],
            ]
            yield pa.record_batch([[value] for value in entry], schema=output_schema)

    sorted_docs = select_texts(docs).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    indexed_docs = sorted_docs.withColumn("serial", F.monotonically_increasing_id())
    shard_entries = stage(indexed_docs.mapInArrow(write_partition, schema)).rows
    manifest = with_running_total(shard_entries, ["serial"], "n_tokens", "start")
    manifest.drop("serial").write.parquet(f"{output_dir}/manifest")
    return TokenShards(spark, output_dir)


def _batch_by_token_count(
    documents: Iterable[tuple], target_tokens: int
) -> Iterator[list[tuple]]:
    """Batch documents, flushing at `target_tokens`. Each tuple's last field holds its token ids."""
    batch, num_tokens = [], 0
    for document in documents:
        batch.append(document)
        num_tokens += len(document[-1])
        if num_tokens >= target_tokens:
            yield batch
            batch, num_tokens = [], 0
    if batch:
        yield batch
