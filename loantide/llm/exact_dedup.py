"""Exact deduplication using polynomial fingerprints, verified by chunk-wise comparison.

The fingerprint of bytes b[0..n) is the sum of b[i] * base^(n-1-i), modulo a prime. It is
composable: hash(a + b) = hash(a) * base^len(b) + hash(b), so chunks can be hashed independently and
in any order. Only texts that share a fingerprint are compared.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.sql import literal, aliased_columns
from loantide.llm.corpus import deduplicate_documents, select_keyed_texts
from loantide.llm.execution import (
    StagedTable,
    to_list_array,
    batch_by_size,
    stage,
    get_task_count,
)
from loantide.llm.sifting import bloom_filter_join

# (base, prime) of each polynomial. With primes below 2^31, a product of two residues fits a bigint.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_664_525_017, 2_147_483_629))
CHUNK_BYTES = 1 << 16
HUGE_BYTES = 1 << 22

_DUPLICATES_PER_SALT = 64
_WHITESPACE_PATTERN = literal(r"[\x20\x09-\x0D]+")


def find_duplicate_groups(
    docs: DataFrame,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    huge_bytes: int = HUGE_BYTES,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
    **summaries: str,
) -> DataFrame:
    """Group documents whose texts are equal after collapsing ASCII whitespace runs to one space.

    Returns one row per document with `key`, `doc_id`, `keep_id` (the smallest id in its group),
    `group_size`, `kept`, `repeats` and the `summaries`, which are SQL expressions over the
    normalised UTF-8 `text`. Null and empty texts are equal. Rows with the same id and text are
    treated as one document that occurs `repeats` times; each occurrence counts in `group_size`.

    Chunks of texts larger than `huge_bytes` are repartitioned across tasks. The tuning parameters
    never affect the groups, because the chunk comparison resolves fingerprint collisions.
    """
    if not 0 < chunk_bytes <= 1 << 24:
        raise ValueError(
            "chunk_bytes must lie between 1 and 2^24, or sums would overflow"
        )
    chunks = _split_into_chunks(select_keyed_texts(docs), chunk_bytes, **summaries)
    hashed = _hash_chunks(chunks, chunk_bytes, huge_bytes, polynomials)
    fingerprints = stage(
        _combine_chunk_hashes(hashed, polynomials, list(summaries))
    ).rows

    verified, unresolved = [], fingerprints
    while (candidates := _stage_duplicate_candidates(unresolved)).count:
        collisions = stage(_find_hash_collisions(docs, candidates, chunk_bytes))
        verified.append(candidates.rows.join(collisions.lookup, "key", "left_anti"))
        if not collisions.count:
            break
        unresolved = candidates.rows.join(collisions.lookup, "key", "left_semi")
    members = reduce(DataFrame.union, verified or [candidates.rows])
    sizes = stage(members.groupBy("leader").agg(F.sum("repeats").alias("members")))
    groups = stage(
        members.join(sizes.lookup, "leader").select("key", "leader", "members")
    )
    return fingerprints.join(groups.lookup, "key", "left").select(
        "key",
        *aliased_columns(
            doc_id="key.doc_id",
            keep_id="coalesce(leader, key).doc_id",
            group_size="coalesce(members, repeats)",
            kept="coalesce(leader, key) = key",
        ),
        "repeats",
        *summaries,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the full row with the smallest id in each group from `find_duplicate_groups`."""
    return deduplicate_documents(docs, find_duplicate_groups(docs))


def compute_chunk_hash_terms(
    chunks: pa.Array, chunk_bytes: int, polynomials: Sequence[tuple[int, int]]
) -> pa.Array:
    """Return one array per chunk holding its hash and base^length for each polynomial in turn."""
    bases, primes = np.array(polynomials, np.int64).T[:, :, None]
    powers = np.ones_like(bases)
    while powers.shape[1] <= chunk_bytes:
        powers = np.hstack(
            [powers, powers * (powers[:, -1:] * bases % primes) % primes]
        )
    terms = [
        (
            powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)[::-1],
            powers[:, len(chunk)],
        )
        for _, batch in batch_by_size(chunks)
        for chunk in batch
    ]
    residues = (
        np.array(terms, np.int64).reshape(-1, 2, len(primes)).transpose(0, 2, 1)
        % primes
    )
    return to_list_array(residues.ravel(), np.arange(len(terms) + 1) * 2 * len(primes))


def _split_into_chunks(
    rows: DataFrame, chunk_bytes: int, /, **summaries: str
) -> DataFrame:
    """Normalise `text` and explode it into indexed chunks. An empty text yields one chunk."""
    other_cols = [name for name in rows.columns if name != "text"]
    starts_expr = f"sequence(1, greatest(length(text), 1), {chunk_bytes})"
    chunks_expr = (
        f"transform({starts_expr}, start -> substr(text, start, {chunk_bytes}))"
    )
    return (
        rows.select(
            *other_cols,
            *aliased_columns(
                text=f"binary(regexp_replace(text, {_WHITESPACE_PATTERN}, ' '))"
            ),
        )
        .select(
            *other_cols,
            *aliased_columns(n_bytes="length(text)", cut=chunks_expr, **summaries),
        )
        .select(
            *other_cols,
            "n_bytes",
            *summaries,
            F.posexplode_outer("cut").alias("index", "chunk"),
        )
    )


def _hash_chunks(
    chunks: DataFrame,
    chunk_bytes: int,
    huge_bytes: int,
    polynomials: Sequence[tuple[int, int]],
) -> DataFrame:
    """Replace `chunk` with `terms`: its hash and base^length for each polynomial."""

    @F.arrow_udf("array<bigint>")
    def hash_terms_udf(column: pa.Array) -> pa.Array:
        return compute_chunk_hash_terms(column, chunk_bytes, polynomials)

    is_huge = F.col("n_bytes") > huge_bytes
    chunk = F.col("chunk")
    first_pass_cols = {
        "terms": hash_terms_udf(F.when(~is_huge, chunk)),
        "chunk": F.when(is_huge, chunk),
    }
    first_pass = stage(chunks.withColumns(first_pass_cols), deferred="count(chunk)")
    hashed = first_pass.rows.filter(~is_huge)
    if first_pass.measures["deferred"]:
        deferred = first_pass.rows.filter(is_huge).repartition(
            get_task_count(chunks.sparkSession)
        )
        hashed = hashed.union(deferred.withColumn("terms", hash_terms_udf(chunk)))
    return hashed.drop("chunk")


def _combine_chunk_hashes(
    hashed: DataFrame,
    polynomials: Sequence[tuple[int, int]],
    summary_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key with its `fingerprint`: the text length and a hash per polynomial."""
    hash_exprs = [
        f"aggregate(parts, 0L, (hash, part) ->"
        f" (hash * part.terms[{2 * i + 1}] + part.terms[{2 * i}]) % {prime})"
        for i, (_, prime) in enumerate(polynomials)
    ]
    return (
        hashed.groupBy("key", "n_bytes")
        .agg(
            *aliased_columns(
                parts="sort_array(collect_set(struct(index, terms)))",
                repeats="count_if(index = 0)",
            ),
            *(F.first(name).alias(name) for name in summary_cols),
        )
        .selectExpr(
            "key",
            f"array(n_bytes, {', '.join(hash_exprs)}) AS fingerprint",
            "repeats",
            *summary_cols,
        )
    )


def _stage_duplicate_candidates(fingerprints: DataFrame) -> StagedTable:
    """Stage the documents that share a fingerprint, with each group's smallest key as `leader`."""
    salts_expr = f"least(ceil(count(*) / {_DUPLICATES_PER_SALT}), {get_task_count(fingerprints.sparkSession)})"
    leaders = (
        fingerprints.groupBy("fingerprint")
        .agg(*aliased_columns(leader="min(key)", salts=salts_expr, sharing="count(*)"))
        .filter("sharing > 1")
        .drop("sharing")
    )
    doc_fingerprints = fingerprints.select("key", "fingerprint", "repeats")
    return stage(doc_fingerprints.join(stage(leaders).lookup, "fingerprint"))


def _find_hash_collisions(
    docs: DataFrame, candidates: StagedTable, chunk_bytes: int
) -> DataFrame:
    """Return the keys of candidates with any chunk that differs from their leader's.

    A sort-merge join streams one pair of chunks at a time, so two full texts are never held in
    memory. Leader chunks are replicated once per salt to spread a large group over that many tasks.
    """
    texts = bloom_filter_join(select_keyed_texts(docs), candidates, "key")
    chunks = stage(
        _split_into_chunks(texts.select("key", "leader", "salts", "text"), chunk_bytes)
    ).rows
    leader_chunks = (
        chunks.filter("key = leader")
        .selectExpr("leader", "index", "salts", "chunk AS expected")
        .distinct()
        .withColumn("salt", F.expr("explode(sequence(0, salts - 1))"))
    )
    return (
        chunks.filter("key <> leader")
        .selectExpr(
            "key", "leader", "index", "chunk", "pmod(xxhash64(key), salts) AS salt"
        )
        .join(leader_chunks.hint("merge"), ["leader", "index", "salt"])
        .filter("chunk <> expected")
        .select("key")
        .distinct()
    )
