"""Exact Jaccard self-join on word shingles, using prefix filters under several global orderings.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes are joined on their prefix tokens under the first ordering, rare words first. A token's
   anchor is the smallest node that contains it, and nodes that share an anchor form a candidate
   group. Prefixes are slightly longer than required, so incidental matches can be pruned.
3. Each task takes a group, intersects the prefix filters of the other orderings and verifies the
   remaining pairs (see `prefix_filters`). Candidate pairs are never materialized as rows. A text is
   not shuffled at all if its sketch rules out a link with every other member (see `parity`).
4. A group too large for one task is split into blocks that each include its smallest node. This
   links most near-duplicates in linear time. The other nodes are then regrouped under an ordering
   that puts that node's shingles last, which separates those that only share a passage. The
   remaining candidates are compared across blocks, skipping nodes already known to be connected.

Nothing is capped or sampled. Work is quadratic only when many texts fall just below the threshold.
Even then disk usage is bounded: replicated texts are shuffled in passes of a fixed fraction of the
corpus, and Spark deletes each step's shuffle files once its result is written.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.sql import with_expr_columns, aliased_columns
from loantide.llm.components import connected_components
from loantide.llm.corpus import DOC_KEY_TYPE, deduplicate_documents, select_keyed_texts
from loantide.llm.execution import (
    StagedTable,
    arrow_schema,
    to_list_array,
    map_text_batches,
    to_numpy,
    stage,
    sum_text_batches,
    get_task_count,
)
from loantide.llm.parity import may_have_match, build_parity_sketches
from loantide.llm.prefix_filters import (
    WORD_BUCKETS,
    ShingleSets,
    filter_candidate_pairs,
    prefix_slack,
    verify_pairs,
    word_buckets,
)
from loantide.llm.sifting import bloom_filter_join
from loantide.llm.words import Words
from loantide.runtime import session_settings

# Fixed weight added to each node's shingle count, which bounds the number of nodes per block.
_NODE_WEIGHT = 256
# A candidate group is screened only if it fits in this many bytes per shingle of block capacity.
# Each member counts as its sketch size plus `_MEMBER_BYTES`, which bounds the number of pairs.
_SCREENING_ROW_BYTES = 16
_MEMBER_BYTES = 1024
# Each pass processes this fraction of the corpus bytes, unless that is too small to justify a job.
_PASS_FRACTION = 0.25
_SMALLEST_WAVE_BYTES = 128 << 20
_ROW_BYTES = 64

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_TILE_KEYS = ["anchor", "low", "high"]

Shingler = Callable[[list[bytes]], ShingleSets]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `words`-word shingle sets are at least `percent` similar.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than `words` yields
    one shingle. A text with no words has an empty set and matches nothing, even its duplicates.
    Shingles are compared by 56-bit hashes. `block_shingles` affects task size but not results.
    """

    words: int = 5
    percent: int = 80
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.words < 1 or self.block_shingles < 4 or not 0 < self.percent <= 100:
            raise ValueError(
                "needs at least 1 word, 4 shingles per block, and 1 to 100 percent"
            )


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into the connected components of the similarity graph.

    Returns one row per document with `key`, `doc_id`, `n_shingles`, `component_id` (the smallest id
    in its component), `kept` (whether it is that document) and `repeats`. Null texts are treated as
    empty. Rows with the same id and text are treated as one document that occurs `repeats` times.
    """
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        members, links = _similarity_join(docs, config, every_link=False)
    members = members.join(stage(connected_components(links)).lookup, "node", "left")
    members = stage(
        with_expr_columns(members, component="coalesce(component, node)")
    ).rows
    leaders = (
        members.groupBy("component")
        .agg(*aliased_columns(leader="min(key)", members="count(*)"))
        .filter("members > 1")
    )
    return members.join(stage(leaders).lookup, "component", "left").select(
        "key",
        *aliased_columns(
            doc_id="key.doc_id",
            n_shingles="size",
            component_id="coalesce(leader, key).doc_id",
            kept="coalesce(leader, key) = key",
        ),
        "repeats",
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, collapsing documents with identical shingle sets into classes.

    Returns the class memberships as `(doc_id, class_id)`, where `class_id` is the smallest id in
    the class, and the distinct linked pairs as `(class_id, other_id)`. A large near-duplicate group
    has quadratically many pairs, so prefer `find_similar_groups` when components are enough.
    """
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        members, links = _similarity_join(docs, config, every_link=True)
    class_ids = stage(
        members.groupBy("node").agg(F.expr("min(key).doc_id AS class_id"))
    )
    pairs = (
        links.distinct()
        .join(class_ids.lookup, "node")
        .selectExpr("class_id AS first", "other AS node")
        .join(class_ids.lookup, "node")
        .selectExpr("array_sort(array(first, class_id)) AS ids")
        .selectExpr("ids[0] AS class_id", "ids[1] AS other_id")
    )
    return (
        members.join(class_ids.lookup, "node").select("key.doc_id", "class_id"),
        pairs,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each component from `find_similar_groups`."""
    return deduplicate_documents(docs, find_similar_groups(docs, config))


def _similarity_join(
    docs: DataFrame, config: SimilarityConfig, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `key`, `size`, `repeats` and `node`, and links as `(node, other)`."""
    texts = select_keyed_texts(docs)
    percent = config.percent
    shingler = _build_shingler(texts, config.words)
    corpus = stage(_compute_signatures(texts, shingler, percent), bytes="sum(bytes)")
    pass_bytes = max(
        int((corpus.measures["bytes"] or 0) * _PASS_FRACTION), _SMALLEST_WAVE_BYTES
    )
    signatures = corpus.rows
    duplicates = stage(
        signatures.groupBy("digest")
        .agg(*aliased_columns(node="min(row)", copies="count(*)"))
        .filter("copies > 1")
    )
    signatures = with_expr_columns(
        signatures.join(duplicates.lookup, "digest", "left"), node="coalesce(node, row)"
    )
    members = signatures.groupBy("key", "size", "node").agg(
        F.count("*").alias("repeats")
    )
    weight_expr = f"least(size + {_NODE_WEIGHT}, {config.block_shingles // 4})"
    nodes = with_expr_columns(
        signatures.filter("node = row AND size > 0"), weight=weight_expr
    )

    postings = nodes.selectExpr(
        "node", "node AS label", "spare", "explode(prefix) AS token"
    )
    groups = stage(_prune_weak_candidates(_build_candidate_groups(postings)))
    assignments = stage(
        _assign_blocks(
            _screen_candidate_groups(groups, nodes, config, pass_bytes), config
        )
    )
    candidates = stage(
        nodes.join(assignments.lookup, "node", "left_semi").select(
            "key", "node", "bytes"
        )
    )

    def fetch_texts(subset: DataFrame) -> DataFrame:
        return bloom_filter_join(texts, stage(subset), "key").distinct().drop("key")

    node_texts = _process_in_passes(candidates.rows, ["node"], pass_bytes, fetch_texts)

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        return _compare(tiles, shingler, percent, every_link)

    def fetch_and_compare(subset: DataFrame) -> DataFrame:
        return compare_tiles(
            bloom_filter_join(node_texts, stage(subset.drop("key", "bytes")), "node")
        )

    first_round = _process_in_passes(
        assignments.rows.join(candidates.lookup, "node"),
        _TILE_KEYS,
        pass_bytes,
        fetch_and_compare,
    )
    links = first_round.filter("other IS NOT NULL").select("node", "other")
    unresolved = with_expr_columns(
        first_round.filter("anchor IS NOT NULL"), label="node"
    )
    if unresolved.isEmpty():
        return members, links

    if not every_link:
        components = stage(connected_components(links))
        unresolved = with_expr_columns(
            unresolved.join(components.lookup, "node", "left"),
            label="coalesce(component, node)",
        )
        links = components.rows.toDF("node", "other")
    postings = unresolved.selectExpr(
        "node", "label", "anchor", "explode(prefix) AS token"
    )
    groups = stage(
        _build_candidate_groups(
            postings.selectExpr("node", "label", "xxhash64(anchor, token) token")
        )
    )
    if groups.count:
        screened = _screen_candidate_groups(groups, nodes, config, pass_bytes)
        assigned = bloom_filter_join(
            node_texts, stage(_assign_cross_blocks(screened, config)), "node"
        )
        second_round = _process_in_passes(
            _replicate_to_tiles(assigned), _TILE_KEYS, pass_bytes, compare_tiles
        )
        links = links.union(second_round.select("node", "other"))
    return members, links


def _process_in_passes(
    rows: DataFrame,
    keys: list[str],
    pass_bytes: int,
    func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `func` to whole `keys` groups, about `pass_bytes` at a time; union the staged results."""
    (total_bytes,) = rows.selectExpr(f"coalesce(sum(bytes + {_ROW_BYTES}), 1)").first()
    num_passes = -(-total_bytes // pass_bytes)
    subsets = (
        rows.filter(F.pmod(F.xxhash64(*keys), num_passes) == i)
        for i in range(num_passes)
    )
    return reduce(
        lambda acc, df: acc.union(df), (stage(func(subset)).rows for subset in subsets)
    )


def _build_shingler(texts: DataFrame, width: int) -> Shingler:
    """Return a function that builds shingle sets ordered by corpus-wide word frequency."""

    def count_words(_: pa.RecordBatch, batch_texts: list[bytes]) -> tuple:
        counts = np.bincount(word_buckets(Words.of(batch_texts).hashes()))
        buckets = np.flatnonzero(counts > 0)
        return buckets, counts[buckets]

    word_counts = sum_text_batches(
        texts.select("text"), count_words, "slot bigint, words bigint"
    ).toArrow()
    log_counts = np.zeros(WORD_BUCKETS, np.uint8)
    log_counts[to_numpy(word_counts["slot"])] = np.minimum(
        5 * np.log2(to_numpy(word_counts["words"])), 255
    )
    broadcast = texts.sparkSession.sparkContext.broadcast(log_counts)
    return lambda batch_texts: ShingleSets.of(batch_texts, width, broadcast.value)


def _compute_signatures(
    texts: DataFrame, shingler: Shingler, percent: int
) -> DataFrame:
    """Compute each row's id, `bytes`, and shingle `size`, `digest`, `prefix`, `spare`, `sketch`."""

    def compute_batch(batch: pa.RecordBatch, batch_texts: list[bytes]) -> list:
        sets = shingler(batch_texts)
        digests = [xxhash.xxh3_128_digest(sets[i]) for i in range(len(batch_texts))]
        prefixes = _token_lists(sets.prefixes(percent, generous=True))
        slack = prefix_slack(sets.sizes, percent)
        sketches = build_parity_sketches(sets, percent)
        return [
            batch["key"],
            list(map(len, batch_texts)),
            sets.sizes,
            digests,
            prefixes,
            slack,
            sketches,
        ]

    schema = (
        f"key {DOC_KEY_TYPE}, bytes bigint, size bigint, digest binary, "
        "prefix array<bigint>, spare bigint, sketch binary"
    )
    return with_expr_columns(
        map_text_batches(texts, compute_batch, schema),
        row="monotonically_increasing_id()",
        digest="if(size > 0, digest, cast(to_json(key) AS binary))",
    )


def _token_lists(sets: ShingleSets) -> pa.Array:
    return to_list_array(sets.tokens.view(np.int64), sets.bounds)


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Join each node to its anchors on `token` and count the matching `tokens` per anchor.

    Only tokens that occur under at least two labels count. Their number grows with the corpus, so
    they aren't broadcast. They are staged first so that the join can split skewed tokens.
    """
    anchors = (
        postings.groupBy("token")
        .agg(*aliased_columns(anchor="min(node)", is_mixed="min(label) < max(label)"))
        .filter("is_mixed")
        .select("token", "anchor")
    )
    matches = postings.join(stage(anchors).rows, "token").drop("token")
    return matches.groupBy(matches.columns).agg(F.count("*").alias("tokens"))


def _prune_weak_candidates(groups: DataFrame) -> DataFrame:
    """Remove each node from its lowest-overlap groups, up to a total of `spare` matching tokens."""
    weakest_first = Window.partitionBy("node").orderBy("tokens", F.desc("anchor"))
    retained = groups.withColumn("spent", F.sum("tokens").over(weakest_first)).filter(
        "spent > spare"
    )
    return _build_candidate_groups(
        stage(retained.selectExpr("node", "label", "anchor AS token")).rows
    )


def _assign_blocks(groups: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each node to one block of its group, replicating the smallest node to all blocks."""
    layout_aggs = aliased_columns(
        blocks=f"ceil(sum(weight) / {config.block_shingles})", smallest="min(node)"
    )
    large_groups = stage(
        groups.groupBy("anchor").agg(*layout_aggs).filter("blocks > 1")
    )
    block_expr = "pmod(xxhash64(node), coalesce(blocks, 1))"
    targets_expr = f"if(node = smallest, sequence(0, blocks - 1), array({block_expr}))"
    assignments = groups.join(large_groups.lookup, "anchor", "left").selectExpr(
        "anchor",
        "node",
        f"explode({targets_expr}) AS block",
        "blocks IS NOT NULL AS cut",
    )
    return with_expr_columns(assignments, low="block", high="block", label="node")


def _screen_candidate_groups(
    groups: StagedTable, nodes: DataFrame, config: SimilarityConfig, pass_bytes: int
) -> DataFrame:
    """Return group members with their `weight`, excluding those whose sketches rule out a link.

    A group whose sketches alone are too large for one task keeps all its members.
    """
    sketches = nodes.selectExpr(
        "node", "weight", "size", "sketch", "length(sketch) AS bytes"
    )
    members = sketches.join(groups.lookup, "node")
    group_bytes = members.groupBy("anchor").agg(
        *aliased_columns(load=f"sum(bytes + {_MEMBER_BYTES})")
    )
    oversized = stage(
        group_bytes.filter(f"load > {_SCREENING_ROW_BYTES * config.block_shingles}")
    )
    to_screen = members.join(oversized.lookup, "anchor", "left_anti")
    screened = _process_in_passes(
        to_screen,
        ["anchor"],
        pass_bytes,
        lambda df: _filter_by_sketch(df, config.percent),
    )
    if not oversized.count:
        return screened
    unscreened = members.join(oversized.lookup, "anchor", "left_semi").select(
        screened.columns
    )
    return screened.union(stage(unscreened).rows)


def _filter_by_sketch(groups: DataFrame, percent: int) -> DataFrame:
    """Keep the members whose sketches allow a link. Each group must fit in one task."""

    @F.arrow_udf("array<boolean>")
    def may_match_udf(sizes: pa.Array, sketches: pa.Array) -> pa.Array:
        per_group = zip(sizes, sketches, strict=True)
        masks = [
            may_have_match(set_sizes.as_py(), bits.as_py(), percent)
            for set_sizes, bits in per_group
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    members_expr = "sort_array(collect_list(struct(size, node, label, weight, sketch)))"
    return (
        groups.groupBy("anchor")
        .agg(*aliased_columns(members=members_expr))
        .withColumn("hopeful", may_match_udf("members.size", "members.sketch"))
        .selectExpr("anchor", "inline(filter(members, (member, at) -> hopeful[at]))")
        .select("anchor", "node", "label", "weight")
    )


def _assign_cross_blocks(groups: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each node a `block` to compare against other labels in the first `partners` blocks.

    The group's highest-weight label gets dedicated blocks that are never compared with each other.
    """
    block_size = config.block_shingles
    layouts = (
        groups.groupBy("anchor", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("anchor")
        .agg(
            *aliased_columns(
                heaviest="max(struct(weight, label)).label",
                own=f"ceil(max(weight) / {block_size})",
                mixed=f"ceil((sum(weight) - max(weight)) / {block_size})",
            )
        )
    )
    block_expr = (
        "if(label = heaviest, mixed + pmod(hash(node), own), pmod(hash(node), mixed))"
    )
    return groups.join(stage(layouts.filter("mixed > 0")).lookup, "anchor").select(
        "anchor",
        "node",
        "label",
        *aliased_columns(
            block=block_expr, partners="if(label = heaviest, mixed, mixed + own)"
        ),
    )


def _replicate_to_tiles(assigned: DataFrame) -> DataFrame:
    """Replicate each node to every tile that pairs its block with one of its `partners`."""
    replicated = with_expr_columns(
        assigned, partner="explode(sequence(0, partners - 1))"
    )
    tiles = with_expr_columns(
        replicated, low="least(block, partner)", high="greatest(block, partner)"
    )
    return with_expr_columns(tiles.drop("partner", "partners"), cut="false")


def _compare(
    tiles: DataFrame, shingler: Shingler, percent: int, every_link: bool
) -> DataFrame:
    """Run the similarity join within each tile, which is one or two blocks of a candidate group.

    Output rows with `other` set are links, with the smaller node first. Rows with `prefix` set are
    the nodes of a split group, with their prefix recomputed under an ordering that puts the
    smallest node's shingles last.
    """
    schema = "node bigint, other bigint, anchor bigint, prefix array<bigint>"
    output_schema = arrow_schema(schema)

    def join_tile(tile: pa.Table) -> pa.Table:
        low, high, is_split = (tile[name][0].as_py() for name in ("low", "high", "cut"))
        nodes, labels, blocks = (
            to_numpy(tile[name]) for name in ("node", "label", "block")
        )
        sets = shingler(tile["text"].cast(pa.large_binary()).to_pylist())
        candidate_mask = (nodes[:, None] < nodes) & (labels[:, None] != labels)
        if low != high:
            candidate_mask &= blocks[:, None] != blocks
        candidate_mask = filter_candidate_pairs(sets, percent, candidate_mask)
        links = verify_pairs(
            sets, percent, candidate_mask, None if every_link else labels
        )
        endpoints = nodes[np.array(links, np.int64).reshape(-1, 2).T]
        link_table = pa.table(
            [*endpoints, [None] * len(links), [None] * len(links)], schema=output_schema
        )
        if not is_split:
            return link_table
        prefixes = sets.with_last(nodes.argmin()).prefixes(percent)
        columns = [nodes, [None] * len(nodes), tile["anchor"], _token_lists(prefixes)]
        unresolved = pa.table(columns, schema=output_schema).filter(
            nodes != nodes.min()
        )
        return pa.concat_tables([link_table, unresolved])

    partitioned = tiles.repartition(get_task_count(tiles.sparkSession), *_TILE_KEYS)
    return partitioned.groupBy(_TILE_KEYS).applyInArrow(join_tile, schema)
