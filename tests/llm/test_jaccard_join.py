"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loantide.llm import execution, jaccard_join, queries, queries_sql
from loantide.llm.jaccard_join import (
    SimilarityConfig,
    find_similar_groups,
    find_similar_pairs,
)
from loantide.llm.parity import may_have_match, build_parity_sketches
from loantide.llm.prefix_filters import (
    ShingleSets,
    filter_candidate_pairs,
    prefix_slack,
    verify_pairs,
)
from loantide.llm.words import sizes_to_offsets, mix64, segment_unique
from tests.llm.support import (
    find_connected_components,
    documents,
    replace_random_words,
    id_order,
    make_edge_case_rows,
    generate_text,
    shingle_set,
    similar,
)
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    sort_rows,
    collect_sorted_rows,
)


def make_tile(sets):
    tokens = mix64(
        np.array([token for token_set in sets for token in token_set], np.uint64)
    )
    tile = ShingleSets(
        *segment_unique(tokens, sizes_to_offsets([len(s) for s in sets]))
    )
    return tile, np.triu(np.ones((len(sets), len(sets)), bool), 1)


def make_near_duplicate_rows():
    """Build near-duplicates around the threshold, an edit chain, a shared passage, tiny texts."""
    base = generate_text(10, 120)
    chain = [generate_text(11, 150)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *(replace_random_words(base, seed, seed % 6) for seed in range(90)),
        *chain,
        *(
            f"{generate_text(12, 80)} {generate_text(seed, 4 + seed % 30)}"
            for seed in range(100, 160)
        ),
        *(generate_text(seed, seed % 9, vocabulary=3) for seed in range(200, 260)),
    ]
    return [((i * 37) % 1000, text) for i, text in enumerate(texts)]


def reference_duplicate_groups(rows, similarity):
    rows = list({(doc_id, text or ""): None for doc_id, text in rows})
    sets = [shingle_set(text, similarity.words) for _, text in rows]
    components = find_connected_components(
        range(len(rows)), similar(sets, similarity.percent)
    )
    return sort_rows(
        [
            (rows[i][0], len(sets[i]), min((rows[j][0] for j in members), key=id_order))
            for i, members in components.items()
        ]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=70),
    st.sampled_from([1, 50, 80, 90, 100]),
)
def test_tile_comparison_finds_all_similar_pairs(sets, percent):
    tile, all_pairs = make_tile(sets)
    candidates = filter_candidate_pairs(tile, percent, all_pairs)
    expected = similar(sets, percent)
    assert verify_pairs(tile, percent, candidates, None) == expected
    spanning_edges = verify_pairs(tile, percent, candidates, np.arange(len(sets)))
    assert find_connected_components(
        range(len(sets)), spanning_edges
    ) == find_connected_components(range(len(sets)), expected)
    assert len(spanning_edges) < len(sets)


@pytest.mark.parametrize("percent", [10, 50, 80, 90])
def test_extended_prefix_overlap_exceeds_slack(percent):
    for size in range(1, 400, 7):
        for other_size in (size, size + 1, size * 100 // percent):
            overlap = -(-(size + other_size) * percent // (100 + percent))
            if overlap <= size:
                # Worst case: all tokens that the two sets don't share come first.
                shared = np.arange(overlap) + 10**6
                tokens = np.r_[
                    : size - overlap, shared, 1000 : 1000 + other_size - overlap, shared
                ]
                sets = ShingleSets(tokens, sizes_to_offsets([size, other_size]))
                prefixes = sets.prefixes(percent, generous=True)
                shared_prefix_tokens = np.intersect1d(prefixes[0], prefixes[1])
                assert (
                    len(shared_prefix_tokens) > prefix_slack(sets.sizes, percent).sum()
                )


def hopeful(sets, percent):
    tile, _ = make_tile(sets)
    return may_have_match(
        tile.sizes.tolist(), build_parity_sketches(tile, percent).to_pylist(), percent
    )


@pytest.mark.parametrize("percent", [3, 50, 80, 90, 100])
def test_sketches_of_any_width_retain_pairs_at_threshold(percent):
    for size in range(1, 700, 3):
        for other_size in (size, size * 100 // percent):
            overlap = -(-(size + other_size) * percent // (100 + percent))
            sets = [range(size), range(size - overlap, size - overlap + other_size)]
            assert hopeful(sets, percent) == [True, True]


def test_sketches_prune_sets_sharing_a_third_of_their_tokens():
    sets = [[*range(100), *range(1000 * n, 1000 * n + 200 + n)] for n in range(1, 100)]
    assert hopeful([*sets, [*sets[-1], 100]], 80) == [False] * 98 + [True] * 2


def test_multiple_token_orderings_prune_more_candidates_than_one():
    rng = np.random.default_rng(2)
    tile, all_pairs = make_tile([rng.permutation(200)[:40] for _ in range(100)])
    single_ordering_count = (all_pairs & tile.prefixes(90).overlapping()).sum()
    assert filter_candidate_pairs(tile, 90, all_pairs).sum() < single_ordering_count / 5


@pytest.mark.parametrize(
    ("similarity", "broadcast_bytes"),
    [
        (SimilarityConfig(3, 90), 10**6),
        (SimilarityConfig(3, 90, 2500), -1),
        (SimilarityConfig(5, 80, 2500), 10**6),
    ],
)
def test_components_match_reference(spark, monkeypatch, similarity, broadcast_bytes):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *make_near_duplicate_rows(),
        *make_edge_case_rows(),
        (2000, replace_random_words(generate_text(1, 60_000), 0, 300).upper()),
    ]
    groups = find_similar_groups(documents(spark, rows), similarity)
    actual = collect_sorted_rows(groups, "doc_id", "n_shingles", "component_id")
    assert actual == reference_duplicate_groups(rows, similarity)


def test_each_similar_pair_of_equivalence_classes_is_returned_once(spark):
    at_threshold = [(5000, "a b c d e f g h i j k l"), (5001, "a b c d e f g h i j k")]
    rows = sorted([*make_near_duplicate_rows(), *at_threshold], reverse=True)
    id_by_set = {shingle_set(text, 3): doc_id for doc_id, text in rows if text}
    members, pairs = find_similar_pairs(
        documents(spark, rows), SimilarityConfig(3, 90, 2500)
    )
    assert collect_sorted_rows(members) == sorted(
        (n, id_by_set.get(shingle_set(t, 3), n)) for n, t in rows
    )
    ids = list(id_by_set.values())
    expected = sorted(
        tuple(sorted((ids[i], ids[j]))) for i, j in similar(list(id_by_set), 90)
    )
    assert collect_sorted_rows(pairs) == expected and (5000, 5001) in expected


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts sent to each tile."""
    recorded_sizes = []
    original_compare = jaccard_join._compare

    def compare_spy(tiles, *args):
        sizes = tiles.groupBy("anchor", "low", "high").count()
        recorded_sizes.extend(size for (size,) in collect_sorted_rows(sizes, "count"))
        return original_compare(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    return recorded_sizes


def test_texts_with_only_random_overlap_are_not_fetched(spark, tile_sizes):
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, rng.integers(30, size=200))) for _ in range(300)]
    docs = documents(spark, enumerate([*texts, replace_random_words(texts[7], 0, 1)]))
    groups = find_similar_groups(docs, SimilarityConfig(3, 90))
    assert collect_sorted_rows(groups.filter("NOT kept"), "doc_id", "component_id") == [
        (300, 7)
    ]
    assert set(tile_sizes) == {2} and sum(tile_sizes) < 60


def test_near_duplicates_and_shared_passage_scale_linearly_in_bounded_tiles(
    spark, tile_sizes
):
    base = generate_text(20, 200)
    passage = generate_text(21, 100, vocabulary=10**9)
    texts = [replace_random_words(base, seed, 1) for seed in range(1500)]
    texts += [
        f"{passage} {generate_text(seed, 100, vocabulary=30)}" for seed in range(1500)
    ]
    groups = find_similar_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(5, 80, 20_000)
    )
    assert collect_sorted_rows(groups.filter("kept"), "doc_id") == [
        (0,),
        *zip(range(1500, 3000)),
    ]
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 8 * len(texts)


def test_multi_block_bucket_is_pruned_before_texts_are_fetched(spark, tile_sizes):
    passage = generate_text(30, 300, vocabulary=10**9)
    texts = [
        f"{passage} {generate_text(seed, 900, vocabulary=60)}" for seed in range(60)
    ]
    docs = documents(spark, enumerate([*texts, replace_random_words(texts[7], 0, 1)]))
    groups = find_similar_groups(docs, SimilarityConfig(3, 90, 20_000))
    assert collect_sorted_rows(groups.filter("NOT kept"), "doc_id", "component_id") == [
        (60, 7)
    ]
    assert set(tile_sizes) == {2} and sum(tile_sizes) < 20


def test_near_threshold_texts_are_shuffled_in_bounded_batches(spark, monkeypatch):
    batch_bytes = []
    original_compare = jaccard_join._compare

    def compare_spy(tiles, *args):
        batch_bytes.append(
            tiles.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
        )
        return original_compare(tiles, *args)

    rows = [
        (seed, replace_random_words(generate_text(31, 400), seed, 2 + seed % 6))
        for seed in range(200)
    ]
    corpus_bytes = sum(len(text) for _, text in rows)
    similarity = SimilarityConfig(3, 90, 10_000)
    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    monkeypatch.setattr(
        jaccard_join, "_SMALLEST_WAVE_BYTES", 3 * corpus_bytes, raising=False
    )
    groups = find_similar_groups(documents(spark, rows), similarity)
    actual = collect_sorted_rows(groups, "doc_id", "n_shingles", "component_id")
    assert actual == reference_duplicate_groups(rows, similarity)
    assert max(batch_bytes) < 6 * corpus_bytes < sum(batch_bytes)


def test_near_duplicate_components_query_matches_duckdb(spark, data_dir):
    expected = run_duckdb_query(queries_sql.NEAR_DUPLICATE_COMPONENTS, data_dir)
    assert_same_table(queries.near_copy_components(spark, data_dir), expected)
