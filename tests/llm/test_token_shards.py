"""Tests for token encoding, the wavelet matrix and shard directories."""

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loantide.llm import queries
from loantide.llm.encoder import Encoder, WordCachingEncoder
from loantide.llm.token_shards import write_shards
from loantide.llm.vocabularies import get_tokenizer_path
from loantide.llm.wavelet import Shard, serialize_shard
from loantide.runtime import session_settings, create_small_dataframe
from tests.llm.support import (
    documents,
    pack_token_ids,
    id_order,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    token_ids,
)
from tests.support import sort_rows, collect_sorted_rows

FRAGMENTS = [
    *"ab1.'|<> \n\r\t\x00\x1c\x85\u00a0\u1680\u2009\u205f\u3000é漢😀",
    *(
        "  ",
        " the",
        "'s",
        "'ll",
        "<|endoftext|>",
        " internationalisation",
        " internationalisms",
    ),
]


@cache
def forgetful_encoder():
    tokenizer_json = Path(get_tokenizer_path(queries.BYTE_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    assert WordCachingEncoder.suits(tokenizer_json)
    return WordCachingEncoder(tokenizer_json, queries.END_ID, pooled_ids=2000)


def make_shard(ids, block_bits=1 << 16):
    return serialize_shard(ids, pa.array([1]), np.array([len(ids)]), block_bits)


def write(spark, rows, output_dir, **options):
    tokenizer_path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    return write_shards(
        documents(spark, rows),
        str(output_dir),
        tokenizer_path,
        queries.END_ID,
        **options,
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_word_caching_encoder_matches_reference_tokenizer(texts):
    ids, offsets = forgetful_encoder().encode([text.encode() for text in texts])
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == list(
        map(token_ids, texts)
    )


def test_tokenizers_without_word_caching_support_encode_full_texts():
    tokenizer_json = Path(get_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    assert not WordCachingEncoder.suits(tokenizer_json)
    ids, _ = Encoder(tokenizer_json, 7).encode([b"Some  TEXT.", b""])
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Some  TEXT.", add_special_tokens=False)
        .ids
    )
    assert ids.tolist() == [*expected, 7, 7]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 70_000), min_size=1, max_size=70))
def test_shard_queries_match_list_operations(id_list):
    ids = np.array(id_list, np.uint32)
    positions = np.arange(len(id_list) + 1)
    shard = Shard(pa.BufferReader(make_shard(ids, block_bits=8)))
    assert shard.ids().tolist() == shard.access(positions[:-1]).tolist() == id_list
    for token_id in (id_list[0], id_list[-1], 3, 80_000):
        assert (
            shard.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )
        prefix_counts = [id_list[:end].count(token_id) for end in positions]
        assert shard.count(token_id, positions).tolist() == prefix_counts


@pytest.mark.parametrize("distinct", [255, 256, 257, 65_536, 65_537])
def test_alphabet_sizes_at_integer_type_boundaries(distinct):
    ids = np.random.default_rng(0).permutation(distinct).astype(np.uint32)
    assert np.array_equal(Shard(pa.BufferReader(make_shard(ids))).ids(), ids)


def test_shard_is_compact_and_detects_corruption():
    ids = np.array(token_ids(generate_text(1, 60_000)), np.uint32)
    content = make_shard(ids)
    assert len(content) < len(ids)
    # Simulate corruption by flipping one bit.
    with pytest.raises(zstandard.ZstdError):
        Shard(
            pa.BufferReader(content[:-9] + bytes([content[-9] ^ 1]) + content[-8:])
        ).ids()
    with pytest.raises(ValueError, match="not a token shard"):
        Shard(pa.BufferReader(content[1:]))
    with pytest.raises(IndexError):
        Shard(pa.BufferReader(content)).access(np.array([len(ids)]))


def test_edge_case_rows_round_trip_in_order_and_are_searchable(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((-i * 7 % 50 - 9, generate_text(i, 30)) for i in range(50)),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        shards = write(spark, rows, tmp_path, shard_tokens=300)
    (tmp_path / "shard-of-a-lost-task.wavelet").write_bytes(b"half")
    actual = collect_sorted_rows(
        shards.documents(), "start", "doc_id", "ids", "n_tokens"
    )
    starts, doc_ids, contents, lengths = zip(*actual, strict=True)
    expected = [(doc_id, pack_token_ids(token_ids(text))) for doc_id, text in rows]
    assert sort_rows([row[1:3] for row in actual]) == sort_rows(expected)
    assert list(doc_ids) == sorted(doc_ids, key=id_order)
    assert starts == tuple(accumulate(lengths[:-1], initial=0))
    assert shards.manifest().count() > 10

    ids = np.frombuffer(b"".join(contents), "<u4").tolist()
    query_ids = sorted({ids[0], queries.END_ID, 49_999})
    assert collect_sorted_rows(shards.counts(query_ids)) == [
        (token_id, ids.count(token_id)) for token_id in query_ids
    ]
    end_occurrences = [
        (start + length - 1, doc_id, length - 1) for start, doc_id, _, length in actual
    ]
    assert collect_sorted_rows(shards.occurrences(queries.END_ID)) == end_occurrences
    valid_positions = [*range(0, len(ids) - 1, 97), len(ids) - 1]
    positions_df = create_small_dataframe(
        spark, zip([*valid_positions, 0, -1, None, len(ids)]), "position bigint"
    )
    assert collect_sorted_rows(shards.tokens_at(positions_df)) == [
        (pos, ids[pos]) for pos in valid_positions
    ]


def test_empty_input_writes_no_shards_and_directory_reuse_raises(spark, tmp_path):
    assert write(spark, [], tmp_path).documents().isEmpty()
    with pytest.raises(FileExistsError):
        write(spark, [(1, "a")], tmp_path)


def test_stored_documents_round_trip(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids = token_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert collect_sorted_rows(queries.token_shard_digests(spark, data_dir)) == expected
