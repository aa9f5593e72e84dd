"""Batch text tokenization using a Hugging Face `tokenizers` JSON file."""

import json
import os
import string
from collections.abc import Callable, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loantide.llm.execution import to_numpy, broadcast_per_worker
from loantide.llm.words import (
    sizes_to_offsets,
    split_at_offsets,
    mix64,
    read_uint64,
    concat_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLOT_BITS = 21
_MAX_CACHED_IDS = 1 << 23
_KEY_BYTES = 15
_WORD_BATCH_SIZE = 1 << 16
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Encoder:
    """Encodes texts to token ids by calling the tokenizer directly."""

    def __init__(self, tokenizer_json: str, eos_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and the per-text offsets.

        Invalid UTF-8 is decoded as the replacement character.
        """
        ids, offsets = self._ids(
            [text.decode(errors="replace").encode() for text in texts]
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for batch in batched(map(bytes.decode, texts), 32)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), sizes_to_offsets([*map(len, id_lists)])


class WordCachingEncoder(Encoder):
    """Produces the same ids as `Encoder` several times faster by caching them per word.

    A byte-level tokenizer never merges a visible character with following whitespace, or a letter
    with punctuation, so texts are split at those boundaries. A fixed-size hash table maps each
    word's bytes to the location of its ids in a pool. Both are cleared once the pool holds more
    than `pooled_ids` ids.
    """

    def __init__(
        self, tokenizer_json: str, eos_id: int, pooled_ids: int = _MAX_CACHED_IDS
    ):
        super().__init__(tokenizer_json, eos_id)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._apart = np.zeros((256, 256), bool)
        self._apart[ord(" ") + 1 :, list(b" \n")] = True
        letters = string.ascii_letters.encode()
        punctuation = string.punctuation.encode()
        self._apart[np.ix_(list(letters), list(punctuation))] = True
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            for pair in pairwise(added_token.content.encode()):
                self._apart[pair] = False
        self._table = np.zeros((1 << _SLOT_BITS, 3), np.uint64)
        self._pool = np.empty(0, TOKEN_ID_DTYPE)
        self._pooled = 0
        self._most_pooled = pooled_ids

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        """Return whether the tokenizer respects word boundaries and preserves every input byte."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and sum(len(token) == 1 for token in config["model"]["vocab"]) == 256
            and not config["model"].get("continuing_subword_prefix")
            and not config["model"].get("end_of_word_suffix")
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or " " in token["content"]
                for token in config["added_tokens"]
            )
        )

    def _ids(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join([*texts, bytes(16)])
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        word_offsets = self._cuts(
            np.frombuffer(data, np.uint8, text_offsets[-1] + 1), text_offsets
        )
        ids = [np.empty(0, TOKEN_ID_DTYPE)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(word_offsets) - 1, _WORD_BATCH_SIZE):
            pool_offsets, sizes = self._look_up(
                data, word_offsets[start : start + _WORD_BATCH_SIZE + 1]
            )
            ids.append(self._pool.take(concat_ranges(pool_offsets, sizes)))
            counts.append(sizes)
        id_offsets = sizes_to_offsets(np.concatenate(counts))
        return (
            np.concatenate(ids),
            id_offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _cuts(self, byte_values: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(byte_values), bool)
        is_boundary[1:] = self._apart.ravel()[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        for space_byte in _UNICODE_SPACE_BYTES:
            is_boundary[2:] &= byte_values[:-2] != space_byte
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(
        self, data: bytes, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's pool offset and token count, tokenizing any cache misses."""
        if self._pooled > self._most_pooled:
            self._table[:], self._pooled = 0, 0
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        key_low = read_uint64(data, starts, lengths)
        key_high = read_uint64(data, starts + 8, np.minimum(lengths, _KEY_BYTES) - 8)
        key_high |= np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64) << np.uint64(56)
        slots = (mix64(mix64(key_low) + key_high) >> np.uint64(64 - _SLOT_BITS)).view(
            np.int64
        )
        entries = self._table.take(slots, axis=0)
        spans = entries[:, 2].astype(np.int64)
        is_hit = (
            (entries[:, 0] == key_low)
            & (entries[:, 1] == key_high)
            & (lengths <= _KEY_BYTES)
        )
        if len(misses := np.flatnonzero(~is_hit)):
            words = (
                split_at_offsets(data, word_offsets).take(misses).dictionary_encode()
            )
            spans[misses] = self._learn(to_numpy(words.dictionary).tolist())[
                to_numpy(words.indices)
            ]
            self._table[slots[misses]] = np.column_stack(
                [key_low[misses], key_high[misses], spans[misses].view(np.uint64)]
            )
        return spans >> 32, spans & 0xFFFFFFFF

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Add the words' ids to the pool and return each word's offset and count as a packed int64.

        Words that start with a space and end with a letter can't merge with each other, so they
        are concatenated and tokenized together.
        """
        is_batchable = np.array(
            [word[:1] == b" " and word[-1:].isalpha() for word in words]
        )
        order = np.argsort(~is_batchable, kind="stable")
        n_batchable = is_batchable.sum()
        ordered = [words[i] for i in order.tolist()]
        ids, _ = super()._ids(
            [*map(b"".join, batched(ordered[:n_batchable], 16)), *ordered[n_batchable:]]
        )
        token_ends = sizes_to_offsets(self._token_bytes[ids])
        offsets = self._pooled + np.searchsorted(
            token_ends, sizes_to_offsets([*map(len, ordered)])
        )
        if offsets[-1] > len(self._pool):
            self._pool = np.append(
                self._pool, np.empty(len(ids) + (1 << 20), TOKEN_ID_DTYPE)
            )
        self._pool[self._pooled : offsets[-1]] = ids
        self._pooled = offsets[-1]
        spans = np.empty(len(words), np.int64)
        spans[order] = offsets[:-1] << 32 | np.diff(offsets)
        return spans


def broadcast_encoder(
    spark: SparkSession, path: str, eos_id: int
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer at `path` and return a getter for its fastest exact encoder."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    encoder_cls = (
        WordCachingEncoder if WordCachingEncoder.suits(tokenizer_json) else Encoder
    )
    return broadcast_per_worker(spark, encoder_cls, tokenizer_json, eos_id)
