"""A SentencePiece BPE model as a deterministic transducer that counts tokens.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is. The last token
of a text is therefore the unique piece that is a suffix of the text and can follow the last token
of the text before it. A state tracks what this rule needs: for each suffix of the input that is a
prefix of some piece, the previous token and the number of pending (not yet emitted) tokens up to
that point. A transition emits the token count common to all of these candidates.

The full transducer has many millions of states, so they are compiled lazily on first use.
"""

from array import array
from collections.abc import Sequence
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from loantide.llm.vocabularies import WORD_BOUNDARY_MARKER, get_piece_scores
from loantide.llm.words import sizes_to_offsets, offsets_to_segment_ids, concat_ranges

CHUNK_SYMBOLS = 128

# A state is serialized as (prefix, previous token, pending count) triples, with strings stored as
# indices into the sorted piece prefixes. This makes states portable across processes.
INITIAL_STATE = array("i", [0, 0, 0]).tobytes()

# Symbol 0 pads chunks. Symbols 1 to 4 are out-of-vocabulary characters, by UTF-8 byte length.
_FILLER, _FIRST_KNOWN = 0, 5
_LOOK_BACK = 16
_MAX_TRANSITIONS = 600_000
_SLOT_BITS = 20


class RunResult(NamedTuple):
    """The exit state and the number of tokens emitted after processing a text.

    `pending` is the number of additional tokens emitted if the document ends there.
    """

    state: bytes
    emitted: int
    pending: int


class Transducer:
    """Token-counting transducer for a serialized BPE model with byte fallback.

    Caches are cleared after `max_transitions` are compiled, bounding memory without changing results.
    """

    def __init__(self, model_proto: bytes, max_transitions: int = _MAX_TRANSITIONS):
        self.model = SentencePieceProcessor(model_proto=model_proto)
        self._scores = get_piece_scores(self.model)
        self._joinable = {pair for piece in self._scores for pair in pairwise(piece)}
        self._beginnings = sorted(
            {piece[:end] for piece in self._scores for end in range(len(piece) + 1)}
        )
        self._number = {
            prefix: prefix_id for prefix_id, prefix in enumerate(self._beginnings)
        }
        self._characters = sorted(set(chain.from_iterable(self._scores)))
        if not self._scores.keys() >= set(self._characters):
            raise ValueError("every character of a piece must be a piece itself")
        utf8_range_sizes = np.diff([0, 0x80, 0x800, 0x10000, 0x110000])
        self._symbol = np.repeat(
            np.arange(1, _FIRST_KNOWN, dtype=np.int32), utf8_range_sizes
        )
        known_code_points = [ord(character) for character in self._characters]
        self._symbol[known_code_points] = _FIRST_KNOWN + np.arange(
            len(known_code_points)
        )
        self._most_transitions = max_transitions
        self._forget()

    def normalize(self, text: bytes) -> str:
        """Apply the model's text normalization. Invalid UTF-8 becomes the replacement character."""
        return self.model.normalize(text.decode(errors="replace"))

    def run(
        self,
        texts: Sequence[str],
        entry_states: Sequence[bytes],
        chunk_size: int = CHUNK_SYMBOLS,
    ) -> list[RunResult]:
        """Run the transducer over normalized texts, each from its entry state.

        Processing is vectorized across all chunks of all texts. Each chunk yields a map from
        candidate entry states to exit state and token count. A parallel scan composes these maps.
        """
        if len(self._transitions) > self._most_transitions:
            self._forget()
        lengths = np.array([len(text) for text in texts], np.int64)
        offsets = sizes_to_offsets(lengths // chunk_size + 1)
        chunks = np.full((offsets[-1], chunk_size), _FILLER, np.int32)
        for text, first_chunk in zip(texts, offsets[:-1].tolist(), strict=True):
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            chunks[first_chunk:].reshape(-1)[: len(text)] = self._symbol.take(
                code_points
            )

        predicted_states = self._guess_entries(chunks)
        predicted_states[offsets[:-1]] = [
            self._state_number(state) for state in entry_states
        ]
        initial_keys = np.arange(len(chunks)) << 32 | predicted_states
        text_ends = offsets[1:][offsets_to_segment_ids(offsets)]
        keys, exit_states, emitted = self._state_maps(chunks, initial_keys, text_ends)
        exit_states, emitted = _compose_transitions(
            keys, exit_states, emitted, text_ends
        )
        result_indices = np.searchsorted(keys, initial_keys[offsets[:-1]])
        states = [
            self._states[state_id] for state_id in exit_states[result_indices].tolist()
        ]
        return [
            RunResult(state, num_tokens, array("i", state)[-1])
            for state, num_tokens in zip(
                states, emitted[result_indices].tolist(), strict=True
            )
        ]

    def _guess_entries(self, chunks: np.ndarray) -> np.ndarray:
        """Predict each chunk's entry state from the preceding words. This is nearly always correct."""
        lookback = np.roll(chunks[:, -_LOOK_BACK:], 1, axis=0)
        boundary_seen = np.logical_or.accumulate(
            lookback == self._symbol[ord(WORD_BOUNDARY_MARKER)], axis=1
        )
        initial_states = np.full(len(chunks), self._state_number(INITIAL_STATE))
        return self._read(np.where(boundary_seen, lookback, _FILLER), initial_states)[0]

    def _state_maps(
        self, chunks: np.ndarray, missing_keys: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted `chunk << 32 | entry` keys, with the exit state and token count of each.

        Iterates until every exit state is an entry state of the next chunk. Missing states are
        propagated with a doubling lookahead, so long repeated runs converge in few rounds.
        """
        transitions = np.empty((3, 0), np.int64)
        lookahead = 1
        while len(missing_keys):
            exit_states, emitted = self._read(
                chunks[missing_keys >> 32], missing_keys & 0xFFFFFFFF
            )
            transitions = np.hstack([transitions, [missing_keys, exit_states, emitted]])
            next_chunks = (missing_keys >> 32) + 1
            next_keys = (next_chunks << 32 | exit_states)[
                next_chunks < text_ends[next_chunks - 1]
            ]
            new_keys = np.setdiff1d(next_keys, transitions[0])
            chunk_counts = np.minimum(
                lookahead, text_ends[new_keys >> 32] - (new_keys >> 32)
            )
            candidate_keys = concat_ranges(
                new_keys >> 32, chunk_counts
            ) << 32 | np.repeat(new_keys & 0xFFFFFFFF, chunk_counts)
            missing_keys = np.setdiff1d(candidate_keys, transitions[0])
            lookahead = min(2 * lookahead, len(chunks))
        return tuple(transitions[:, np.argsort(transitions[0])])

    def _read(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance all chunks one symbol at a time, using a direct-mapped transition cache."""
        emitted = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << 24 | symbols
            slots = keys * 0x2545F4914F6CDD1D >> 64 - _SLOT_BITS & (1 << _SLOT_BITS) - 1
            entries = self._table.take(slots, axis=0)
            if len(misses := np.flatnonzero(entries[:, 0] != keys)):
                entries[misses, 0] = keys[misses]
                entries[misses, 1] = [
                    self._transition(key) for key in keys[misses].tolist()
                ]
                self._table[slots[misses]] = entries[misses]
            states = entries[:, 1] >> 16
            emitted += entries[:, 1] & 0xFFFF
        return states, emitted

    def _transition(self, key: int) -> int:
        """Map `state << 24 | symbol` to `next state << 16 | tokens emitted`."""
        if key not in self._transitions:
            state, emitted = self._compile(self._states[key >> 24], key & 0xFFFFFF)
            self._transitions[key] = self._state_number(state) << 16 | emitted
        return self._transitions[key]

    def _compile(self, state: bytes, symbol: int) -> tuple[bytes, int]:
        if symbol == _FILLER:
            return state, 0
        candidates = list(batched(array("i", state), 3))
        if symbol < _FIRST_KNOWN:
            return INITIAL_STATE, candidates[-1][2] + symbol
        character = self._characters[symbol - _FIRST_KNOWN]
        extended = [
            (extended_id, previous_id, pending)
            for prefix_id, previous_id, pending in candidates
            if (
                extended_id := self._number.get(self._beginnings[prefix_id] + character)
            )
        ]
        last_id, _, pending = next(
            (
                candidate
                for candidate in extended[:-1]
                if self._may_follow(*candidate[:2])
            ),
            extended[-1],
        )
        extended.append((0, last_id, pending + 1))
        emitted = min(pending for _, _, pending in extended)
        next_state = array("i")
        for prefix_id, previous_id, pending in extended:
            boundary_pair = (
                self._beginnings[previous_id][-1:],
                self._beginnings[prefix_id][:1],
            )
            needs_previous = not prefix_id or boundary_pair in self._joinable
            next_state.extend(
                [prefix_id, previous_id if needs_previous else 0, pending - emitted]
            )
        return next_state.tobytes(), emitted

    def _may_follow(self, prefix_id: int, previous_id: int) -> bool:
        """Return whether the pair is a valid BPE encoding. A `previous_id` of 0 means no token."""
        if self._beginnings[prefix_id] not in self._scores:
            return False
        if (key := previous_id << 32 | prefix_id) not in self._neighbours:
            pair = [
                self._beginnings[index] for index in (previous_id, prefix_id) if index
            ]
            self._neighbours[key] = self._merged("".join(pair)) == pair
        return self._neighbours[key]

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        pieces = list(text)
        get_score = self._scores.get
        no_merge = float("-inf")
        while len(pieces) > 1:
            scores = [
                get_score(left + right, no_merge) for left, right in pairwise(pieces)
            ]
            if (best_score := max(scores)) == no_merge:
                break
            merge_index = scores.index(best_score)
            pieces[merge_index] += pieces.pop(merge_index + 1)
        return pieces

    def _state_number(self, state: bytes) -> int:
        if state not in self._state_numbers:
            self._state_numbers[state] = len(self._states)
            self._states.append(state)
        return self._state_numbers[state]

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._state_numbers: dict[bytes, int] = {}
        self._transitions: dict[int, int] = {}
        self._neighbours: dict[int, bool] = {}
        self._table = np.full((1 << _SLOT_BITS, 2), -1)


def _compose_transitions(
    keys: np.ndarray,
    exit_states: np.ndarray,
    emitted: np.ndarray,
    text_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compose transitions to the end of each text by pointer jumping (2^r chunks after round r)."""
    next_chunks = (keys >> 32) + 1
    successors = np.searchsorted(keys, next_chunks << 32 | exit_states)
    successors[next_chunks == text_ends[next_chunks - 1]] = -1
    while len(active := np.flatnonzero(successors >= 0)):
        next_indices = successors[active]
        emitted[active] += emitted[next_indices]
        exit_states[active], successors[active] = (
            exit_states[next_indices],
            successors[next_indices],
        )
    return exit_states, emitted
