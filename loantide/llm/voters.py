"""Toxicity labeling functions, and the term extraction they share with the classifier.

A term is a word, a stem (the first few bytes of a word), or a stem shared by several distinct words
in the text. Each is represented as a 64-bit hash whose two lowest bits encode the term kind.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loantide.llm.execution import to_numpy
from loantide.llm.words import (
    PUNCTUATION_TABLE,
    Words,
    chain,
    mix64,
    read_uint64,
    offsets_to_segment_ids,
    segment_unique,
)

STEM_BYTES = (4, 5, 6, 7)

_STEM, _SHARED, _KIND_BITS = 1, 2, 2


@dataclass(frozen=True)
class Lexicon:
    """Labeling function that fires when a text contains any of its terms."""

    name: str
    terms: tuple[int, ...]

    @classmethod
    def of(cls, name: str, words: Iterable[str]) -> "Lexicon":
        """Build a lexicon from whole words. Matching is ASCII case-insensitive."""
        hashes = Words.of([" ".join(words).encode()], PUNCTUATION_TABLE).hashes()
        return cls(name, tuple((hashes.view(np.int64) << _KIND_BITS).tolist()))


@dataclass(frozen=True)
class Pattern:
    """Labeling function that fires when its regex (RE2 syntax) matches anywhere in a text."""

    name: str
    expression: str


LabelingFunction = Lexicon | Pattern

# Common abusive terms in English. Other languages are covered by lexicons mined from labels.
_INSULTS = "cretin dimwit dumb fool idiot idiots imbecile jerk loser losers moron morons stupid"
_CONTEMPT = "despicable disgusting pathetic repulsive useless vile worthless"
_DEHUMANISING = "filth garbage parasite parasites scum subhuman trash vermin"
_PROFANITY = "asshole bastard bitch bullshit fuck fucked fucking shit"

DEFAULT_LABELING_FUNCTIONS: tuple[LabelingFunction, ...] = (
    Lexicon.of("insults", _INSULTS.split()),
    Lexicon.of("contempt", _CONTEMPT.split()),
    Lexicon.of("dehumanising", _DEHUMANISING.split()),
    Lexicon.of("profanity", _PROFANITY.split()),
    Pattern(
        "threat", r"(?i)(?:will|'ll|gonna|going to) (?:beat|destroy|hurt|kill) you\b"
    ),
    Pattern(
        "dismissal", r"(?i)\b(?:shut up|go to hell|kill yourself|nobody likes you)\b"
    ),
    Pattern("masked word", r"[A-Za-z][*#@$%]{2,}[a-z]"),
)


def is_stem(terms: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the terms that are stems rather than whole words."""
    return terms & _STEM > 0


def extract_term_sets(
    texts: Sequence[bytes], prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct terms and the per-text offsets, applying `prefilter` if given."""
    words = Words.of(texts, PUNCTUATION_TABLE)
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.bounds)
    unique_idx = np.flatnonzero(
        ~pd.Index(chain(text_ids.view(np.uint64), hashes)).duplicated()
    )
    lengths = words.ends[unique_idx] - words.starts[unique_idx]
    prefixes = read_uint64(words.data, words.starts[unique_idx], lengths)
    stems = (mix64(prefixes << np.uint64(64 - 8 * size)) for size in STEM_BYTES)
    terms = np.column_stack([hashes[unique_idx], *stems]).view(np.int64)
    keep_mask = lengths[:, None] >= [0, *STEM_BYTES]
    if prefilter is not None:
        keep_mask &= prefilter[terms & len(prefilter) - 1]
    word_idx, kind_idx = np.divmod(np.flatnonzero(keep_mask), terms.shape[1])
    terms = terms[word_idx, kind_idx] << _KIND_BITS | (kind_idx > 0) * _STEM
    text_term_keys = chain(
        text_ids[unique_idx[word_idx]].view(np.uint64), terms.view(np.uint64)
    )
    terms |= pd.Index(text_term_keys).duplicated() * _SHARED
    return segment_unique(terms, np.searchsorted(unique_idx[word_idx], words.bounds))


class TermIndex:
    """Index for finding a vocabulary of distinct terms in texts."""

    def __init__(self, terms: np.ndarray):
        self._index = pd.Index(terms)
        self._sieve = np.zeros(1 << 18, bool)
        self._sieve[terms >> _KIND_BITS & len(self._sieve) - 1] = True

    def found_in(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices of the terms in each text, and the per-text offsets."""
        terms, offsets = extract_term_sets(texts, self._sieve)
        vocab_idx = self._index.get_indexer(terms).astype(np.int32)
        matched_idx = np.flatnonzero(vocab_idx >= 0)
        return vocab_idx[matched_idx], np.searchsorted(matched_idx, offsets)


class LabelingFunctionApplier:
    """Applies multiple labeling functions to a batch of texts."""

    def __init__(self, labeling_functions: Sequence[LabelingFunction]):
        bitmasks: dict[int, int] = {}
        self._size = len(labeling_functions)
        self._patterns = {}
        for lf_idx, lf in enumerate(labeling_functions):
            if isinstance(lf, Pattern):
                self._patterns[lf_idx] = lf.expression
            else:
                bitmasks.update(
                    {term: bitmasks.get(term, 0) | 1 << lf_idx for term in lf.terms}
                )
        self.terms = np.array(list(bitmasks), np.int64)
        self._ballots = np.array(list(bitmasks.values()), np.int64)
        self._listed = TermIndex(self.terms)

    def votes(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return one bitmask per text, with bit `j` set if labeling function `j` fires."""
        vocab_idx, offsets = self._listed.found_in(texts)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            votes, offsets_to_segment_ids(offsets), self._ballots[vocab_idx]
        )
        text_array = pa.array(texts, pa.large_binary()).view(pa.large_string())
        for lf_idx, pattern in self._patterns.items():
            votes[to_numpy(pc.match_substring_regex(text_array, pattern))] |= (
                1 << lf_idx
            )
        return votes

    def spelled_out(self, votes: np.ndarray) -> np.ndarray:
        """Unpack the `votes` bitmasks into a 0/1 matrix with one column per labeling function."""
        return votes[:, None] >> np.arange(self._size) & 1
