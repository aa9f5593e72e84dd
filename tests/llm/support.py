"""Small synthetic corpora and reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loantide.functions.sql import with_expr_columns
from loantide.llm.queries import BYTE_TOKENIZER, END_ID, PIECE_TOKENIZER
from loantide.llm.vocabularies import get_tokenizer_path
from loantide.runtime import create_small_dataframe
from loantide.sources.tables import table_path

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "key row kept label score size node length offset held_out rule host draw a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "Two  words",
    "tabs\tand\r\nlines\x0b\x0c end ",
    "ÉCOLE école\u00a0 \u2003x \u3000\n漢字 😀 e\u0301",
    "nul\x00byte <|endoftext|> <s> </s> ▁mark it's   'll",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    syllables = "ka lo mi ne su ta ri vo pe du".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(
    long_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a long text, a duplicate row, a reused id and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, long_words)], start=9000))
    text_a = generate_text(2, 40)
    text_b = generate_text(3, 40)
    return [
        *rows,
        (9100, text_a),
        (9100, text_a),
        (9100, text_b),
        (None, text_b),
        (None, generate_text(4, 40)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return with_expr_columns(df, **dict.fromkeys(CONFLICTING_COLUMNS, "'theirs'"))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (id, text) rows, plus `CONFLICTING_COLUMNS`."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(df.coalesce(3))


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in `data_dir` as row tuples."""
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders ids as the operators do, with nulls last."""
    return doc_id is None, doc_id or 0


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def shingle_set(text: str | None, width: int) -> frozenset:
    words = tokenize_words(text)
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def similar(sets: Sequence[frozenset], percent: int) -> list[tuple[int, int]]:
    """Return index pairs of sets with Jaccard similarity of at least `percent`%, by brute force."""
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]


@cache
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@cache
def piece_tokenizer() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_TOKENIZER))


@cache
def token_ids(text: str | None) -> list[int]:
    """Encode `text` with the `tokenizers` library and append `END_ID`."""
    return [*byte_tokenizer().encode(text or "", add_special_tokens=False).ids, END_ID]


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
