"""Helpers for SQL quoting and for using SQL expressions with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def full_match(text: str, pattern: str) -> str:
    """Check whether the regex matches all of `text`, including any trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `name="expression"` arguments."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def with_expr_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns from `name="expression"` arguments."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_pushdown_barrier(rows: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on `column` so that downstream filters don't recompute it.

    Pushdown inlines a column's expression wherever a filter or join key references it, which
    multiplies the parsing cost. It cannot cross a generator, so exploding a single-element array
    blocks it without changing the rows.
    """
    return with_expr_columns(rows, **{column: f"explode(array({identifier(column)}))"})
