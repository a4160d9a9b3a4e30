"""Helpers for building column expressions and SQL strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    md5,
    to_json,
    transform,
    try_divide,
    unhex,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however many times ``body`` references it."""
    return transform(array(value), body)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a top-level column so that downstream filters read its result instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which doubles
    the cost of parsing or labelling a text. It does not do that through a generator.
    """
    return explode(array(value))


def hash_columns(*columns: ColumnOrName) -> Column:
    """Return a null-safe 16-byte MD5 hash of the columns, for use where shuffling the values would cost more."""
    return unhex(
        md5(to_json(array(*(as_column(value).cast("string") for value in columns))))
    )


def select_option(options: Sequence[str], position: Column) -> Column:
    """Return the option at the 1-based ``position``, or null if the position is null."""
    return get(lit(list(options)), position.cast("int") - 1)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def quote_identifier(*parts: str) -> str:
    """Return a quoted, dot-separated SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_string(text: str) -> str:
    """Return an escaped SQL string literal. ``$`` is also escaped to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_string_list(texts: Iterable[str]) -> str:
    return ", ".join(map(sql_string, texts))


def sql_let(name: str, value: str, body: str) -> str:
    """Build the SQL equivalent of :func:`let`, binding ``value`` to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
