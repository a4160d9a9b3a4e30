"""Tokenisation, sentence splitting, one-line summaries and template rendering."""

from __future__ import annotations

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    when,
)

from shopvoice.functions.expressions import ColumnOrName, as_column

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
WHITESPACE_PATTERN = r"[ \t\r\n]"
# Matches any whitespace sequence other than a single space.
IRREGULAR_WHITESPACE_PATTERN = f"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))"
SENTENCE_END_PATTERN = f"(?<=[.!?]){WHITESPACE_PATTERN}"
MAX_SUMMARY_WORDS = 20

_WORD_PATTERN = r"[^ \t\r\n]++"


def tokens(text: ColumnOrName) -> Column:
    """Split the text into lowercase tokens of consecutive Unicode letters and digits."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def tokenize_string(text: str) -> list[str]:
    """Like :func:`tokens`, but for a Python string, such as a label."""
    return re.findall(r"[^\W_]+", text.lower())


def sentences(text: ColumnOrName) -> Column:
    """Split the text into sentences after each ``.``, ``!`` or ``?`` followed by whitespace."""
    return split(text, SENTENCE_END_PATTERN)


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each sequence of spaces, tabs and line breaks into a single space."""
    return regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ")


def is_blank(text: ColumnOrName) -> Column:
    return as_column(text).rlike(rf"\A{WHITESPACE_PATTERN}*+\z")


def first_sentence_pattern(max_words: int) -> str:
    """Build a regex whose group 1 captures the first sentence, truncated to ``max_words`` words."""
    if max_words < 1:
        raise ValueError("a summary needs at least one word")
    non_final_word = f"{_WORD_PATTERN}(?<![.!?]){WHITESPACE_PATTERN}++"
    return rf"\A{WHITESPACE_PATTERN}*+((?:{non_final_word}){{0,{max_words - 1}}}{_WORD_PATTERN})"


def summarize(text: ColumnOrName, max_words: int = MAX_SUMMARY_WORDS) -> Column:
    """Return the first sentence as a single-spaced, one-line summary of at most ``max_words`` words.

    Blank text returns an empty string, and null returns null.
    """
    return normalize_whitespace(
        regexp_extract(text, first_sentence_pattern(max_words), 1)
    )


def render_template(template: str, **values: Column) -> Column:
    """Substitute each ``{placeholder}`` from ``values``, falling back to the column of the same name.

    Values are inserted literally: braces, quotes and ``$`` in them are never interpreted. The result is
    null if any substituted value is null.
    """
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if placeholder is not None:
            parts.append(values.get(placeholder, col(placeholder)).cast("string"))
    return concat(*parts)


def format_padded_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Return ``prefix`` followed by the number, zero-padded to ``width`` characters and never truncated."""
    value = as_column(number).cast("long")
    digits = replace(value.cast("string"), lit("-"))
    sign = when(value < 0, "-").otherwise("")
    zeros = repeat(lit("0"), width - length(value.cast("string")))
    return concat(lit(prefix), sign, zeros, digits)
