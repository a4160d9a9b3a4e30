"""Pure-Python reference implementations of the text enrichment and change data capture (CDC) logic."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from itertools import groupby

from shopvoice.functions.lexicon import Lexicon
from shopvoice.schemas import CATEGORIES
from tests.odd_tables import CATEGORY_KEYWORDS, WORDS

LEXICON = Lexicon.from_rows(WORDS, CATEGORY_KEYWORDS)


def tokens(text: str) -> list[str]:
    runs = groupby(text.lower(), lambda char: unicodedata.category(char)[0] in "LN")
    return ["".join(chars) for is_token, chars in runs if is_token]


def score(text: str | None, lexicon: Lexicon = LEXICON) -> int | None:
    if text is None:
        return None
    total, sign = 0, 1
    for word in tokens(text):
        total += sign * ((word in lexicon.positive) - (word in lexicon.negative))
        sign = -1 if word in lexicon.negators else 1
    return total


def sentiment(text: str | None, lexicon: Lexicon = LEXICON) -> str | None:
    if text is None:
        return None
    total = score(text, lexicon)
    return "positive" if total > 0 else "negative" if total < 0 else "neutral"


def category(
    text: str | None, labels: Sequence[str] = CATEGORIES, lexicon: Lexicon = LEXICON
) -> str | None:
    if text is None:
        return None
    words = tokens(text)

    def count_matches(label: str) -> int:
        return sum(
            word in tokens(label) or word in lexicon.cues.get(label, ())
            for word in words
        )

    return max(labels, key=count_matches)


def summary(text: str | None, max_words: int = 20) -> str | None:
    if text is None:
        return None
    summary_words = []
    for word in filter(
        None, text.replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ")
    ):
        summary_words.append(word)
        if word[-1] in ".!?" or len(summary_words) == max_words:
            break
    return " ".join(summary_words)


def enriched(review: tuple) -> tuple:
    text = review[3]
    return *review, sentiment(text), category(text), summary(text)


def apply_change_log(rows: list[tuple], changes: list[tuple]) -> list[tuple]:
    """Apply upserts and deletes from oldest to newest and return the resulting rows."""
    for _, _, operation, *values in sorted(
        changes, key=lambda change: (change[1], change[0])
    ):
        rows = [row for row in rows if row[0] != values[0]] + (
            [tuple(values)] if operation == "upsert" else []
        )
    return rows
