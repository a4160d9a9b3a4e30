"""Lexicon-based sentiment and category classifiers.

These keyword heuristics are fast, deterministic and run offline, but do not handle sarcasm, long-range
negation or out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_remove,
    array_size,
    get,
    lit,
    signum,
    transform,
    when,
)

from shopvoice.functions.expressions import ColumnOrName, let, select_option
from shopvoice.functions.text import tokens, tokenize_string
from shopvoice.schemas import CATEGORIES, NEGATIVE, NEUTRAL, POSITIVE


@dataclass(frozen=True)
class Lexicon:
    """Lowercase sentiment words, negators and category keywords (``cues``)."""

    positive: frozenset[str] = frozenset()
    negative: frozenset[str] = frozenset()
    negators: frozenset[str] = frozenset()
    cues: Mapping[str, frozenset[str]] = field(default_factory=dict)

    @classmethod
    def from_rows(
        cls, words: Iterable[Sequence[str]] = (), cues: Iterable[Sequence[str]] = ()
    ) -> Lexicon:
        """Build a lexicon from ``(word, kind)`` and ``(category, cue)`` rows."""
        by_kind: dict[str, set[str]] = {
            POSITIVE: set(),
            NEGATIVE: set(),
            "negator": set(),
        }
        for word, kind in words:
            if kind not in by_kind:
                raise ValueError(f"{word!r} has the unknown kind {kind!r}")
            by_kind[kind].add(word)
        by_category: dict[str, set[str]] = {}
        for category, cue in cues:
            by_category.setdefault(category, set()).add(cue)
        return cls(
            positive=frozenset(by_kind[POSITIVE]),
            negative=frozenset(by_kind[NEGATIVE]),
            negators=frozenset(by_kind["negator"]),
            cues={
                category: frozenset(keywords)
                for category, keywords in by_category.items()
            },
        )

    @property
    def sentiment_words(self) -> list[str]:
        return sorted(self.positive | self.negative | self.negators)

    def cues_for(self, label: str) -> list[str]:
        """Return the keywords for a label: the tokens in its name plus its configured cues."""
        return sorted({*tokenize_string(label), *self.cues.get(label, ())})

    def differing_words(self, other: Lexicon) -> list[str]:
        """Return the words whose sentiment, negator or category membership differs between the two lexicons."""
        set_pairs = [
            (self.positive, other.positive),
            (self.negative, other.negative),
            (self.negators, other.negators),
        ]
        set_pairs += [
            (self.cues.get(label, ()), other.cues.get(label, ()))
            for label in {*self.cues, *other.cues}
        ]
        return sorted(
            {word for left, right in set_pairs for word in set(left) ^ set(right)}
        )

    def sentiment(self, text: ColumnOrName) -> Column:
        """Classify the text as ``positive``, ``neutral`` or ``negative``; return null for null text."""
        return score_to_sentiment(self.score_tokens(tokens(text)))

    def classify(
        self, text: ColumnOrName, labels: Sequence[str] = CATEGORIES
    ) -> Column:
        """Return the label with the most keyword matches. On a tie or no match, the earliest label is used."""
        return self.classify_tokens(tokens(text), labels)

    def score_tokens(self, words: Column) -> Column:
        """Return the positive minus the negative token count. A negator flips the polarity of the next token."""

        def sum_weights(token_array: Column) -> Column:
            def token_weight(word: Column, position: Column) -> Column:
                is_negated = (
                    get(token_array, position - 1)
                    .isin(sorted(self.negators))
                    .eqNullSafe(True)
                )
                is_positive = word.isin(sorted(self.positive)) != is_negated
                has_polarity = word.isin(sorted(self.positive | self.negative))
                return when(~has_polarity, 0).when(is_positive, 1).otherwise(-1)

            weights = array_remove(transform(token_array, token_weight), 0)
            return aggregate(weights, lit(0).cast("long"), lambda acc, x: acc + x)

        return let(words, sum_weights)

    def classify_tokens(
        self,
        words: Column,
        labels: Sequence[str] = CATEGORIES,
        *,
        require_hit: bool = False,
    ) -> Column:
        """Like :meth:`classify`, but for a token array. With ``require_hit``, return null if no keyword matches."""
        if not labels:
            raise ValueError("classification needs at least one label")
        cues = [self.cues_for(label) for label in labels]

        def filter_tokens(token_array: Column, keywords: list[str]) -> Column:
            return F.filter(token_array, lambda word: word.isin(keywords))

        def count_hits_per_label(hits: Column) -> Column:
            return array(
                *(array_size(filter_tokens(hits, label_cues)) for label_cues in cues)
            )

        def select_top_label(counts: Column) -> Column:
            label = select_option(labels, array_position(counts, array_max(counts)))
            return when(array_max(counts) > 0, label) if require_hit else label

        return let(
            let(filter_tokens(words, sorted(set().union(*cues))), count_hits_per_label),
            select_top_label,
        )


def score_to_sentiment(score: Column) -> Column:
    """Map the sign of a score to a sentiment label."""
    return select_option((NEGATIVE, NEUTRAL, POSITIVE), signum(score) + 2)


def _parse_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Default lexicon of common English product review terms, for callers without their own lexicon tables.
ENGLISH_LEXICON = Lexicon(
    positive=_parse_word_set(
        """amazing bargain best brilliant comfortable courteous delighted durable easy effortless
        exceeded excellent fantastic fast flawless friendly good great happy helpful impressed love
        loved lovely perfect perfectly pleased prompt quick recommend reliable satisfied smooth solid
        sturdy superb wonderful"""
    ),
    negative=_parse_word_set(
        """annoying avoid awful bad broke broken cracked crushed damaged defective delayed disappointed
        disappointing dreadful failed faulty flimsy horrible ignored infuriating late lost miserable
        overpriced poor regret rude slow stopped terrible unhappy unhelpful unreliable useless waste
        worst"""
    ),
    negators=_parse_word_set("hardly never no not"),
    cues={
        "product quality": _parse_word_set(
            """battery broke broken build casing defective durable faulty finish flimsy hinge material
            screen sturdy"""
        ),
        "shipping": _parse_word_set(
            "arrived carton courier delayed delivered delivery depot dispatch late package parcel tracking"
        ),
        "customer service": _parse_word_set(
            "agent chat helpdesk hotline refund replied staff support ticket"
        ),
        "price": _parse_word_set(
            "bargain cheap cost costs discount expensive money overpriced paid value"
        ),
    },
)
