"""Enrich reviews with a sentiment, a category and a summary."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, explode, when

from shopvoice.functions.expressions import with_pushdown_barrier
from shopvoice.functions.lexicon import ENGLISH_LEXICON, Lexicon, score_to_sentiment
from shopvoice.functions.text import MAX_SUMMARY_WORDS, sentences, summarize, tokens
from shopvoice.schemas import CATEGORIES, ENRICHMENT, NEGATIVE, SENTIMENTS

Enricher = Callable[[DataFrame], DataFrame]
"""Adds ``sentiment``, ``category`` and ``review_summary`` to a DataFrame with a ``review_text`` column."""

Labeller = Callable[[DataFrame, str], DataFrame]
"""Adds only the requested column, ``sentiment`` or ``category``, to a DataFrame with a ``review_text`` column."""


@dataclass(frozen=True)
class WordListEnricher:
    """Offline, lexicon-based enricher. It requires no shuffle, tokenizes each text once, and computes a
    category or summary only for the rows and columns that the downstream query uses."""

    lexicon: Lexicon = ENGLISH_LEXICON
    labels: Sequence[str] = CATEGORIES
    summary_words: int = MAX_SUMMARY_WORDS

    def __call__(self, reviews: DataFrame) -> DataFrame:
        tokens_col = col("_tokens")
        return (
            reviews.withColumn("_tokens", tokens("review_text"))
            .withColumn(
                "sentiment",
                with_pushdown_barrier(
                    score_to_sentiment(self.lexicon.score_tokens(tokens_col))
                ),
            )
            .withColumn(
                "category", self.lexicon.classify_tokens(tokens_col, self.labels)
            )
            .withColumn("review_summary", summarize("review_text", self.summary_words))
            .drop("_tokens")
        )

    def label(self, reviews: DataFrame, task: str) -> DataFrame:
        """Add only the column named by ``task``. Implements the ``Labeller`` interface."""
        text = col("review_text")
        task_exprs = {
            "sentiment": self.lexicon.sentiment(text),
            "category": self.lexicon.classify(text, self.labels),
        }
        return reviews.withColumn(task, task_exprs[task])


def enrich_unlabelled_reviews(reviews: DataFrame, enrich: Enricher) -> DataFrame:
    """Enrich the rows whose ``sentiment`` is null. Other rows reach the enricher with their text set to null."""
    stored_names = {
        name: f"_stored_{name}" for name in ("review_text", *ENRICHMENT.names)
    }
    unlabelled_text = when(
        col(stored_names["sentiment"]).isNull(), col(stored_names["review_text"])
    )
    enriched = enrich(
        reviews.withColumnsRenamed(stored_names).withColumn(
            "review_text", unlabelled_text
        )
    )
    return enriched.withColumns(
        {name: coalesce(stored, name) for name, stored in stored_names.items()}
    ).select(reviews.columns)


def with_sentiment(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add only the ``sentiment`` column."""
    return reviews.withColumn(
        "sentiment", with_pushdown_barrier(lexicon.sentiment("review_text"))
    )


def with_score(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the lexicon ``score`` and the ``sentiment`` derived from it."""
    scored = reviews.withColumn("score", lexicon.score_tokens(tokens("review_text")))
    return scored.withColumn("sentiment", score_to_sentiment(col("score")))


def is_negative() -> Column:
    return col("sentiment") == NEGATIVE


def has_text() -> Column:
    return col("review_text").isNotNull()


def sentiment_count_aggregates() -> list[Column]:
    """Return the ``positive_count``, ``neutral_count`` and ``negative_count`` aggregate expressions."""
    return [
        count_if(col("sentiment") == label).alias(f"{label}_count")
        for label in SENTIMENTS
    ]


def count_by_label(
    reviews: DataFrame, lexicon: Lexicon, labels: Sequence[str], label_column: str
) -> DataFrame:
    """Classify reviews into custom ``labels``, output as ``label_column``, and count them per product and label."""
    label = lexicon.classify("review_text", labels).alias(label_column)
    labelled = reviews.filter(has_text()).select("product", label)
    return labelled.groupBy("product", label_column).agg(
        count("*").alias("review_count")
    )


def count_by_aspect(
    reviews: DataFrame, lexicon: Lexicon, labels: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Count sentences per product, category and sentiment, so each aspect of a mixed review is counted.

    Sentences that match no category are skipped.
    """
    tokens_col = col("_tokens")
    return (
        reviews.select("product", explode(sentences("review_text")).alias("sentence"))
        .select("product", tokens("sentence").alias("_tokens"))
        .withColumn(
            "category",
            with_pushdown_barrier(
                lexicon.classify_tokens(tokens_col, labels, require_hit=True)
            ),
        )
        .filter(col("category").isNotNull())
        .withColumn("sentiment", score_to_sentiment(lexicon.score_tokens(tokens_col)))
        .groupBy("product", "category")
        .agg(*sentiment_count_aggregates())
    )
