"""Row-wise key sentence extraction for SQL and streaming, where joining with the full token counts is not possible."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, log2, transform, when, xxhash64

import shopvoice
from shopvoice.functions.text import MAX_SUMMARY_WORDS, tokens
from shopvoice.operators.enrichment import has_text
from shopvoice.operators.key_sentences import (
    TIE_TOLERANCE,
    DocumentFrequencies,
    get_sentence_prefix,
    split_normalized_sentences,
)

MAX_TOKENS = 1 << 21

_BANDS_PER_DOUBLING = 16

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(shopvoice)


@dataclass(frozen=True)
class TokenIdfTable:
    """In-memory inverse document frequency (IDF) lookup table for the most frequent tokens.

    ``hashes`` holds the token hashes in ascending order. ``rarities`` holds their IDF weights, followed by the
    default weight for any other token, which assumes a document frequency of 1. If ``is_complete``, the table has
    every token found in two or more documents and selects the same sentences as :class:`DocumentFrequencies`.
    Otherwise, rare tokens are somewhat overweighted.
    """

    hashes: np.ndarray
    rarities: np.ndarray
    is_complete: bool

    @classmethod
    def of(
        cls, doc_frequencies: DocumentFrequencies, max_tokens: int = MAX_TOKENS
    ) -> TokenIdfTable:
        """Build a table of at most ``max_tokens`` tokens, using 16 bytes per token.

        A histogram of document frequencies determines the cutoff before any tokens are collected to the driver.
        """
        repeated_tokens = doc_frequencies.tokens.filter(col("texts") > 1)
        bucket = floor(log2("texts") * _BANDS_PER_DOUBLING)
        histogram = sorted(
            repeated_tokens.groupBy(bucket).count().collect(), reverse=True
        )
        cutoff_index = int(
            np.searchsorted(
                np.cumsum([size for _, size in histogram]), max_tokens, "right"
            )
        )
        is_complete = cutoff_index == len(histogram)
        top_tokens = (
            (
                repeated_tokens
                if is_complete
                else repeated_tokens.filter(bucket > histogram[cutoff_index][0])
            )
            .toArrow()
            .sort_by("token")
        )
        return cls(
            top_tokens["token"].to_numpy(),
            np.log(
                doc_frequencies.total / np.append(top_tokens["texts"].to_numpy(), 1)
            ),
            is_complete,
        )

    def with_key_sentences(
        self, reviews: DataFrame, max_words: int = MAX_SUMMARY_WORDS
    ) -> DataFrame:
        """Like :meth:`DocumentFrequencies.with_key_sentences`, but computed row by row without a shuffle."""
        token_hashes = transform(
            split_normalized_sentences("review_text"),
            lambda sentence: transform(tokens(sentence), _hash),
        )
        key_sentence = when(has_text(), self.best_sentence()(token_hashes))
        scored_df = reviews.withColumns(
            {name: key_sentence[name] for name in ("sentence_no", "centrality")}
        )
        return scored_df.withColumn(
            "review_summary",
            get_sentence_prefix("review_text", col("sentence_no"), max_words),
        )

    def best_sentence(self) -> Callable[[Column], Column]:
        """Return a UDF mapping per-sentence token hashes to the key sentence's ``sentence_no`` and ``centrality``."""

        def select_sentence(docs: pa.Array) -> pa.Array:
            doc_indices = docs.value_parent_indices().to_numpy()
            similarities = self._cosines(docs.flatten(), doc_indices)
            best_scores = np.zeros(len(docs))
            np.maximum.at(best_scores, doc_indices, similarities)
            candidates = np.flatnonzero(
                similarities >= best_scores[doc_indices] - TIE_TOLERANCE
            )
            non_empty_docs, first_indices = np.unique(
                doc_indices[candidates], return_index=True
            )
            sentence_numbers = np.zeros(len(docs), np.int32)
            sentence_numbers[non_empty_docs] = (
                candidates[first_indices] - doc_indices.searchsorted(non_empty_docs) + 1
            )
            best_scores[non_empty_docs] = np.minimum(
                similarities[candidates[first_indices]], 1
            )
            return pa.StructArray.from_arrays(
                [sentence_numbers, best_scores], ["sentence_no", "centrality"]
            )

        return arrow_udf(
            select_sentence, "struct<sentence_no: int, centrality: double>"
        )

    def _cosines(self, sentences: pa.ListArray, doc_indices: np.ndarray) -> np.ndarray:
        """Return the TF-IDF cosine similarity between each sentence and its parent document."""
        sentence_indices = sentences.value_parent_indices().to_numpy()
        unique_hashes, token_indices = np.unique(
            sentences.flatten().to_numpy(), return_inverse=True
        )
        left = self.hashes.searchsorted(unique_hashes)
        right = self.hashes.searchsorted(unique_hashes, "right")
        idf_squared = (
            self.rarities[np.where(left < right, left, -1)][token_indices] ** 2
        )

        def compute_dot_products(group_indices: np.ndarray) -> np.ndarray:
            _, inverse, term_counts = np.unique(
                group_indices * len(unique_hashes) + token_indices,
                return_inverse=True,
                return_counts=True,
            )
            return np.bincount(
                sentence_indices, idf_squared * term_counts[inverse], len(sentences)
            )

        dot_products = compute_dot_products(doc_indices[sentence_indices])
        squared_norms = compute_dot_products(sentence_indices)
        norm_products = np.sqrt(
            squared_norms * np.bincount(doc_indices, dot_products)[doc_indices]
        )
        return np.divide(
            dot_products,
            norm_products,
            out=np.zeros(len(sentences)),
            where=norm_products > 0,
        )


def _hash(token: Column) -> Column:
    return xxhash64(token)
