"""Extractive summarization: select the sentence with the highest TF-IDF cosine similarity to the full review."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    log,
    log2,
    pmod,
    sequence,
    sha2,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from shopvoice.functions.expressions import ColumnOrName, let, safe_divide
from shopvoice.functions.text import (
    MAX_SUMMARY_WORDS,
    sentences,
    normalize_whitespace,
    tokens,
)
from shopvoice.operators.enrichment import has_text
from shopvoice.operators.joins import match, union_by_name, estimate_num_partitions
from shopvoice.sources.scratch import write_intermediate

TIE_TOLERANCE = 1e-9
MAX_COMMON_TOKENS = 1 << 16

_MAX_LINEAR_SCAN_TOKENS = 32
_TEXT = "_text_sha256"
_RARE_TOKENS = "_rare_tokens"
_RARE_COUNTS = "_rare_counts"
# Sentinel appended to every document to count the documents. Real tokens are never empty, so it cannot collide.
_TOTAL_COUNT_KEY = ""


@dataclass(frozen=True)
class DocumentFrequencies:
    """A materialized table, of any size, with the document frequency (``texts``) of each ``token``, out of ``total``.

    Tokens are stored as 64-bit hashes, so the table contains no raw review text.
    """

    tokens: DataFrame
    total: int

    @classmethod
    def of(cls, reviews: DataFrame) -> DocumentFrequencies:
        """Compute document frequencies in one pass over all rows with a ``review_text``, including duplicates."""
        token_col = explode(
            array_append(array_distinct(tokens("review_text")), _TOTAL_COUNT_KEY)
        ).alias("token")
        counts = (
            reviews.select(token_col)
            .groupBy(xxhash64("token").alias("token"))
            .agg(count("*").alias("texts"))
        )
        stored = write_intermediate(counts, total=F.max("texts"))
        return cls(stored.read(reviews.sparkSession), stored.metrics["total"] or 1)

    def with_key_sentences(
        self, reviews: DataFrame, max_words: int = MAX_SUMMARY_WORDS
    ) -> DataFrame:
        """Add the key sentence's 1-based ``sentence_no``, its ``centrality``, and its prefix as ``review_summary``.

        A token's weight is its term frequency times ``ln(total / texts)``; unseen tokens get a document frequency
        of 1. Centrality is the cosine similarity between a sentence and its full review, or 0 if either vector is
        zero. All sentences are candidates, and the first within ``TIE_TOLERANCE`` of the top score is selected.
        Null text returns three nulls, and blank text returns 1, 0 and an empty string.

        Each review is scored within its row. Frequencies of the most common tokens are embedded in the plan as
        literals. If other tokens occur in multiple documents, their frequencies are fetched with a join that
        involves only the reviews containing a rare token.
        """
        repeated_tokens = self.tokens.filter(col("texts") > 1).select("token", "texts")
        top_tokens = repeated_tokens.orderBy(desc("texts"), "token").take(
            MAX_COMMON_TOKENS + 1
        )
        lookup_common_count, fallback_lookups = (
            _build_count_lookup(dict(top_tokens[:MAX_COMMON_TOKENS])),
            [],
        )
        if len(top_tokens) > MAX_COMMON_TOKENS:
            reviews, fallback_lookups = _with_rare_token_counts(
                reviews, repeated_tokens, lookup_common_count
            ), [_lookup_rare_count]

        def squared_idf(token: Column) -> Column:
            doc_freq = coalesce(
                lookup_common_count(token),
                *(lookup(token) for lookup in fallback_lookups),
                lit(1),
            )
            return F.pow(log(self.total / doc_freq), 2)

        sentence_tokens = transform(
            split_normalized_sentences("review_text"),
            lambda sentence: sort_array(_hash_tokens(sentence)),
        )
        key_sentence = when(
            has_text(),
            let(
                let(sentence_tokens, lambda arrays: _cosines(arrays, squared_idf)),
                _first_argmax,
            ),
        )
        scored = reviews.select("*", inline(array(key_sentence)))
        summary = get_sentence_prefix("review_text", col("sentence_no"), max_words)
        return scored.withColumn("review_summary", summary).drop(
            _RARE_TOKENS, _RARE_COUNTS
        )


def _build_count_lookup(counts: Mapping[int, int]) -> Callable[[Column], Column]:
    """Build a hash table lookup that returns a token's count, or null if absent, without scanning the whole table."""
    if not counts:
        return lambda token: lit(None).cast("long")
    num_buckets = len(counts)
    sorted_tokens = sorted(counts, key=lambda token: token % num_buckets)
    bucket_sizes = Counter(token % num_buckets for token in counts)
    offsets = _long_array_literal(
        accumulate((bucket_sizes[bucket] for bucket in range(num_buckets)), initial=0)
    ).cast("array<int>")
    hashes = _long_array_literal(sorted_tokens)
    doc_freqs = _long_array_literal(map(counts.get, sorted_tokens))

    def lookup_count(token: Column) -> Column:
        def probe(acc: Column, index: Column) -> Column:
            return when(get(hashes, index) == token, index).otherwise(acc)

        bucket = pmod(token, num_buckets).cast("int")
        return get(
            doc_freqs,
            aggregate(
                sequence(get(offsets, bucket), get(offsets, bucket + 1)), lit(-1), probe
            ),
        )

    return lookup_count


def _with_rare_token_counts(
    reviews: DataFrame,
    repeated_tokens: DataFrame,
    lookup_common_count: Callable[[Column], Column],
) -> DataFrame:
    """Add each review's sorted ``repeated_tokens`` that are missing from ``lookup_common_count``, and their counts.

    A heavily duplicated text in the counted corpus has only common tokens, so it bypasses the join and causes no skew.
    """
    rare_tokens = F.filter(
        _hash_tokens(col("review_text")),
        lambda token: lookup_common_count(token).isNull(),
    )
    needs_join = has_text() & (array_size(rare_tokens) > 0)
    text_hash = unhex(sha2("review_text", 256))
    exploded_tokens = reviews.select(
        text_hash.alias(_TEXT), explode(array_distinct(rare_tokens)).alias("token")
    )
    num_partitions = estimate_num_partitions(reviews)
    sorted_counts = sort_array(collect_set(struct("token", "texts")))
    matched_tokens = match(
        exploded_tokens, repeated_tokens, ["token"], "inner"
    ).repartition(num_partitions, _TEXT)
    counts_by_text = matched_tokens.groupBy(_TEXT).agg(sorted_counts.alias("rare"))
    rare_counts = counts_by_text.select(
        _TEXT,
        col("rare.token").alias(_RARE_TOKENS),
        col("rare.texts").alias(_RARE_COUNTS),
    )
    keyed_reviews = (
        reviews.filter(needs_join)
        .withColumn(_TEXT, text_hash)
        .repartition(num_partitions, _TEXT)
    )
    return union_by_name(
        reviews.filter(~needs_join),
        keyed_reviews.join(rare_counts.hint("shuffle_hash"), _TEXT, "left").drop(_TEXT),
    )


def _lookup_rare_count(token: Column) -> Column:
    """Return the token's count from the arrays added by :func:`_with_rare_token_counts`, or null if absent."""

    def get_count_at(index: Column) -> Column:
        return when(
            get(col(_RARE_TOKENS), index) == token, get(col(_RARE_COUNTS), index)
        )

    return let(_bisect(col(_RARE_TOKENS), lambda x: x < token), get_count_at)


def split_normalized_sentences(text: ColumnOrName) -> Column:
    """Split text into candidate sentences after normalizing and trimming whitespace."""
    return sentences(trim(normalize_whitespace(text)))


def get_sentence_prefix(
    text: ColumnOrName, sentence_no: Column, max_words: int
) -> Column:
    """Return the first ``max_words`` words of sentence ``sentence_no`` (1-based) from :func:`split_normalized_sentences`."""
    if max_words < 1:
        raise ValueError("a summary needs at least one word")
    words = split(
        get(split_normalized_sentences(text), sentence_no - 1), " ", max_words + 1
    )
    return array_join(F.slice(words, 1, max_words), " ")


def _hash_tokens(text: Column) -> Column:
    return transform(tokens(text), lambda token: xxhash64(token))


def _long_array_literal(values: Iterable[int]) -> Column:
    """Build an array from a single string literal, since ``F.lit`` would create one expression per element."""
    return split(lit(" ".join(map(str, values))), " ").cast("array<long>")


def _cosines(
    sentence_tokens: Column, squared_idf: Callable[[Column], Column]
) -> Column:
    """Compute the cosine similarity of each sentence, given as a sorted token array, to the full review."""

    def compute_dot_products(sentence: Column, review_duplicates: Column) -> Column:
        def build_struct(squared_idfs: Column) -> Column:
            def dot_product(duplicates: Column) -> Column:
                terms = zip_with(
                    sentence,
                    squared_idfs,
                    lambda token, weight: weight
                    * (1 + _count_occurrences(duplicates, token)),
                )
                return _array_sum(
                    when(array_size(duplicates) > 0, terms).otherwise(squared_idfs)
                )

            sentence_norm_sq = let(_duplicate_tokens(sentence), dot_product)
            return struct(
                dot_product(review_duplicates).alias("with_review"),
                sentence_norm_sq.alias("with_itself"),
            )

        return let(transform(sentence, squared_idf), build_struct)

    def compute_similarities(dot_products: Column) -> Column:
        def cosine(dots: Column, review_norm_sq: Column) -> Column:
            return coalesce(
                safe_divide(
                    dots["with_review"], sqrt(dots["with_itself"] * review_norm_sq)
                ),
                lit(0.0),
            )

        # The review vector is the sum of its sentence vectors, so their dot products with it sum to its squared norm.
        return let(
            _array_sum(dot_products["with_review"]),
            lambda norm_sq: transform(dot_products, lambda dots: cosine(dots, norm_sq)),
        )

    review_duplicates = let(sort_array(flatten(sentence_tokens)), _duplicate_tokens)
    return let(
        let(
            review_duplicates,
            lambda duplicates: transform(
                sentence_tokens,
                lambda sentence: compute_dot_products(sentence, duplicates),
            ),
        ),
        compute_similarities,
    )


def _duplicate_tokens(ascending: Column) -> Column:
    """Drop the first occurrence of each token from a sorted array, leaving a much shorter array to search."""
    return F.filter(ascending, lambda token, index: token == get(ascending, index - 1))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _count_occurrences(ascending: Column, token: Column) -> Column:
    """Count occurrences of ``token`` in a sorted array.

    A linear scan is fastest for short arrays; long arrays use binary search to avoid quadratic total time.
    """
    size = array_size(ascending)
    bisect_count = _bisect(ascending, lambda x: x <= token) - _bisect(
        ascending, lambda x: x < token
    )
    scan_count = size - array_size(array_remove(ascending, token))
    return (
        when(size > _MAX_LINEAR_SCAN_TOKENS, bisect_count)
        .when(array_contains(ascending, token), scan_count)
        .otherwise(0)
    )


def _bisect(ascending: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading elements of a non-empty sorted array that satisfy ``predicate``, using binary search."""

    def advance(position: Column, exponent: Column) -> Column:
        candidate = position + call_function("shiftleft", lit(1), exponent)
        return when(predicate(get(ascending, candidate - 1)), candidate).otherwise(
            position
        )

    return aggregate(
        sequence(log2(array_size(ascending) + 0.5).cast("int"), lit(0)), lit(0), advance
    )


def _first_argmax(scores: Column) -> Column:
    def find_first_within_tolerance(max_score: Column) -> Column:
        return array_position(
            transform(scores, lambda score: score >= max_score - TIE_TOLERANCE), True
        ).cast("int")

    def build_result(sentence_no: Column) -> Column:
        return struct(
            sentence_no.alias("sentence_no"),
            least(get(scores, sentence_no - 1), lit(1.0)).alias("centrality"),
        )

    return let(let(array_max(scores), find_first_within_tolerance), build_result)
