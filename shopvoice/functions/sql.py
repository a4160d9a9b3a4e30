"""Text operations exposed as Spark SQL functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from shopvoice.functions.expressions import sql_let, sql_string_list, sql_string
from shopvoice.functions.lexicon import ENGLISH_LEXICON, Lexicon
from shopvoice.functions.text import (
    IRREGULAR_WHITESPACE_PATTERN,
    MAX_SUMMARY_WORDS,
    TOKEN_PATTERN,
    first_sentence_pattern,
)
from shopvoice.schemas import NEGATIVE, NEUTRAL, POSITIVE


def register_text_functions(
    spark: SparkSession,
    lexicon: Lexicon = ENGLISH_LEXICON,
    max_summary_words: int = MAX_SUMMARY_WORDS,
) -> None:
    """Register ``ai_analyze_sentiment(text)``, ``ai_classify(text, labels)`` and ``ai_summarize(text)``.

    These are SQL UDFs, so Spark inlines them and no data leaves the JVM. They return the same results as
    the :class:`Lexicon` methods and ``summarize``, and work in filters, groupings and aggregates.
    """
    create_text_functions(
        spark,
        _build_sentiment_sql(lexicon),
        _build_classify_sql(lexicon),
        sql_first_sentence("text", max_summary_words),
    )


def create_text_functions(
    spark: SparkSession, sentiment: str, classify: str, summarize: str
) -> None:
    """Create the three temporary functions from SQL expressions over ``text`` (and ``labels``, for ``classify``)."""
    empty_labels_error = "raise_error('classification needs at least one label')"
    bodies = {
        "ai_analyze_sentiment(text STRING)": sentiment,
        "ai_classify(text STRING, labels ARRAY<STRING>)": f"IF(array_size(labels) = 0, {empty_labels_error}, {classify})",
        "ai_summarize(text STRING)": summarize,
    }
    for signature, body in bodies.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}"
        )


def sql_normalize_whitespace(text: str) -> str:
    return f"regexp_replace({text}, {sql_string(IRREGULAR_WHITESPACE_PATTERN)}, ' ')"


def sql_first_sentence(text: str, max_words: int = MAX_SUMMARY_WORDS) -> str:
    return sql_normalize_whitespace(
        f"regexp_extract({text}, {sql_string(first_sentence_pattern(max_words))}, 1)"
    )


def sql_tokenize(text: str) -> str:
    return f"regexp_extract_all(lower({text}), {sql_string(TOKEN_PATTERN)}, 0)"


def _build_sentiment_sql(lexicon: Lexicon) -> str:
    is_negated = f"({_sql_is_in('get(words, i - 1)', lexicon.negators)} <=> true)"
    weight = f"""
        CASE WHEN NOT {_sql_is_in("word", lexicon.positive | lexicon.negative)} THEN 0
             WHEN {_sql_is_in("word", lexicon.positive)} != {is_negated} THEN 1
             ELSE -1 END"""
    score = f"aggregate(array_remove(transform(words, (word, i) -> {weight}), 0), 0, (total, one) -> total + one)"
    labels = sql_string_list((NEGATIVE, NEUTRAL, POSITIVE))
    return f"get(array({labels}), CAST(signum({sql_let('words', sql_tokenize('text'), score)}) AS INT) + 1)"


def _build_classify_sql(lexicon: Lexicon) -> str:
    when_clauses = " ".join(
        f"WHEN {sql_string(label)} THEN {_sql_is_in('word', lexicon.cues_for(label))}"
        for label in sorted(lexicon.cues)
    )
    is_label_token = f"array_contains({sql_tokenize('label')}, word)"
    is_cue = (
        f"CASE label {when_clauses} ELSE {is_label_token} END"
        if when_clauses
        else is_label_token
    )
    label_tokens = sql_tokenize("array_join(labels, ' ')")
    is_lexicon_cue = _sql_is_in("word", set().union(*lexicon.cues.values()))
    hits = f"filter({sql_tokenize('text')}, word -> {is_lexicon_cue} OR array_contains({label_tokens}, word))"
    counts = sql_let(
        "hits",
        hits,
        f"transform(labels, label -> array_size(filter(hits, word -> {is_cue})))",
    )
    return sql_let(
        "counts",
        counts,
        "get(labels, CAST(array_position(counts, array_max(counts)) AS INT) - 1)",
    )


def _sql_is_in(value: str, words: Iterable[str]) -> str:
    return f"({value} IN ({sql_string_list(sorted(words))}))" if words else "false"
