"""Spark SQL functions backed by the self-trained models."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

from shopvoice.functions.expressions import sql_let, sql_string_list, sql_string
from shopvoice.functions.sql import (
    create_text_functions,
    sql_first_sentence,
    sql_normalize_whitespace,
    sql_tokenize,
)
from shopvoice.functions.text import (
    SENTENCE_END_PATTERN,
    MAX_SUMMARY_WORDS,
    TOKEN_PATTERN,
)
from shopvoice.learning.common_tokens import TokenIdfTable
from shopvoice.learning.evidence import NUMBER
from shopvoice.learning.self_taught import SelfTaughtModel


def register_self_trained_functions(
    spark: SparkSession,
    sentiment: SelfTaughtModel,
    classifier: SelfTaughtModel,
    *extra_classifiers: SelfTaughtModel,
    idf_table: TokenIdfTable | None = None,
) -> None:
    """Register ``ai_analyze_sentiment``, ``ai_classify`` and ``ai_summarize`` using self-trained models.

    Pass one classifier for each label set that queries will use, in any order; any other label set fails the query.
    Predictions match :meth:`SelfTaughtModel.label`. A summary is the start of the most central sentence,
    or of the first sentence if ``idf_table`` is not given.
    """
    cases = " ".join(
        f"WHEN sort_array(array({sql_string_list(model.labels)})) THEN {_build_prediction_sql(spark, model)}"
        for model in (classifier, *extra_classifiers)
    )
    unknown_labels_error = (
        "raise_error('no classifier was taught the labels ' || to_json(labels))"
    )
    classify_sql = f"CASE sort_array(array_distinct(labels)) {cases} ELSE {unknown_labels_error} END"
    summarize_sql = (
        sql_first_sentence("text")
        if idf_table is None
        else _build_key_sentence_sql(spark, idf_table)
    )
    create_text_functions(
        spark, _build_prediction_sql(spark, sentiment), classify_sql, summarize_sql
    )


def _build_key_sentence_sql(spark: SparkSession, idf_table: TokenIdfTable) -> str:
    udf_name = f"best_sentence_{uuid4().hex[:12]}"
    spark.udf.register(udf_name, idf_table.best_sentence())
    sentences = f"split(trim({sql_normalize_whitespace('text')}), {sql_string(SENTENCE_END_PATTERN)})"
    token_hashes = f"transform({sentences}, part -> transform({sql_tokenize('part')}, word -> xxhash64(word)))"
    words = f"split(get({sentences}, {udf_name}({token_hashes}).sentence_no - 1), ' ', {MAX_SUMMARY_WORDS + 1})"
    return f"array_join(slice({words}, 1, {MAX_SUMMARY_WORDS}), ' ')"


def _build_prediction_sql(spark: SparkSession, model: SelfTaughtModel) -> str:
    udf_name = f"best_label_{uuid4().hex[:12]}"
    spark.udf.register(udf_name, model.best_label())
    next_words = "slice(words, 2, array_size(words))"
    bigram_hashes = (
        f"zip_with(words, {next_words}, (word, other) -> xxhash64(word, other))"
    )
    hashes = f"concat(transform(words, word -> xxhash64(word)), {bigram_hashes})"
    words = sql_tokenize(f"regexp_replace(part, {sql_string(NUMBER)}, '0')")
    raw_sentences = (
        f"split(lower(coalesce(text, '')), {sql_string(SENTENCE_END_PATTERN)})"
    )
    sentences = f"array_distinct(filter({raw_sentences}, part -> part RLIKE {sql_string(TOKEN_PATTERN)}))"
    position = (
        f"{udf_name}(transform({sentences}, part -> {sql_let('words', words, hashes)}))"
    )
    return f"IF(text IS NULL, NULL, get(array({sql_string_list(model.labels)}), CAST({position} AS INT) - 1))"
