"""Register text models as Spark SQL functions."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from shopvoice.functions.expressions import sql_let, sql_string_list, sql_string
from shopvoice.functions.sql import create_text_functions, sql_normalize_whitespace
from shopvoice.models import prompts
from shopvoice.models.analysis import JSON_OBJECT_PATTERN
from shopvoice.models.inference import (
    BATCH_SIZE,
    REPLY_TYPE,
    Answer,
    ModelError,
    ModelSession,
    as_replies,
)
from shopvoice.models.registry import ModelRegistry
from shopvoice.schemas import CATEGORIES, SENTIMENTS

RequestBatches = Iterator[tuple[pa.Array, pa.Array]]


def register_model_functions(
    spark: SparkSession,
    models: ModelRegistry | None = None,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Register the ``ai_query(model, prompt)`` and ``try_ai_query(model, prompt)`` UDFs.

    ``ai_query`` returns the reply and fails the query on an error. ``try_ai_query`` returns a struct of
    ``reply`` and ``error`` instead of failing. The model name may vary by row; null selects the default model.
    """
    registry = models or ModelRegistry.from_session(spark)

    def run_inference(batches: RequestBatches) -> Iterator[list[Answer | None]]:
        sessions: dict[str | None, ModelSession] = {}
        for model_names, prompt_texts in batches:
            requests = list(zip(model_names.to_pylist(), prompt_texts.to_pylist()))
            answers_by_model = {}
            for name in {name for name, _ in requests}:
                session = sessions.setdefault(
                    name, ModelSession(registry.get(name), batch_size)
                )
                answers_by_model[name] = iter(
                    session.answer(
                        [prompt for model, prompt in requests if model == name]
                    )
                )
            yield [next(answers_by_model[name]) for name, _ in requests]

    def try_ai_query(batches: RequestBatches) -> Iterator[pa.Array]:
        yield from map(as_replies, run_inference(batches))

    def ai_query(batches: RequestBatches) -> Iterator[pa.Array]:
        for batch in run_inference(batches):
            if failure := next(
                (answer for answer in batch if isinstance(answer, Exception)), None
            ):
                raise ModelError(str(failure))
            yield pa.array(batch, pa.string())

    spark.udf.register(
        "try_ai_query", arrow_udf(try_ai_query, REPLY_TYPE).asNondeterministic()
    )
    spark.udf.register("ai_query", arrow_udf(ai_query, "string").asNondeterministic())


def register_model_text_functions(
    spark: SparkSession, models: ModelRegistry | None = None
) -> None:
    """Register ``ai_analyze_sentiment``, ``ai_classify`` and ``ai_summarize``, backed by the default model.

    Each call sends one prompt per row, so persist the results if they are reused. A failed call or a
    response outside the allowed labels fails the query.
    """
    models = models or ModelRegistry.from_session(spark)
    models.language_model()
    register_model_functions(spark, models)
    labels_prefix, text_prefix, _ = map(
        sql_string, re.split(r"\{\w+\}", prompts.ANALYSIS_PROMPT)
    )
    categories = f"array({sql_string_list(CATEGORIES)})"

    def build_query_sql(field: str, parse_sql: str, labels: str = categories) -> str:
        prompt = f"concat({labels_prefix}, to_json({labels}), {text_prefix}, text)"
        answer = f"get_json_object(regexp_extract(reply, {sql_string(JSON_OBJECT_PATTERN)}, 0), '$.{field}')"
        validated = f"coalesce({sql_let('answer', answer, parse_sql)}, raise_error('unusable reply: ' || reply))"
        return sql_let(
            "reply",
            f"ai_query(CAST(NULL AS STRING), {prompt})",
            f"IF(reply IS NULL, NULL, {validated})",
        )

    def build_label_match_sql(labels: str) -> str:
        return f"get(filter({labels}, label -> lower(label) = lower(trim(answer))), 0)"

    create_text_functions(
        spark,
        sentiment=build_query_sql(
            "sentiment", build_label_match_sql(f"array({sql_string_list(SENTIMENTS)})")
        ),
        classify=build_query_sql("category", build_label_match_sql("labels"), "labels"),
        summarize=build_query_sql(
            "summary", f"trim({sql_normalize_whitespace('answer')})"
        ),
    )
