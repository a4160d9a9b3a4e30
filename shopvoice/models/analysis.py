"""Enrich reviews using a text model instead of keyword lists."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    lit,
    lower,
    raise_error,
    regexp_extract,
    trim,
    try_element_at,
    when,
)

from shopvoice.functions.expressions import with_pushdown_barrier
from shopvoice.functions.text import render_template, normalize_whitespace
from shopvoice.models import prompts
from shopvoice.models.inference import (
    BATCH_SIZE,
    PROMPTS_PER_TASK,
    Model,
    generate,
    spread,
)
from shopvoice.schemas import CATEGORIES, SENTIMENTS

# Models often wrap their JSON in prose or code fences.
JSON_OBJECT_PATTERN = r"(?s)\{.*\}"

_REPLY_SCHEMA = "sentiment string, category string, summary string"
_LABEL_TRIM_CHARS = " \t\r\n.\"'`*"


@dataclass(frozen=True)
class ModelEnricher:
    """Requests sentiment, category and summary in one prompt and validates the response against the allowed labels.

    A failed request or invalid response fails the job. With ``strict=False``, it produces nulls instead and
    the error is reported in an additional ``enrichment_error`` column.
    """

    model: Model
    labels: Sequence[str] = CATEGORIES
    strict: bool = True
    batch_size: int = BATCH_SIZE
    prompts_per_task: int = PROMPTS_PER_TASK

    def __call__(self, reviews: DataFrame) -> DataFrame:
        prompt = render_template(
            prompts.ANALYSIS_PROMPT, labels=lit(json.dumps(list(self.labels)))
        )
        json_text = regexp_extract("_answer.reply", JSON_OBJECT_PATTERN, 0)
        parsed = col("_parsed")
        output_exprs = {
            "sentiment": _match_allowed_label(parsed["sentiment"], SENTIMENTS),
            "category": _match_allowed_label(parsed["category"], self.labels),
            "review_summary": trim(normalize_whitespace(parsed["summary"])),
        }
        parse_expr = with_pushdown_barrier(from_json(json_text, _REPLY_SCHEMA))
        return self._checked(
            self._asked(reviews, prompt).withColumn("_parsed", parse_expr),
            reviews.columns,
            output_exprs,
        )

    def label(self, reviews: DataFrame, task: str) -> DataFrame:
        """Predict only the label for ``task``, using a shorter prompt. Implements the ``Labeller`` interface."""
        labels = {"sentiment": SENTIMENTS, "category": self.labels}[task]
        prompt = render_template(
            prompts.SINGLE_LABEL_PROMPT,
            task=lit(task),
            labels=lit(json.dumps(list(labels))),
        )
        predicted_label = _match_allowed_label(
            btrim("_answer.reply", lit(_LABEL_TRIM_CHARS)), labels
        )
        return self._checked(
            self._asked(reviews, prompt), reviews.columns, {task: predicted_label}
        )

    def _asked(self, reviews: DataFrame, prompt: Column) -> DataFrame:
        requests_df = spread(reviews, self.model, self.prompts_per_task)
        return requests_df.withColumn(
            "_answer", generate(prompt, self.model, self.batch_size)
        )

    def _checked(
        self,
        responses_df: DataFrame,
        input_cols: Sequence[str],
        output_exprs: dict[str, Column],
    ) -> DataFrame:
        is_invalid = reduce(or_, (expr.isNull() for expr in output_exprs.values()))
        validation_error = when(
            is_invalid, concat(lit("unusable reply: "), "_answer.reply")
        )
        validated_df = responses_df.withColumn(
            "enrichment_error", coalesce("_answer.error", validation_error)
        )
        error = col("enrichment_error")
        on_error = raise_error(error) if self.strict else None
        output_cols = [
            when(error.isNull(), expr).otherwise(on_error).alias(name)
            for name, expr in output_exprs.items()
        ]
        return validated_df.select(
            *input_cols, *output_cols, *([] if self.strict else [error])
        )


def _match_allowed_label(raw_label: Column, labels: Sequence[str]) -> Column:
    """Return the allowed label that matches ``raw_label`` case-insensitively, or null if there is none."""
    label_map = create_map(
        *(lit(text) for label in labels for text in (label.lower(), label))
    )
    return try_element_at(label_map, lower(trim(raw_label)))
