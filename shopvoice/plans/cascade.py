"""Model cascade: label reviews with local classifiers within an error target, and send the rest to a paid model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from shopvoice.functions.expressions import safe_divide
from shopvoice.learning.certainty import TARGET_ERROR_RATE, SelectiveClassifier
from shopvoice.learning.text_classifier import is_held_out
from shopvoice.operators.enrichment import Labeller, has_text
from shopvoice.operators.joins import join_lookup, union_by_name
from shopvoice.plans.training import TASKS
from shopvoice.schemas import BRONZE_REVIEWS
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.parquet import for_text_work
from shopvoice.sources.scratch import IntermediateScope, staging
from shopvoice.sources.threads import run_concurrently

LABELLED_REVIEWS = "reviews_labelled"
CASCADE_SAVINGS = "reviews_labelled_savings"

_TEXT_HASH_COL = "_text_sha256"


def label_in_cascade(
    namespace: Namespace,
    ground_truth: DataFrame,
    labeller: Labeller,
    error_target: float = TARGET_ERROR_RATE,
) -> DataFrame:
    """Write and return each review with its ``sentiment`` and ``category``, plus a ``_sent`` flag for each.

    Local classifiers are trained on the ``ground_truth`` rows that are not held out. When a classifier is uncertain,
    the text is sent to ``labeller`` for that label only, once per distinct text. All four columns are null when
    the text is null. The ``CASCADE_SAVINGS`` table records, per task, the fraction of reviews sent and the error
    rate of the local labels on the held-out rows, which are used only for this evaluation.
    """
    spark = namespace.spark
    train_df = ground_truth.filter(~is_held_out())
    training_jobs = (
        partial(SelectiveClassifier.train, train_df, *task, error_target)
        for task in TASKS.items()
    )
    classifiers = dict(zip(TASKS, run_concurrently(spark, training_jobs), strict=True))
    with staging(spark) as scope:
        reviews = for_text_work(namespace.read(BRONZE_REVIEWS))
        labelled = _fill_missing_labels(
            scope.keep(_with_local_labels(reviews, classifiers)), labeller, scope
        )
        namespace.table(LABELLED_REVIEWS).replace(labelled, overwrite_schema=True)
    holdout_df = _with_local_labels(
        ground_truth.filter(is_held_out()).withColumn("human", struct(*TASKS)),
        classifiers,
    )
    namespace.table(CASCADE_SAVINGS).replace(
        _compute_savings(namespace.read(LABELLED_REVIEWS), holdout_df, error_target)
    )
    return namespace.read(LABELLED_REVIEWS)


def _with_local_labels(
    reviews: DataFrame, classifiers: Mapping[str, SelectiveClassifier]
) -> DataFrame:
    return reviews.withColumns(
        {
            task: classifier.label("review_text")
            for task, classifier in classifiers.items()
        }
    )


def _fill_missing_labels(
    reviews: DataFrame, labeller: Labeller, scope: IntermediateScope
) -> DataFrame:
    """Fill null labels using ``labeller``.

    Model responses are materialized immediately. Only reviews with a missing label are shuffled for the join.
    """

    def needs_model_label(task: str) -> Column:
        return when(has_text(), col(task).isNull())

    def fetch_model_labels(task: str) -> DataFrame:
        texts = reviews.filter(needs_model_label(task)).select("review_text").distinct()
        invalid_label_error = raise_error(
            concat_ws(" ", lit(f"the model gave no usable {task}:"), task)
        )
        validated_label = when(col(task).isin(*TASKS[task]), col(task)).otherwise(
            invalid_label_error
        )
        return scope.keep(
            labeller(texts, task).select(
                text_hash.alias(_TEXT_HASH_COL), validated_label.alias(task)
            )
        )

    text_hash = unhex(sha2("review_text", 256))
    labels_struct = struct(*(F.max(task).alias(task) for task in TASKS))
    model_labels = (
        union_by_name(*map(fetch_model_labels, TASKS))
        .groupBy(_TEXT_HASH_COL)
        .agg(labels_struct.alias("_asked"))
    )
    joined = join_lookup(
        reviews.withColumn(
            _TEXT_HASH_COL, when(greatest(*map(needs_model_label, TASKS)), text_hash)
        ),
        model_labels,
        [_TEXT_HASH_COL],
    )
    flagged = joined.withColumns(
        {f"{task}_sent": needs_model_label(task) for task in TASKS}
    )
    return flagged.withColumns(
        {task: coalesce(task, f"_asked.{task}") for task in TASKS}
    ).drop(_TEXT_HASH_COL, "_asked")


def _compute_savings(
    labelled: DataFrame, holdout_df: DataFrame, error_target: float
) -> DataFrame:
    def unpivot_by_task(
        df: DataFrame, value_col: str, flags: list[Column]
    ) -> DataFrame:
        return df.select(flags).toDF(*TASKS).unpivot([], list(TASKS), "task", value_col)

    outcomes = union_by_name(
        unpivot_by_task(labelled, "sent", [col(f"{task}_sent") for task in TASKS]),
        unpivot_by_task(
            holdout_df, "wrong", [col(task) != col(f"human.{task}") for task in TASKS]
        ),
    )
    return outcomes.groupBy("task").agg(
        count("sent").alias("review_count"),
        count_if("sent").alias("sent_count"),
        safe_divide(count_if("sent"), count("sent")).alias("share_sent"),
        count("wrong").alias("held_out_count"),
        safe_divide(count_if("wrong"), count("wrong")).alias("held_out_error"),
        lit(float(error_target)).alias("error_target"),
    )
