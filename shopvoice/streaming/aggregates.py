"""Streaming aggregations. Each micro-batch upserts only the rows that changed.

Windowed aggregates use Spark's state store. Per-customer totals live in a table instead, so they can be erased.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from shopvoice.functions.expressions import safe_divide
from shopvoice.operators import totals
from shopvoice.operators.complaints import review_count_aggregates
from shopvoice.operators.enrichment import Enricher, has_text
from shopvoice.operators.joins import union_by_name
from shopvoice.plans.erasure import exclude_erased_customers
from shopvoice.plans.incremental import apply_change_batch
from shopvoice.schemas import GOLD, SILVER
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.scratch import staging
from shopvoice.sources.threads import run_concurrently
from shopvoice.streaming.runner import batch_label, start

SENTIMENT_WINDOWS = "sentiment_windows"


def maintain_summary(
    namespace: Namespace, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the silver summary table from a stream of orders."""
    return _start_delta_aggregation(
        namespace, SILVER, totals.order_differences(orders), totals.as_summary, every
    )


def maintain_analytics(
    namespace: Namespace,
    orders: DataFrame,
    enriched_reviews: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the gold table from streams of orders and sentiment-enriched reviews.

    Both streams update the same per-customer totals, which retain reviews that arrive before the first order.
    """
    # Put reviews first in the union, because the model's quota is split across the first tasks of a stage.
    deltas_df = union_by_name(
        totals.review_differences(enriched_reviews), totals.order_differences(orders)
    )
    return _start_delta_aggregation(
        namespace, GOLD, deltas_df, totals.as_analytics, every
    )


def maintain_sentiment_windows(
    namespace: Namespace,
    enriched_reviews: DataFrame,
    window_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain review counts and negative share per category over sliding windows that start daily at midnight."""
    windows_df = (
        enriched_reviews.filter(has_text() & col("review_date").isNotNull())
        .groupBy(window("review_date", f"{window_days} days", "1 day"), "category")
        .agg(*review_count_aggregates())
        .select(
            col("window.start").alias("window_start"),
            "category",
            "review_count",
            "negative_count",
            safe_divide("negative_count", "review_count").alias("negative_share"),
        )
    )
    table = namespace.table(SENTIMENT_WINDOWS).ensure(windows_df.schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df, ["window_start", "category"])

    return start(
        namespace,
        SENTIMENT_WINDOWS,
        windows_df,
        process_batch,
        every,
        output_mode="update",
    )


def follow_order_changes(
    namespace: Namespace,
    changes: DataFrame,
    every: str | None = None,
    backlog_share: float = 0.0,
) -> StreamingQuery:
    """Apply an order CDC stream to the orders table and its downstream layers; see :func:`apply_change_batch`."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        apply_change_batch(namespace, batch_df, backlog_share=backlog_share)

    return start(namespace, "order_changes", changes, process_batch, every)


def follow_review_changes(
    namespace: Namespace,
    changes: DataFrame,
    enrich: Enricher,
    every: str | None = None,
    backlog_share: float = 0.0,
) -> StreamingQuery:
    """Apply a review CDC stream to the reviews table and its downstream layers.

    Do not run this concurrently with :func:`follow_order_changes`, since both update the customer tables.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        apply_change_batch(
            namespace,
            review_changes=batch_df,
            enrich=enrich,
            backlog_share=backlog_share,
        )

    return start(namespace, "review_changes", changes, process_batch, every)


def _start_delta_aggregation(
    namespace: Namespace,
    name: str,
    deltas_df: DataFrame,
    to_output: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Start a query that adds deltas to the running totals and upserts the results into the output table.

    The totals table's label prevents double-counting a replayed batch; the output table is updated either way.
    """
    totals_table = namespace.table(f"{name}_totals").ensure(
        totals.settled(deltas_df).schema
    )
    output_table = namespace.table(name).ensure(to_output(deltas_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        with staging(namespace.spark) as stage:
            batch_totals_df = stage.keep(
                exclude_erased_customers(namespace, totals.sum_deltas(batch_df))
            )
            existing_df = totals_table.read_matching(
                batch_totals_df.select(totals.CUSTOMER_KEY)
            )
            is_replay = totals_table.label == label
            updated_df = stage.keep(
                existing_df
                if is_replay
                else totals.settled(totals.sum_deltas(existing_df, batch_totals_df))
            )
            upsert_totals = partial(
                totals_table.merge, updated_df, totals.CUSTOMER_KEY, label=label
            )
            run_concurrently(
                namespace.spark,
                [
                    upsert_totals,
                    partial(
                        output_table.merge, to_output(updated_df), totals.CUSTOMER_KEY
                    ),
                ],
            )

    return start(namespace, name, deltas_df, process_batch, every)
