"""Streaming jobs, run on a micro-batch replay of the dataset until all input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvoice.plans import layers
from shopvoice.queries.common import (
    create_dataset_namespace,
    review_sentiments,
    build_word_list_enricher,
)
from shopvoice.schemas import BRONZE_ORDERS, BRONZE_REVIEWS, GOLD, SILVER
from shopvoice.sources.dataset import Dataset
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.tables import BATCH_COLUMN
from shopvoice.streaming import aggregates, complaints, ingest
from shopvoice.streaming.sources import replay_table


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV order lines exactly once, flagging late-arriving records."""
    dataset, namespace = _create_stream_context(spark, data_dir, "order_ingest")
    ingest.ingest_orders(namespace, _stream(dataset, "order_feed")).awaitTermination()
    return namespace.read(ingest.LANDED_ORDERS).drop(BATCH_COLUMN)


def stream_review_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, enrich and append JSON reviews as they arrive."""
    dataset, namespace = _create_stream_context(spark, data_dir, "review_enrichment")
    ingest.enrich_reviews(
        namespace, _stream(dataset, "review_feed"), build_word_list_enricher(dataset)
    ).awaitTermination()
    return namespace.read(ingest.LANDED_ENRICHED).drop(BATCH_COLUMN)


def stream_review_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, regardless of how late a duplicate arrives."""
    dataset, namespace = _create_stream_context(spark, data_dir, "review_dedupe")
    ingest.drop_redelivered_reviews(
        namespace, _stream(dataset, BRONZE_REVIEWS)
    ).awaitTermination()
    return namespace.read(ingest.DISTINCT_REVIEWS).drop(BATCH_COLUMN)


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver table as orders arrive."""
    dataset, namespace = _create_stream_context(spark, data_dir, "customer_summary")
    aggregates.maintain_summary(
        namespace, _stream(dataset, BRONZE_ORDERS)
    ).awaitTermination()
    return namespace.read(SILVER)


def stream_customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gold table as orders and reviews arrive."""
    dataset, namespace = _create_stream_context(spark, data_dir, "customer_analytics")
    aggregates.maintain_analytics(
        namespace, _stream(dataset, BRONZE_ORDERS), _stream_review_sentiments(dataset)
    ).awaitTermination()
    return namespace.read(GOLD)


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count and negative share per category over sliding seven-day windows."""
    dataset, namespace = _create_stream_context(spark, data_dir, "sentiment_windows")
    enriched_df = build_word_list_enricher(dataset)(_stream(dataset, BRONZE_REVIEWS))
    aggregates.maintain_sentiment_windows(namespace, enriched_df).awaitTermination()
    return namespace.read(aggregates.SENTIMENT_WINDOWS)


def stream_summary_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the silver table from a CDC stream of order updates and deletes."""
    dataset = Dataset(spark, data_dir)
    namespace = create_dataset_namespace(dataset, "stream_order_changes", BRONZE_ORDERS)
    layers.build_silver(namespace)
    aggregates.follow_order_changes(
        namespace, _stream(dataset, "order_changes")
    ).awaitTermination()
    return namespace.read(SILVER)


def stream_outreach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per customer when their second negative review arrives."""
    dataset, namespace = _create_stream_context(spark, data_dir, "outreach_alerts")
    complaints.raise_alerts(
        namespace, dataset.orders(), _stream_review_sentiments(dataset)
    ).awaitTermination()
    return namespace.read(complaints.ALERTS)


def stream_complaint_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's negative reviews into episodes with a maximum gap of seven days."""
    dataset, namespace = _create_stream_context(spark, data_dir, "complaint_episodes")
    complaints.maintain_episodes(
        namespace, _stream_review_sentiments(dataset)
    ).awaitTermination()
    return namespace.read(complaints.EPISODES)


def stream_order_review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order to the reviews that follow it within two weeks."""
    dataset, namespace = _create_stream_context(spark, data_dir, "order_review_join")
    id_columns = ["order_id", "customer_id"]
    orders_df = replay_table(
        spark, dataset.files(BRONZE_ORDERS).select([*id_columns, "order_date"])
    )
    reviews_df = replay_table(
        spark,
        dataset.files(BRONZE_REVIEWS).select(
            [*id_columns, "review_text", "review_date"]
        ),
    )
    complaints.pair_orders_with_reviews(
        namespace, orders_df, review_sentiments(dataset, reviews_df)
    ).awaitTermination()
    return namespace.read(complaints.ORDER_REVIEW_PAIRS)


def _create_stream_context(
    spark: SparkSession, data_dir: str, job_name: str
) -> tuple[Dataset, Namespace]:
    return Dataset(spark, data_dir), Namespace.scratch(spark, f"stream_{job_name}")


def _stream(dataset: Dataset, table: str) -> DataFrame:
    return replay_table(dataset.spark, dataset.files(table))


def _stream_review_sentiments(dataset: Dataset) -> DataFrame:
    return review_sentiments(dataset, _stream(dataset, BRONZE_REVIEWS))
