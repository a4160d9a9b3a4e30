"""Queries that apply the dataset's change logs to the layers."""

from __future__ import annotations

import math
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from shopvoice.functions.dates import truncate_to_day
from shopvoice.functions.lexicon import ENGLISH_LEXICON
from shopvoice.operators import customers
from shopvoice.operators.changes import (
    ORDER_KEY,
    apply_changes,
    get_latest_changes,
    split_into_time_batches,
)
from shopvoice.operators.enrichment import WordListEnricher, with_sentiment
from shopvoice.plans import layers
from shopvoice.plans.incremental import (
    apply_change_batch,
    estimate_merge_footprints,
    read_current,
)
from shopvoice.plans.relabelling import migrate_lexicon
from shopvoice.queries.common import create_dataset_namespace, build_word_list_enricher
from shopvoice.schemas import BRONZE_ORDERS, BRONZE_REVIEWS, ENRICHED, GOLD
from shopvoice.sources.dataset import Dataset
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.scratch import materialize

NUM_ORDER_BATCHES = 3
NUM_DEFERRED_BATCHES = 2


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order change log into bronze in batches and return the stored orders."""
    dataset = Dataset(spark, data_dir)
    namespace = create_dataset_namespace(dataset, "orders_upsert", BRONZE_ORDERS)
    for batch in split_into_time_batches(
        dataset.read("order_changes"), NUM_ORDER_BATCHES
    ):
        apply_change_batch(namespace, order_changes=batch)
    return namespace.read(BRONZE_ORDERS)


def order_merge_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of the orders table each day's changes would rewrite, to help choose a merge frequency."""
    dataset = Dataset(spark, data_dir)
    table = Namespace.scratch(spark, "merge_footprints").table(BRONZE_ORDERS)
    table.replace(dataset.files(BRONZE_ORDERS), keys=ORDER_KEY)
    return estimate_merge_footprints(
        table, dataset.read("order_changes"), truncate_to_day("changed_at")
    ).withColumnRenamed("batch", "day")


def reviews_enriched_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the review change log and return the enriched reviews. Only changed texts are re-enriched."""
    dataset = Dataset(spark, data_dir)
    namespace = create_dataset_namespace(dataset, "enriched_upsert", BRONZE_REVIEWS)
    enrich = build_word_list_enricher(dataset)
    layers.build_enriched(namespace, enrich)
    apply_change_batch(
        namespace, review_changes=dataset.read("review_changes"), enrich=enrich
    )
    return namespace.read(ENRICHED)


def customer_analytics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change logs as signed deltas to each customer's totals and return the stored gold table."""
    dataset = Dataset(spark, data_dir)
    namespace = create_dataset_namespace(
        dataset, "incremental_gold", BRONZE_ORDERS, BRONZE_REVIEWS
    )
    enrich = build_word_list_enricher(dataset)
    layers.build_silver(namespace)
    layers.build_enriched(namespace, enrich)
    layers.build_gold(namespace)
    apply_change_batch(
        namespace, dataset.read("order_changes"), dataset.read("review_changes"), enrich
    )
    return namespace.read(GOLD)


def customer_analytics_deferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change logs in batches without rewriting silver or gold; return gold with deltas merged on read."""
    dataset = Dataset(spark, data_dir)
    namespace = create_dataset_namespace(
        dataset, "deferred_gold", BRONZE_ORDERS, BRONZE_REVIEWS
    )
    enrich = build_word_list_enricher(dataset)
    layers.build_silver(namespace)
    layers.build_enriched(namespace, enrich)
    layers.build_gold(namespace)
    batched_logs = (
        split_into_time_batches(dataset.read(name), NUM_DEFERRED_BATCHES)
        for name in ("order_changes", "review_changes")
    )
    for order_batch, review_batch in zip_longest(*batched_logs):
        apply_change_batch(
            namespace, order_batch, review_batch, enrich, backlog_share=math.inf
        )
    return read_current(namespace, GOLD)


def customer_analytics_relabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate from the built-in lexicon to the dataset's without a full refresh and return the stored gold table."""
    dataset = Dataset(spark, data_dir)
    namespace = create_dataset_namespace(
        dataset, "relabelled_gold", BRONZE_ORDERS, BRONZE_REVIEWS
    )
    layers.build_silver(namespace)
    layers.build_enriched(namespace, WordListEnricher(ENGLISH_LEXICON))
    layers.build_gold(namespace)
    migrate_lexicon(namespace, ENGLISH_LEXICON, build_word_list_enricher(dataset))
    return namespace.read(GOLD)


def customer_analytics_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose gold row differs after the change logs, flagging those who newly need outreach."""
    dataset = Dataset(spark, data_dir)
    lexicon = dataset.lexicon(cues=False)
    orders = dataset.orders()
    reviews = materialize(
        with_sentiment(dataset.reviews(), lexicon).select(
            "order_id", "customer_id", "sentiment"
        )
    )
    new_orders = apply_changes(
        orders, get_latest_changes(dataset.read("order_changes"))
    )
    new_reviews = apply_changes(
        reviews,
        with_sentiment(get_latest_changes(dataset.read("review_changes")), lexicon),
    )
    old_gold = customers.customer_analytics(customers.customer_summary(orders), reviews)
    new_gold = customers.customer_analytics(
        customers.customer_summary(new_orders), new_reviews
    )
    return customers.analytics_diff(old_gold, new_gold)
