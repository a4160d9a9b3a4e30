"""Data quality checks on the inputs, layers and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvoice.operators import quality
from shopvoice.operators.joins import union_by_name
from shopvoice.plans import cleaning
from shopvoice.queries.common import (
    SENTIMENTS_TABLE,
    create_dataset_namespace,
    create_gold_namespace,
    build_word_list_enricher,
)
from shopvoice.schemas import BRONZE_ORDERS, BRONZE_REVIEWS
from shopvoice.sources.dataset import Dataset
from shopvoice.sources.feeds import parse_order_lines, parse_review_lines, read_lines


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that violate each data quality rule that downstream layers rely on."""
    dataset = Dataset(spark, data_dir)
    return quality.build_quality_report(
        dataset.orders(), dataset.read(BRONZE_REVIEWS), dataset.read("product_list")
    )


def customer_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the padded and lower-case customer id variants that split a customer's metrics across gold rows."""
    dataset = Dataset(spark, data_dir)
    return quality.find_customer_id_variants(
        dataset.orders(), dataset.read(BRONZE_REVIEWS)
    )


def orders_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the orders so that resent orders are not double-counted."""
    namespace = create_dataset_namespace(
        Dataset(spark, data_dir), "clean_orders", BRONZE_ORDERS
    )
    cleaning.clean_orders(namespace)
    return namespace.read(cleaning.CLEAN_ORDERS)


def review_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each review against the order it references; return valid and quarantined rows with their status."""
    namespace = create_dataset_namespace(
        Dataset(spark, data_dir), "check_reviews", BRONZE_ORDERS, BRONZE_REVIEWS
    )
    return union_by_name(
        *map(namespace.read, cleaning.validate_reviews(namespace))
    ).drop("review_text")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order counts, spend and review counts between bronze and the stored gold table."""
    return cleaning.reconcile_layers(
        create_gold_namespace(Dataset(spark, data_dir), "reconciliation"),
        SENTIMENTS_TABLE,
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment and category confusion matrices comparing lexicon predictions with human labels."""
    dataset = Dataset(spark, data_dir)
    return quality.label_agreement(
        dataset.review_labels(), build_word_list_enricher(dataset)
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, rejected and late-arriving lines in each feed file."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        quality.audit_feed(
            parse_order_lines(read_lines(spark, dataset.path("order_feed"))),
            "orders",
            "order_date",
        ),
        quality.audit_feed(
            parse_review_lines(read_lines(spark, dataset.path("review_feed"))),
            "reviews",
            "review_date",
        ),
    )
