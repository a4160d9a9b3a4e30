"""Queries that build the bronze, silver and gold layers, individually or in a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopvoice.functions.text import format_padded_id
from shopvoice.operators import customers
from shopvoice.operators.joins import union_by_name
from shopvoice.operators.quality import profile_columns
from shopvoice.plans import layers, refresh
from shopvoice.plans.ingest import ORDER_FEED, REVIEW_FEED, ingest
from shopvoice.queries.common import (
    create_dataset_namespace,
    create_gold_namespace,
    build_word_list_enricher,
)
from shopvoice.schemas import (
    BRONZE_ORDERS,
    BRONZE_REVIEWS,
    DRAFTS,
    ENRICHED,
    GOLD,
    SILVER,
)
from shopvoice.sources import synthetic
from shopvoice.sources.conform import map_orders
from shopvoice.sources.dataset import Dataset
from shopvoice.sources.namespace import Namespace

REVENUE_BY_PRODUCT = f"""
    SELECT product, count(order_id) AS order_count, sum(CAST(rint(amount * 100) AS BIGINT)) / 100D AS revenue
    FROM {BRONZE_ORDERS}
    GROUP BY product
"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer and return gold, with ``picked`` flagging the customers who have an email draft."""
    dataset = Dataset(spark, data_dir)
    namespace = Namespace.scratch(spark, "full_refresh")
    refresh.full_refresh(
        namespace,
        *_read_raw_inputs(dataset),
        refresh.RefreshOptions(build_word_list_enricher(dataset)),
    )
    customers_with_drafts = namespace.read(DRAFTS).select(
        "customer_id", lit(True).alias("picked")
    )
    return (
        namespace.read(GOLD)
        .join(customers_with_drafts, "customer_id", "left")
        .fillna(False, ["picked"])
    )


def demo_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from synthetic orders, matching the dataset's order count, and return gold."""
    dataset = Dataset(spark, data_dir)
    namespace = Namespace.scratch(spark, "demo_refresh")
    refresh.demo_refresh(
        namespace,
        size=dataset.orders().count(),
        options=refresh.RefreshOptions(build_word_list_enricher(dataset)),
        products=dataset.products(),
        templates=dataset.review_templates(),
    )
    return namespace.read(GOLD)


def refresh_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the raw CSV and JSON feeds and return gold."""
    dataset = Dataset(spark, data_dir)
    namespace = Namespace.scratch(spark, "refresh_from_files")
    options = refresh.RefreshOptions(build_word_list_enricher(dataset))
    refresh.refresh_from_files(
        namespace, dataset.path("order_feed"), dataset.path("review_feed"), options
    )
    return namespace.read(GOLD)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze twice, overwriting the first load, and profile each stored column."""
    dataset = Dataset(spark, data_dir)
    namespace = Namespace.scratch(spark, "bronze_load")
    orders, reviews = _read_raw_inputs(dataset)
    layers.load_bronze(namespace, orders, reviews)
    written_tables = layers.load_bronze(namespace, orders, reviews)
    return union_by_name(
        *(profile_columns(namespace.read(name), name) for name in written_tables)
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver: order count, total spend, average order value and last order date per customer."""
    namespace = create_dataset_namespace(
        Dataset(spark, data_dir), "customer_summary", BRONZE_ORDERS
    )
    layers.build_silver(namespace)
    return namespace.read(SILVER)


def reviews_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every review with a sentiment, a category and a one-line summary."""
    dataset = Dataset(spark, data_dir)
    namespace = create_dataset_namespace(dataset, "reviews_enriched", BRONZE_REVIEWS)
    layers.build_enriched(namespace, build_word_list_enricher(dataset))
    return namespace.read(ENRICHED)


def customer_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold: each customer's summary with their total and negative review counts."""
    return create_gold_namespace(Dataset(spark, data_dir), "customer_analytics").read(
        GOLD
    )


def customer_summary_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver from an external orders table with different column names and numeric keys."""
    column_mapping = {
        "order_id": "o_orderkey",
        "customer_id": format_padded_id("CUST", "o_custkey", 4),
        "order_date": "o_orderdate",
        "amount": "o_totalprice",
    }
    return customers.customer_summary(
        map_orders(Dataset(spark, data_dir).read_as_found("orders"), column_mapping)
    )


def replace_table_from_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the orders table with the result of a SQL query on that same table, and read it back by name."""
    namespace = create_dataset_namespace(
        Dataset(spark, data_dir), "replace_from_query", BRONZE_ORDERS
    )
    namespace.replace_from_query(BRONZE_ORDERS, REVENUE_BY_PRODUCT)
    return spark.table(namespace.table(BRONZE_ORDERS).name)


def ingest_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV order feed, quarantining malformed lines, and return the bronze orders."""
    namespace = Namespace.scratch(spark, "ingest_orders")
    ingest(namespace, ORDER_FEED, Dataset(spark, data_dir).path("order_feed"))
    return namespace.read(BRONZE_ORDERS)


def ingest_reviews_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON review feed, quarantining malformed lines, and return the bronze reviews."""
    namespace = Namespace.scratch(spark, "ingest_reviews")
    ingest(namespace, REVIEW_FEED, Dataset(spark, data_dir).path("review_feed"))
    return namespace.read(BRONZE_REVIEWS)


def synthetic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic synthetic orders from the dataset's product list, matching its order count."""
    dataset = Dataset(spark, data_dir)
    return synthetic.generate_orders(
        spark, dataset.orders().count(), dataset.products()
    )


def synthetic_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic synthetic reviews from the dataset's templates for about 60% of its orders."""
    dataset = Dataset(spark, data_dir)
    return synthetic.generate_reviews(dataset.orders(), dataset.review_templates())


def _read_raw_inputs(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    return dataset.read_as_found(BRONZE_ORDERS), dataset.read_as_found(BRONZE_REVIEWS)
