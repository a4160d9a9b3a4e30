"""Approximate reports based on sketches and samples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopvoice.operators import estimates
from shopvoice.queries.common import build_enriched_reviews, review_sentiments
from shopvoice.schemas import BRONZE_REVIEWS
from shopvoice.sources.dataset import Dataset
from shopvoice.sources.namespace import Namespace

REACH_SKETCHES = "customer_reach_sketches"


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product, by month and overall, from stored monthly sketches."""
    sketch_table = Namespace.scratch(spark, "customer_reach").table(REACH_SKETCHES)
    sketch_table.replace(
        estimates.build_reach_sketches(Dataset(spark, data_dir).orders())
    )
    return estimates.customer_reach(sketch_table.read())


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per product."""
    return estimates.order_quantiles(Dataset(spark, data_dir).orders())


def approx_top_complainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers with at least 0.5% of all negative reviews, without a full per-customer aggregation."""
    return estimates.top_complainers(review_sentiments(Dataset(spark, data_dir)))


def approx_negative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly share of negative reviews by labelling only a 10% sample."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_negative_share(
        dataset.read(BRONZE_REVIEWS), partial(review_sentiments, dataset)
    )


def review_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 reviews per sentiment and category for manual label checks."""
    return estimates.spot_check(build_enriched_reviews(Dataset(spark, data_dir)))
