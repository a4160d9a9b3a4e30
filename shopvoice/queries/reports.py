"""Exact (non-approximate) reports on customers, products and complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvoice.operators import complaints, customers, timelines
from shopvoice.operators.enrichment import WordListEnricher
from shopvoice.queries.common import (
    build_enriched_reviews,
    compute_gold,
    review_sentiments,
)
from shopvoice.schemas import BRONZE_REVIEWS
from shopvoice.sources.dataset import Dataset
from shopvoice.sources.scratch import materialize


def customer_analytics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly snapshots of each customer's gold metrics, with validity ranges (SCD Type 2)."""
    dataset = Dataset(spark, data_dir)
    return customers.analytics_history(dataset.orders(), review_sentiments(dataset))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and spend (RFM) scores from 1 to 5 and negative review count."""
    return customers.value_scores(materialize(compute_gold(Dataset(spark, data_dir))))


def spend_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer spend, bucketed by number of negative reviews."""
    spend_df = compute_gold(Dataset(spark, data_dir)).select(
        "customer_id", "total_spend", "negative_review_count"
    )
    return customers.spend_at_risk(materialize(spend_df))


def product_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, review count, negative share and top complaint category per product."""
    dataset = Dataset(spark, data_dir)
    return complaints.product_analytics(
        dataset.orders(), build_enriched_reviews(dataset)
    )


def complaint_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review sentiment by product and category, with subtotals and a grand total."""
    return complaints.complaint_rollup(build_enriched_reviews(Dataset(spark, data_dir)))


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly and four-week rolling share of negative reviews per category."""
    return complaints.sentiment_trend(build_enriched_reviews(Dataset(spark, data_dir)))


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which a product's share of negative reviews spikes, e.g. because of a defective batch."""
    return complaints.complaint_spikes(review_sentiments(Dataset(spark, data_dir)))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the terms most associated with negative reviews per category, excluding sentiment lexicon words."""
    dataset = Dataset(spark, data_dir)
    lexicon = dataset.lexicon()
    return complaints.complaint_terms(
        WordListEnricher(lexicon)(dataset.reviews()), lexicon
    )


def repurchase_after_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repurchase rate within 30 days of a positive, neutral or negative review."""
    dataset = Dataset(spark, data_dir)
    return timelines.repurchase_after_review(
        dataset.orders(), review_sentiments(dataset)
    )


def review_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review rate and median order-to-review lag per order month."""
    dataset = Dataset(spark, data_dir)
    return timelines.review_lag_profile(dataset.orders(), dataset.read(BRONZE_REVIEWS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    return timelines.cohort_retention(Dataset(spark, data_dir).orders())
