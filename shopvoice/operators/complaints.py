"""Complaint analytics by product, category, week and term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    lit,
    struct,
    unix_date,
    when,
)

from shopvoice.functions import money
from shopvoice.functions.dates import truncate_to_week
from shopvoice.functions.expressions import select_option, safe_divide
from shopvoice.functions.lexicon import Lexicon
from shopvoice.functions.text import tokens
from shopvoice.operators.enrichment import (
    has_text,
    is_negative,
    sentiment_count_aggregates,
)
from shopvoice.operators.ranks import top_n_per_group
from shopvoice.schemas import SENTIMENTS


def review_count_aggregates() -> list[Column]:
    """Return the ``review_count`` and ``negative_count`` aggregate expressions."""
    return [
        count("*").alias("review_count"),
        count_if(is_negative()).alias("negative_count"),
    ]


def product_analytics(orders: DataFrame, enriched: DataFrame) -> DataFrame:
    """Build the gold product table: orders, revenue, reviews, negative share and top complaint category."""
    sales = orders.groupBy("product").agg(
        count("order_id").alias("total_orders"), money.total("amount").alias("revenue")
    )
    complaint_sort_key = when(
        col("negative_count") > 0, struct(-col("negative_count"), "category")
    )
    review_stats = (
        enriched.filter(has_text())
        .groupBy("product", "category")
        .agg(*review_count_aggregates())
        .groupBy("product")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("negative_count").alias("negative_count"),
            safe_divide(F.sum("negative_count"), F.sum("review_count")).alias(
                "negative_share"
            ),
            F.min(complaint_sort_key)["category"].alias("top_complaint"),
        )
    )
    return sales.join(review_stats, "product", "left").fillna(
        0, ["review_count", "negative_count"]
    )


def complaint_rollup(enriched: DataFrame) -> DataFrame:
    """Count sentiments by product and category, with subtotals for each and a grand total."""
    counts = (
        enriched.filter(has_text())
        .groupBy("product", "category")
        .agg(*sentiment_count_aggregates())
    )
    count_columns = [f"{label}_count" for label in SENTIMENTS]
    level = select_option(
        ["product_category", "product", "category", "total"], grouping_id() + 1
    )
    totals = counts.cube("product", "category").agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in count_columns)
    )
    return totals.select("level", "product", "category", *count_columns)


def sentiment_trend(enriched: DataFrame, moving_weeks: int = 4) -> DataFrame:
    """Compute each category's negative share per week and over the trailing ``moving_weeks`` calendar weeks."""
    window = _trailing_weeks_window("category", moving_weeks - 1, 0)
    return _aggregate_by_week(enriched, "category").withColumns(
        {
            "negative_share": safe_divide("negative_count", "review_count"),
            "moving_share": safe_divide(
                F.sum("negative_count").over(window), F.sum("review_count").over(window)
            ),
        }
    )


def complaint_spikes(
    enriched: DataFrame,
    base_weeks: int = 4,
    factor: int = 2,
    min_negatives: int = 5,
    min_base_reviews: int = 10,
) -> DataFrame:
    """Flag weeks in which a product's negative share is at least ``factor`` times its trailing baseline.

    ``min_negatives`` and ``min_base_reviews`` prevent small samples from being flagged.
    """
    baseline_window = _trailing_weeks_window("product", base_weeks, 1)
    weekly_counts = _aggregate_by_week(
        enriched.filter(col("product").isNotNull()), "product"
    ).withColumns(
        {
            "base_reviews": coalesce(
                F.sum("review_count").over(baseline_window), lit(0)
            ),
            "base_negatives": coalesce(
                F.sum("negative_count").over(baseline_window), lit(0)
            ),
        }
    )

    def to_decimal(name: str) -> Column:
        return col(name).cast("decimal(18,0)")

    meets_threshold = to_decimal("negative_count") * to_decimal(
        "base_reviews"
    ) >= to_decimal("base_negatives") * factor * to_decimal("review_count")
    has_min_volume = (col("negative_count") >= min_negatives) & (
        col("base_reviews") >= min_base_reviews
    )
    return weekly_counts.withColumn("is_spike", has_min_volume & meets_threshold)


def complaint_terms(
    enriched: DataFrame, lexicon: Lexicon, min_reviews: int = 5, limit: int = 20
) -> DataFrame:
    """Return the terms most associated with negative reviews per category, excluding known sentiment words.

    These terms are candidates for extending the sentiment lexicon.
    """
    terms = (
        enriched.select("category", is_negative().alias("negative"), "review_text")
        .select(
            "category",
            "negative",
            explode(array_distinct(tokens("review_text"))).alias("term"),
        )
        .filter(~col("term").isin(lexicon.sentiment_words))
        .groupBy("category", "term")
        .agg(
            count_if("negative").alias("negative_reviews"),
            count_if(~col("negative")).alias("other_reviews"),
        )
        .filter(col("negative_reviews") >= min_reviews)
        .withColumn(
            "ratio", safe_divide(col("negative_reviews") + 1, col("other_reviews") + 1)
        )
    )
    return top_n_per_group(terms, ["category"], [desc("ratio"), "term"], limit)


def _aggregate_by_week(enriched: DataFrame, group_column: str) -> DataFrame:
    dated_reviews = enriched.filter(has_text() & col("review_date").isNotNull())
    return dated_reviews.groupBy(
        group_column, truncate_to_week("review_date").alias("week_start")
    ).agg(*review_count_aggregates())


def _trailing_weeks_window(
    partition_column: str, start_weeks_ago: int, end_weeks_ago: int
) -> WindowSpec:
    """Return a range window over calendar weeks, so weeks without reviews still count toward the frame."""
    return (
        Window.partitionBy(partition_column)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * start_weeks_ago, -7 * end_weeks_ago)
    )
