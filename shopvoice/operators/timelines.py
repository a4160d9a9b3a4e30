"""Time-based analysis of orders and reviews: review lag, retention, repurchases and complaint episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    first,
    lit,
    months_between,
    percentile,
    sequence,
    when,
)

from shopvoice.functions import money
from shopvoice.functions.dates import (
    MICROS_PER_DAY,
    truncate_to_day,
    days_interval,
    interval_to_micros,
    truncate_to_month,
    period_index,
)
from shopvoice.functions.expressions import safe_divide
from shopvoice.operators.enrichment import has_text, is_negative
from shopvoice.operators.joins import repeat_rows, union_by_name
from shopvoice.operators.quality import REVIEW_LAG_DAYS
from shopvoice.sources.scratch import materialize

EPISODE_GAP_DAYS = 7


def review_lag_profile(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the review rate of distinct orders and the median days to first review, per order month."""
    flagged_reviews = reviews.select("order_id", "review_date", lit(1).alias("review"))
    first_dates = (
        union_by_name(orders.select("order_id", "order_date"), flagged_reviews)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("ordered"),
            F.min("review_date").alias("first"),
            F.max("review").alias("review"),
        )
    )
    lag_counts = (
        first_dates.dropna(subset="ordered")
        .groupBy(
            truncate_to_month("ordered").alias("order_month"),
            datediff(truncate_to_day("first"), truncate_to_day("ordered")).alias("lag"),
        )
        .agg(count("*").alias("orders"), count("review").alias("reviewed"))
    )
    return lag_counts.groupBy("order_month").agg(
        F.sum("orders").alias("order_count"),
        F.sum("reviewed").alias("reviewed_count"),
        safe_divide(F.sum("reviewed"), F.sum("orders")).alias("review_rate"),
        percentile("lag", 0.5, col("orders")).alias("median_lag_days"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month.

    Orders are pre-aggregated by customer and month, so each customer's window partition has one row per month.
    """
    monthly_spend = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum(money.to_cents("amount")).alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    cohort_groups = monthly_spend.groupBy(
        "cohort_month", months_since.alias("months_since")
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_groups.agg(
        count("*").alias("active_customers"), F.sum("cents").alias("cents")
    ).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        money.from_cents("cents").alias("revenue"),
    )


def repurchase_after_review(
    orders: DataFrame, enriched: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute the repurchase rate and mean days to the next order, per review month and sentiment.

    The next order is looked up within the review's day, then among the first orders of later days. This
    partitions a high-volume customer's rows by day to limit skew and avoids joining reviews to individual orders.
    """
    events = materialize(
        union_by_name(
            orders.select(
                "customer_id",
                col("order_date").alias("at"),
                col("order_date").alias("ordered"),
            ),
            enriched.filter(has_text()).select(
                "customer_id", col("review_date").alias("at"), "sentiment"
            ),
        )
        .dropna(subset=["customer_id", "at"])
        .groupBy("customer_id", "at", "ordered", "sentiment")
        .agg(count("*").alias("reviews"))
        .withColumn("day", truncate_to_day("at"))
    )

    def next_order_time(*partition_cols: str, order_by: list[Column]) -> Column:
        later_events_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min("ordered").over(later_events_window)

    # Sort newest first. Reviews sort before orders on ties, so an order with the same timestamp is not a repurchase.
    next_same_day_order = next_order_time(
        "customer_id", "day", order_by=[desc("at"), asc_nulls_first("ordered")]
    )
    later_day_orders = (
        events.groupBy("customer_id", "day")
        .agg(F.min("ordered").alias("ordered"))
        .select(
            "customer_id",
            "day",
            next_order_time("customer_id", order_by=[desc("day")]).alias("later_day"),
        )
    )
    time_to_next_order = coalesce("same_day", "later_day") - col("at")
    gaps = (
        events.withColumn("same_day", next_same_day_order)
        .filter(col("ordered").isNull())
        .join(later_day_orders, ["customer_id", "day"])
        .withColumn(
            "gap_days",
            when(
                time_to_next_order <= days_interval(within_days),
                interval_to_micros(time_to_next_order) / MICROS_PER_DAY,
            ),
        )
    )
    repurchase_count = coalesce(
        F.sum(when(col("gap_days").isNotNull(), col("reviews"))), lit(0)
    )
    return gaps.groupBy(truncate_to_month("at").alias("review_month"), "sentiment").agg(
        F.sum("reviews").alias("review_count"),
        repurchase_count.alias("repurchase_count"),
        safe_divide(repurchase_count, F.sum("reviews")).alias("repurchase_rate"),
        safe_divide(F.sum(col("gap_days") * col("reviews")), repurchase_count).alias(
            "mean_days"
        ),
    )


def join_orders_with_reviews(
    orders: DataFrame, enriched: DataFrame, lag_days: tuple[int, int] = REVIEW_LAG_DAYS
) -> DataFrame:
    """Left join each order row to the reviews with the same order id that follow within ``lag_days``.

    Duplicates are collapsed before the join and expanded afterwards, and the range join is bucketed by time
    period, so the cost of a hot order id stays roughly proportional to its output size.
    """
    min_lag, max_lag = lag_days
    period_days = max(max_lag - min_lag, 1)
    order_counts = (
        orders.dropna(subset=["order_id", "order_date"])
        .groupBy("order_id", "customer_id", "order_date")
        .count()
    )
    review_counts = (
        enriched.dropna(subset=["order_id", "review_date"])
        .groupBy(col("order_id").alias("reviewed_id"), "review_date", "sentiment")
        .agg(count("*").alias("reviews"))
    )
    candidate_periods = sequence(
        *(
            period_index(col("review_date") - days_interval(lag), period_days)
            for lag in (max_lag, min_lag)
        )
    )
    joined = order_counts.join(
        review_counts.withColumn("period", explode(candidate_periods)),
        (col("order_id") == col("reviewed_id"))
        & (period_index("order_date", period_days) == col("period"))
        & col("review_date").between(
            col("order_date") + days_interval(min_lag),
            col("order_date") + days_interval(max_lag),
        ),
        "left",
    )
    copies = (col("count") * coalesce("reviews", lit(1))).alias("copies")
    pair_counts = joined.select(
        "order_id", "customer_id", "order_date", "review_date", "sentiment", copies
    )
    return repeat_rows(pair_counts, "copies")


def build_daily_episodes(enriched: DataFrame) -> DataFrame:
    """Aggregate negative reviews into one episode per customer and day, as input to :func:`merge_episodes`."""
    return (
        enriched.filter(is_negative())
        .dropna(subset=["customer_id", "review_date"])
        .groupBy("customer_id", truncate_to_day("review_date").alias("day"))
        .agg(
            F.min("review_date").alias("first_review_at"),
            F.max("review_date").alias("last_review_at"),
            count("*").alias("negative_review_count"),
        )
        .drop("day")
    )


def merge_episodes(episodes: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Sessionize each customer's episodes, merging those at most ``gap_days`` apart."""
    if gap_days < 1:
        raise ValueError("episodes are at least one day apart")
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_review_at", "last_review_at"
    )
    merge_cutoff = F.max("last_review_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + days_interval(gap_days)
    return (
        episodes.withColumn(
            "starts",
            (col("first_review_at") > merge_cutoff).eqNullSafe(True).cast("int"),
        )
        .withColumn("episode", F.sum("starts").over(customer_window))
        .groupBy("customer_id", "episode")
        .agg(
            F.min("first_review_at").alias("first_review_at"),
            F.max("last_review_at").alias("last_review_at"),
            F.sum("negative_review_count").alias("negative_review_count"),
        )
        .drop("episode")
    )
