"""Silver and gold customer tables and the analytics derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lead,
    least,
    lit,
    struct,
    when,
)

from shopvoice.functions import money
from shopvoice.functions.dates import (
    interval_to_micros,
    truncate_to_month,
    timestamp_literal,
)
from shopvoice.functions.expressions import safe_divide
from shopvoice.operators.enrichment import is_negative
from shopvoice.operators.joins import match, union_by_name
from shopvoice.operators.outreach import MIN_NEGATIVE_REVIEWS
from shopvoice.operators.ranks import median, nth_smallest, compute_value_positions

NUM_SCORE_BINS = 5

_CENTS_PER_BUCKET = 10_000
_ORDERS_PER_BUCKET = 10_000
_MICROS_PER_BUCKET = 600_000_000


def order_aggregates() -> list[Column]:
    """Return the silver-layer aggregate expressions. Duplicate rows are each counted."""
    return [
        count("order_id").alias("total_orders"),
        money.total("amount").alias("total_spend"),
        money.mean("amount").alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
    ]


def customer_summary(orders: DataFrame) -> DataFrame:
    """Build the silver table: orders, spend, average order value and last order date per customer ID, including null."""
    return orders.groupBy("customer_id").agg(*order_aggregates())


def customer_analytics(summary: DataFrame, enriched: DataFrame) -> DataFrame:
    """Build the gold table by adding total and negative review counts to each silver row.

    Reviews are aggregated first, so the join is one-to-one regardless of how many reviews a customer has.
    """
    review_counts = enriched.groupBy("customer_id").agg(
        count("order_id").alias("review_count"),
        count_if(is_negative()).alias("negative_review_count"),
    )
    return summary.join(review_counts, "customer_id", "left").fillna(
        0, ["review_count", "negative_review_count"]
    )


def analytics_diff(
    old: DataFrame, new: DataFrame, min_negative: int = MIN_NEGATIVE_REVIEWS
) -> DataFrame:
    """Return customers whose gold row was added, removed or changed, flagging those who newly reach ``min_negative``."""

    def pack_measures(gold: DataFrame, alias: str) -> DataFrame:
        measures = [column for column in old.columns if column != "customer_id"]
        return gold.select("customer_id", struct(*measures).alias(alias))

    before, after = col("old"), col("new")

    def is_unhappy(row: Column) -> Column:
        return (row["negative_review_count"] >= min_negative).eqNullSafe(True)

    return (
        match(
            pack_measures(old, "old"),
            pack_measures(new, "new"),
            ["customer_id"],
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .select(
            "customer_id",
            when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            before["total_spend"].alias("old_spend"),
            after["total_spend"].alias("new_spend"),
            before["negative_review_count"].alias("old_negatives"),
            after["negative_review_count"].alias("new_negatives"),
            (is_unhappy(after) & ~is_unhappy(before)).alias("newly_unhappy"),
        )
    )


def analytics_history(orders: DataFrame, enriched: DataFrame) -> DataFrame:
    """Compute each customer's cumulative gold metrics for every active month, starting from their first order.

    The window functions run over monthly aggregates rather than individual orders.
    """
    events = union_by_name(
        orders.select(
            "customer_id",
            truncate_to_month("order_date").alias("valid_from"),
            "order_id",
            "amount",
        ).withColumn("is_order", lit(True)),
        enriched.select(
            "customer_id",
            truncate_to_month("review_date").alias("valid_from"),
            col("order_id").alias("reviewed"),
            "sentiment",
        ),
    )
    monthly_totals = (
        events.dropna(subset=["customer_id", "valid_from"])
        .groupBy("customer_id", "valid_from")
        .agg(
            count("is_order").alias("order_rows"),
            count("order_id").alias("total_orders"),
            F.sum(money.to_cents("amount")).alias("cents"),
            count("reviewed").alias("review_count"),
            count_if(is_negative()).alias("negative_review_count"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")

    def cumulative_sum(name: str) -> Column:
        return (
            F.sum(name)
            .over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            .alias(name)
        )

    running_totals = monthly_totals.select(
        "customer_id",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        cumulative_sum("total_orders"),
        money.from_cents(cumulative_sum("cents")).alias("total_spend"),
        cumulative_sum("review_count"),
        cumulative_sum("negative_review_count"),
        cumulative_sum("order_rows"),
    )
    return running_totals.filter(col("order_rows") > 0).drop("order_rows")


def value_scores(gold: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 by each customer's recency, frequency and spend quintiles.

    Ties get the same score. The twelve exact quintile cutoffs are computed first and then compared
    with each row, which avoids a global sort of customers. ``gold`` is read twice.
    """
    valid_customers = gold.dropna(
        subset=["customer_id", "total_spend", "last_order_date"]
    )
    measures = {
        "recency": interval_to_micros(
            col("last_order_date") - timestamp_literal("1970-01-01")
        ),
        "frequency": col("total_orders"),
        "spend": money.to_cents("total_spend"),
    }
    measure = col("measure")
    bucket_width = (
        when(measure == "recency", _MICROS_PER_BUCKET)
        .when(measure == "spend", _CENTS_PER_BUCKET)
        .otherwise(_ORDERS_PER_BUCKET)
    )
    value_counts = (
        valid_customers.select(*(value.alias(name) for name, value in measures.items()))
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .agg(count("*").alias("rows"))
    )
    cutoff_exprs = [
        nth_smallest(
            call_function(
                "div",
                col("group_rows") * quintile + NUM_SCORE_BINS - 1,
                lit(NUM_SCORE_BINS),
            )
        )
        for quintile in range(1, NUM_SCORE_BINS)
    ]
    cutoffs = dict(
        compute_value_positions(value_counts, "measure", bucket_width)
        .groupBy("measure")
        .agg(array(*cutoff_exprs))
        .collect()
    )
    scores = [
        sum(
            ((value > cutoff).cast("int") for cutoff in cutoffs.get(name, ())), lit(1)
        ).alias(f"{name}_score")
        for name, value in measures.items()
    ]
    return valid_customers.select("customer_id", *scores, "negative_review_count")


def spend_at_risk(gold: DataFrame, top_band: int = 5) -> DataFrame:
    """Aggregate customers and spend by negative review count, capped at ``top_band``.

    ``gold`` is read more than once.
    """
    band = least("negative_review_count", lit(top_band)).cast("int").alias("band")
    value_counts = (
        gold.filter(col("customer_id").isNotNull())
        .groupBy(band, money.to_cents("total_spend").alias("value"))
        .agg(count("*").alias("rows"))
    )
    medians = (
        compute_value_positions(
            value_counts.filter(col("value").isNotNull()), "band", _CENTS_PER_BUCKET
        )
        .groupBy("band")
        .agg(money.from_cents(median()).alias("median_spend"))
    )
    totals = value_counts.groupBy("band").agg(
        F.sum("rows").alias("customer_count"),
        coalesce(F.sum(col("value") * col("rows")), lit(0)).alias("cents"),
    )
    # An unpartitioned window is safe here because the input has only one row per band.
    global_window = Window.partitionBy()
    return totals.join(medians, "band", "left").select(
        "band",
        "customer_count",
        money.from_cents("cents").alias("total_spend"),
        safe_divide("cents", F.sum("cents").over(global_window)).alias("spend_share"),
        "median_spend",
    )
