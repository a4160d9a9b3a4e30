"""Data quality checks for the stored layers and model labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    exists,
    flatten,
    greatest,
    inline,
    lit,
    struct,
    upper,
    when,
)

from shopvoice.functions import money
from shopvoice.functions.dates import days_interval, period_index, timestamp_literal
from shopvoice.functions.expressions import safe_divide
from shopvoice.functions.text import is_blank
from shopvoice.operators.enrichment import Enricher, has_text, is_negative
from shopvoice.operators.joins import join_lookup, match, union_by_name
from shopvoice.schemas import BRONZE_ORDERS, BRONZE_REVIEWS, ORDERS, REVIEWS
from shopvoice.sources.feeds import is_accepted, is_late

# Constraints that downstream layers expect the bronze tables to satisfy.
CUSTOMER_ID_PATTERN = r"\ACUST[0-9]{4,}\z"
AMOUNT_RANGE = (15, 250)
MIN_ORDER_DATE = "2026-01-01"
REVIEW_LAG_DAYS = (1, 14)

STATUS_OK = "ok"

_ORDER_JOIN_KEYS = ["order_id", "customer_id", "product"]


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute the row count, null count and exact distinct count for each column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for name in df.columns
    ]
    summary = df.agg(array(*column_stats).alias("columns"))
    return summary.select(lit(table_name).alias("table_name"), inline("columns"))


def build_quality_report(
    orders: DataFrame, reviews: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count the bronze rows that violate each rule.

    A row may violate several rules. Values are checked without trimming or case normalization.
    """
    order_rules = {
        "amount_out_of_range": ~col("amount").between(*AMOUNT_RANGE),
        "date_too_early": col("order_date") < timestamp_literal(MIN_ORDER_DATE),
    }
    return union_by_name(
        _count_rule_violations(
            orders.select(ORDERS.names), catalogue, BRONZE_ORDERS, order_rules
        ),
        _count_rule_violations(
            reviews.select(REVIEWS.names),
            catalogue,
            BRONZE_REVIEWS,
            {"blank_text": is_blank("review_text")},
        ),
    )


def _count_rule_violations(
    df: DataFrame,
    catalogue: DataFrame,
    table_name: str,
    table_rules: Mapping[str, Column],
) -> DataFrame:
    rules = {
        "null_value": greatest(*(col(name).isNull() for name in df.columns)),
        "bad_customer_id": ~col("customer_id").rlike(CUSTOMER_ID_PATTERN),
        "unknown_product": col("product").isNotNull() & col("listed").isNull(),
        **table_rules,
    }
    known_products = catalogue.select("product", lit(True).alias("listed")).distinct()
    violation_counts = match(df, known_products, ["product"]).agg(
        count("*").alias("total_rows"),
        *(count_if(rule).alias(name) for name, rule in rules.items()),
    )
    duplicate_counts = (
        df.groupBy("order_id")
        .agg(count("order_id").alias("copies"))
        .agg(F.sum(when(col("copies") > 1, col("copies"))).alias("repeated_order_id"))
    )
    rule_names = [*rules, "repeated_order_id"]
    all_counts = union_by_name(violation_counts, duplicate_counts)
    totals = all_counts.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in all_counts.columns)
    )
    per_rule = totals.unpivot("total_rows", rule_names, "rule", "failing_rows")
    return per_rule.select(
        lit(table_name).alias("table_name"), "rule", "total_rows", "failing_rows"
    )


def find_customer_id_variants(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find customer ids that are valid only after trimming and upper-casing, with their row counts and spend.

    Gold treats each variant as a separate customer. ``meant_id_has_orders`` indicates whether the normalized id
    appears in ``orders``.
    """
    per_id = (
        union_by_name(
            orders.select("customer_id", "amount", lit(True).alias("is_order")),
            reviews.select("customer_id", lit(True).alias("is_review")),
        )
        .groupBy("customer_id")
        .agg(
            count("is_order").alias("order_rows"),
            money.total("amount").alias("total_spend"),
            count("is_review").alias("review_rows"),
        )
    )
    normalized_id = upper(btrim("customer_id", lit(" \t\r\n\u00a0")))
    variants = per_id.select(
        "customer_id",
        normalized_id.alias("meant_id"),
        "order_rows",
        "total_spend",
        "review_rows",
    ).filter(
        col("meant_id").rlike(CUSTOMER_ID_PATTERN)
        & (col("meant_id") != col("customer_id"))
    )
    buyer_ids = orders.select(col("customer_id").alias("meant_id")).distinct()
    joined = variants.join(
        buyer_ids.withColumn("meant_id_has_orders", lit(True)), "meant_id", "left"
    )
    return joined.select(*variants.columns, "meant_id_has_orders").fillna(False)


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep one source row per ``order_id``, adding its number of ``copies`` and a ``conflicting`` flag if they differ.

    The row is chosen by latest date, then highest amount, then smallest customer id and product, with nulls
    last for each column.
    """
    sort_key = struct(
        col("order_date").isNull().alias("undated"),
        (timestamp_literal("1970-01-01") - col("order_date")).alias("age"),
        col("amount").isNull().alias("no_amount"),
        (-col("amount")).alias("shortfall"),
        col("customer_id").isNull().alias("no_customer"),
        "customer_id",
        col("product").isNull().alias("no_product"),
        "product",
        "order_date",
        "amount",
    )
    grouped = (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(sort_key).alias("best"),
            F.max(sort_key).alias("worst"),
            count("*").alias("copies"),
        )
    )
    value_cols = [
        col("best")[name].alias(name) for name in ORDERS.names if name != "order_id"
    ]
    return grouped.select(
        "order_id",
        *value_cols,
        "copies",
        (col("best") != col("worst")).alias("conflicting"),
    )


def validate_reviews_against_orders(
    reviews: DataFrame, orders: DataFrame, lag_days: tuple[int, int] = REVIEW_LAG_DAYS
) -> DataFrame:
    """Add a ``status`` to each review that matches an order on order id, customer and product.

    The status is ``ok`` if the review follows a matching order within ``lag_days`` and ``bad_date`` otherwise.
    Unmatched reviews get null; see :func:`diagnose_unmatched_reviews`.

    To avoid join fan-out, order dates are pre-aggregated to the minimum and maximum per time bucket. Buckets are
    as wide as the allowed lag range, so a range containing any date in a bucket also contains one of those two.
    """
    min_lag, max_lag = lag_days
    if max_lag <= min_lag:
        raise ValueError("the allowed lag must span at least one day")
    order_dates = (
        orders.dropna(subset=_ORDER_JOIN_KEYS)
        .groupBy(*_ORDER_JOIN_KEYS, period_index("order_date", max_lag - min_lag))
        .agg(array(F.min("order_date"), F.max("order_date")).alias("ends"))
        .groupBy(*_ORDER_JOIN_KEYS)
        .agg(array_distinct(flatten(collect_list("ends"))).alias("_order_dates"))
    )
    is_within_lag = exists(
        "_order_dates",
        lambda order_date: col("review_date").between(
            order_date + days_interval(min_lag), order_date + days_interval(max_lag)
        ),
    )
    status = when(is_within_lag, STATUS_OK).when(
        col("_order_dates").isNotNull(), "bad_date"
    )
    return (
        join_lookup(reviews, order_dates, _ORDER_JOIN_KEYS)
        .withColumn("status", status)
        .drop("_order_dates")
    )


def diagnose_unmatched_reviews(
    unmatched_reviews: DataFrame, orders: DataFrame
) -> DataFrame:
    """Fill each null ``status`` with the first reason the review fails to match an order."""
    order_keys = (
        orders.select("order_id", "customer_id").dropna(subset="order_id").distinct()
    )
    order_keys = match(
        order_keys,
        unmatched_reviews.select("order_id").distinct(),
        ["order_id"],
        "semi",
    )
    known_order_ids = order_keys.select(
        "order_id", lit(True).alias("_known")
    ).distinct()
    order_customer_pairs = order_keys.dropna().withColumn("_owned", lit(True))
    reason = (
        when(col("order_id").isNull(), "no_order_id")
        .when(col("_known").isNull(), "unknown_order")
        .when(col("_owned").isNull(), "other_customer")
        .otherwise("other_product")
    )
    joined = join_lookup(
        join_lookup(unmatched_reviews, known_order_ids, ["order_id"]),
        order_customer_pairs,
        ["order_id", "customer_id"],
    )
    return joined.withColumn("status", coalesce("status", reason)).drop(
        "_known", "_owned"
    )


def reconcile(
    orders: DataFrame, reviews: DataFrame, enriched: DataFrame, gold: DataFrame
) -> DataFrame:
    """Compare bronze and gold totals, including counts of the reviews dropped by the gold join."""
    per_customer = (
        union_by_name(
            orders.select(
                "customer_id", "order_id", "amount", lit(True).alias("is_order")
            ),
            reviews.select("customer_id", col("order_id").alias("reviewed")),
            enriched.select("customer_id", "sentiment"),
        )
        .groupBy("customer_id")
        .agg(
            count("is_order").alias("order_rows"),
            count("order_id").alias("orders"),
            F.sum(money.to_cents("amount")).alias("spend_cents"),
            count("reviewed").alias("reviews"),
            count_if(is_negative()).alias("negative_reviews"),
        )
    )
    gold_measures = gold.select(
        lit("gold").alias("place"),
        col("total_orders").alias("orders"),
        money.to_cents("total_spend").alias("spend_cents"),
        col("review_count").alias("reviews"),
        col("negative_review_count").alias("negative_reviews"),
    )
    segment = (
        when(col("customer_id").isNull(), "null")
        .when(col("order_rows") == 0, "unknown")
        .otherwise("known")
    )
    segmented_measures = union_by_name(
        per_customer.withColumn("place", segment), gold_measures
    )

    def sum_measure(measure: str, *segments: str) -> Column:
        return coalesce(F.sum(when(col("place").isin(*segments), col(measure))), lit(0))

    def build_report_row(measure: str, depends_on_join: bool) -> Column:
        zero = lit(0).cast("long")
        return struct(
            lit(measure).alias("measure"),
            sum_measure(measure, "known", "unknown", "null").alias("bronze_total"),
            sum_measure(measure, "gold").alias("gold_total"),
            (sum_measure(measure, "null") if depends_on_join else zero).alias(
                "lost_null_customer"
            ),
            (sum_measure(measure, "unknown") if depends_on_join else zero).alias(
                "lost_unknown_customer"
            ),
        )

    report_rows = [
        build_report_row("orders", False),
        build_report_row("spend_cents", False),
        build_report_row("reviews", True),
        build_report_row("negative_reviews", True),
    ]
    return segmented_measures.agg(array(*report_rows).alias("lines")).select(
        inline("lines")
    )


def is_unbalanced() -> Column:
    """Return whether a :func:`reconcile` row's bronze total differs from its gold total plus dropped reviews."""
    return col("bronze_total") != col("gold_total") + col("lost_null_customer") + col(
        "lost_unknown_customer"
    )


def label_agreement(ground_truth: DataFrame, enrich: Enricher) -> DataFrame:
    """Build confusion matrices comparing an enricher's sentiment and category with human labels."""
    tasks = ("sentiment", "category")
    predictions = enrich(
        ground_truth.filter(has_text()).withColumnsRenamed(
            {task: f"human_{task}" for task in tasks}
        )
    )
    label_pairs = [
        struct(
            lit(task).alias("task"),
            col(f"human_{task}").alias("human_label"),
            col(task).alias("model_label"),
        )
        for task in tasks
    ]
    counts = (
        predictions.select(inline(array(*label_pairs)))
        .dropna(subset="human_label")
        .groupBy("task", "human_label", "model_label")
        .agg(count("*").alias("row_count"))
    )
    human_label_window = Window.partitionBy("task", "human_label")
    return counts.withColumn(
        "share", safe_divide("row_count", F.sum("row_count").over(human_label_window))
    )


def audit_feed(parsed_lines: DataFrame, feed: str, date_column: str) -> DataFrame:
    """Return total, accepted, rejected and late line counts and the latest arrival time for each landed file."""
    return parsed_lines.groupBy(lit(feed).alias("feed"), "file_name").agg(
        count("*").alias("line_count"),
        count_if(is_accepted()).alias("accepted_count"),
        count_if(~is_accepted()).alias("rejected_count"),
        count_if(is_accepted() & is_late(date_column)).alias("late_count"),
        F.max("received_at").alias("last_received_at"),
    )
