"""Generate deterministic synthetic orders and reviews on the executors, at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from shopvoice.functions.dates import days_interval, timestamp_literal
from shopvoice.functions.draws import RandomSampler
from shopvoice.functions.money import from_cents
from shopvoice.functions.text import format_padded_id

DEFAULT_SEED = 42
DEMO_ORDERS = 500
ORDERS_PER_CUSTOMER = 10

_ROWS_PER_TASK = 5_000_000

# Built-in products and review templates let the demo run without input data. The templates cover every
# combination of category and sentiment, so that no cell in the demo reports is empty.
DEMO_PRODUCTS = (
    "Desk Lamp",
    "Travel Kettle",
    "HDMI-4K Cable",
    "Monitor Arm",
    "Portable Speaker",
    "Label Printer",
)
_DEMO_SUBJECTS = (
    "the casing of the {product}",
    "the tracking page for my {product}",
    "the helpdesk article on the {product}",
    "the spring discount on the {product}",
)
_DEMO_REMARKS = (
    "My flatmate calls {} superb.",
    "I made a note of {} for later.",
    "By any measure {} is dreadful.",
)
DEMO_TEMPLATES = tuple(
    remark.format(subject) for subject in _DEMO_SUBJECTS for remark in _DEMO_REMARKS
)


def generate_orders(
    spark: SparkSession,
    count: int = DEMO_ORDERS,
    products: Sequence[str] = DEMO_PRODUCTS,
    *,
    seed: int = DEFAULT_SEED,
    customers: int | None = None,
    first_day: str = "2026-01-01",
    max_days: int = 200,
    amount_range: tuple[float, float] = (15.0, 250.0),
) -> DataFrame:
    """Generate ``count`` sequential orders, sampling customer, product, day and amount uniformly and independently.

    Ranges are inclusive. By default there is one customer for every ten orders.
    """
    if customers is None:
        customers = max(1, -(-count // ORDERS_PER_CUSTOMER))
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    min_cents, max_cents = (round(amount * 100) for amount in amount_range)
    sampler = RandomSampler(seed, "id")
    base_df = spark.range(count, numPartitions=num_partitions).withColumn(
        "customer", sampler.integer("customer", 1, customers)
    )
    return base_df.select(
        format_padded_id("ORD", "id", 5).alias("order_id"),
        format_padded_id("CUST", "customer", 4).alias("customer_id"),
        sampler.choice("product", products).alias("product"),
        (
            timestamp_literal(first_day)
            + days_interval(sampler.integer("day", 0, max_days))
        ).alias("order_date"),
        from_cents(sampler.integer("amount", min_cents, max_cents)).alias("amount"),
    )


def generate_reviews(
    orders_df: DataFrame,
    templates: Sequence[str] = DEMO_TEMPLATES,
    *,
    seed: int = DEFAULT_SEED,
    rate: float = 0.6,
    lag_days: tuple[int, int] = (1, 14),
) -> DataFrame:
    """Generate one review with probability ``rate`` for each order with a non-null ID.

    The text is a random template with every ``{product}`` placeholder substituted. The review date is the
    order date plus a whole number of days sampled from ``lag_days``.
    """
    sampler = RandomSampler(seed, "order_id")
    return orders_df.filter(
        col("order_id").isNotNull() & (sampler.fraction("reviewed") < rate)
    ).select(
        "order_id",
        "customer_id",
        "product",
        replace(
            sampler.choice("template", templates), lit("{product}"), "product"
        ).alias("review_text"),
        (col("order_date") + days_interval(sampler.integer("lag", *lag_days))).alias(
            "review_date"
        ),
    )
