"""Maintain silver and gold incrementally as running totals updated by signed deltas.

Counts and cents can be added and retracted in any order. The latest order date is a maximum, so this module can only
advance it; totals that must support order retractions also need :mod:`shopvoice.operators.recent_dates`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from shopvoice.functions import money
from shopvoice.operators.enrichment import is_negative
from shopvoice.operators.joins import union_by_name

CUSTOMER_KEY = ["customer_id"]
ADDED, TAKEN_BACK = 1, -1

_ORDER_SUM_COLUMNS = ("order_rows", "total_orders", "priced_orders", "cents")
_REVIEW_SUM_COLUMNS = ("review_count", "negative_review_count")
_SUM_COLUMNS = (*_ORDER_SUM_COLUMNS, *_REVIEW_SUM_COLUMNS)


def order_differences(orders: DataFrame, sign: int = ADDED) -> DataFrame:
    """Convert each order row to a customer totals delta, for an insert (``ADDED``) or retraction (``TAKEN_BACK``)."""
    return _build_deltas(
        orders,
        sign,
        order_rows=lit(1),
        total_orders=col("order_id").isNotNull(),
        priced_orders=col("amount").isNotNull(),
        cents=money.to_cents("amount"),
        last_order_date=col("order_date"),
    )


def review_differences(enriched: DataFrame, sign: int = ADDED) -> DataFrame:
    """Convert each review with its ``sentiment`` to a signed delta, dropping reviews with a null customer id."""
    customer_reviews = enriched.dropna(subset=CUSTOMER_KEY)
    return _build_deltas(
        customer_reviews,
        sign,
        review_count=col("order_id").isNotNull(),
        negative_review_count=is_negative(),
    )


def zero_deltas(customers: DataFrame) -> DataFrame:
    """Return one all-zero delta per customer, marking them for reprocessing without changing their totals."""
    return _build_deltas(customers.select(CUSTOMER_KEY).distinct(), ADDED)


def sum_deltas(*deltas: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Sum deltas into one row per customer id, including null, adding any ``extra_aggregates``.

    Existing totals are also valid input, since they are deltas from an empty state.
    """
    aggregates = {"last_order_date": F.max("last_order_date"), **extra_aggregates}
    return (
        union_by_name(*deltas)
        .groupBy(CUSTOMER_KEY)
        .agg(
            *_sum_aggregates(), *(expr.alias(name) for name, expr in aggregates.items())
        )
    )


def compute_net_deltas(*deltas: DataFrame) -> DataFrame:
    """Sum deltas per customer and order date, dropping groups that net to zero."""
    return (
        union_by_name(*deltas)
        .groupBy(*CUSTOMER_KEY, "last_order_date")
        .agg(*_sum_aggregates())
        .filter(_any_nonzero(_SUM_COLUMNS))
    )


def shortened(deltas: DataFrame) -> DataFrame:
    """Compact deltas with :func:`compute_net_deltas`, preserving all-zero input rows (see :func:`zero_deltas`)."""
    return union_by_name(
        deltas.filter(~_any_nonzero(_SUM_COLUMNS)), compute_net_deltas(deltas)
    )


def is_review_only_delta() -> Column:
    """Return whether a delta changes only review counts, and so affects gold but not silver."""
    return _any_nonzero(_REVIEW_SUM_COLUMNS) & ~_any_nonzero(_ORDER_SUM_COLUMNS)


def settled(totals: DataFrame) -> DataFrame:
    """Filter totals for storage, keeping customers who still have an order or a review."""
    return totals.filter(greatest("order_rows", *_REVIEW_SUM_COLUMNS) > 0)


def as_summary(totals: DataFrame) -> DataFrame:
    """Convert totals to silver rows for customers with at least one order."""
    return as_analytics(totals).drop("review_count", "negative_review_count")


def as_analytics(totals: DataFrame) -> DataFrame:
    """Convert totals to gold rows for customers with at least one order."""
    cents = col("cents")
    priced_orders = col("priced_orders")
    return totals.filter(has_orders()).select(
        *CUSTOMER_KEY,
        "total_orders",
        when(priced_orders > 0, money.from_cents(cents)).alias("total_spend"),
        money.average_amount(cents, priced_orders).alias("avg_order_value"),
        "last_order_date",
        "review_count",
        "negative_review_count",
    )


def has_orders() -> Column:
    return col("order_rows") > 0


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _any_nonzero(column_names: tuple[str, ...]) -> Column:
    return greatest(*(col(name) != 0 for name in column_names))


def _build_deltas(df: DataFrame, sign: int, **values: Column) -> DataFrame:
    null_value = lit(None)
    delta_cols = (
        coalesce(sign * values.get(name, null_value).cast("long"), lit(0)).alias(name)
        for name in _SUM_COLUMNS
    )
    last_order_date = (
        values.get("last_order_date", null_value)
        .cast("timestamp_ntz")
        .alias("last_order_date")
    )
    return df.select(*CUSTOMER_KEY, *delta_cols, last_order_date)
