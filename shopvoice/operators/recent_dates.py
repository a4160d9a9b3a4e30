"""Retract a customer's latest order without rescanning their order history.

Alongside its sums, each totals row buffers the customer's top-k order dates with their row counts (following Yi, Yu,
Yang, Xia and Chen, 2003). The buffer holds every order date between its oldest and newest entry, so when the latest
date is retracted, the next is known. Orders are rescanned only for customers whose buffer is empty but who still have
older orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from shopvoice.operators.joins import match, union_by_name
from shopvoice.operators.ranks import top_n_per_group
from shopvoice.operators.totals import (
    CUSTOMER_KEY,
    sum_deltas,
    has_orders,
    order_differences,
)

DATES_KEPT = 8

_RECENT_DATES_COL = "recent_dates"
_DATE, _ROWS = "last_order_date", "order_rows"


def build_initial_totals(*deltas: DataFrame) -> DataFrame:
    """Build totals and recent dates for customers who had no rows before these deltas."""
    return _with_recent_dates(
        match(
            sum_deltas(*deltas), _get_latest_dates(union_by_name(*deltas)), CUSTOMER_KEY
        ),
        col(_RECENT_DATES_COL),
    )


def apply_deltas(stored_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply signed deltas to ``stored_totals``. Rows matching :func:`needs_date_refill` must then be refilled.

    If the buffer covers only some of a customer's orders, dates older than its oldest entry are not buffered,
    because there may be untracked dates in between.
    """
    buffered_row_count = aggregate(
        _RECENT_DATES_COL, lit(0).cast("long"), lambda acc, entry: acc + entry[_ROWS]
    )
    cutoff_date = when(
        buffered_row_count < col(_ROWS), array_min(col(_RECENT_DATES_COL)[_DATE])
    )
    updated_totals = sum_deltas(
        stored_totals.withColumn("known_from", cutoff_date),
        deltas,
        known_from=F.max("known_from"),
    )
    latest_dates = _get_latest_dates(
        union_by_name(
            stored_totals.select(*CUSTOMER_KEY, inline(_RECENT_DATES_COL)), deltas
        )
    )
    retained_dates = F.filter(
        _RECENT_DATES_COL,
        lambda entry: col("known_from").isNull() | (entry[_DATE] >= col("known_from")),
    )
    return _with_recent_dates(
        match(updated_totals, latest_dates, CUSTOMER_KEY), retained_dates
    ).drop("known_from")


def needs_date_refill() -> Column:
    """Return whether a customer has orders but no buffered dates left after :func:`apply_deltas`."""
    return has_orders() & (coalesce(array_size(_RECENT_DATES_COL), lit(0)) == 0)


def refilled(totals: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Recompute the recent dates of ``customers`` from their current ``orders``, reading only two order columns."""
    recomputed_dates = _get_latest_dates(
        order_differences(match(orders, customers, CUSTOMER_KEY, "semi"))
    ).withColumnRenamed(_RECENT_DATES_COL, "found")
    return _with_recent_dates(
        match(totals, recomputed_dates, CUSTOMER_KEY),
        coalesce("found", _RECENT_DATES_COL),
    ).drop("found")


def _get_latest_dates(deltas: DataFrame) -> DataFrame:
    """Return each customer's latest order dates with a positive net row count. Null dates sort as the oldest."""
    per_date = (
        deltas.filter(col(_ROWS) != 0)
        .groupBy(*CUSTOMER_KEY, _DATE)
        .agg(F.sum(_ROWS).alias(_ROWS))
    )
    latest_dates = top_n_per_group(
        per_date.filter(col(_ROWS) > 0),
        CUSTOMER_KEY,
        [desc_nulls_last(_DATE)],
        DATES_KEPT,
    )
    return latest_dates.groupBy(CUSTOMER_KEY).agg(
        sort_array(collect_list(struct(_DATE, _ROWS)), asc=False).alias(
            _RECENT_DATES_COL
        )
    )


def _with_recent_dates(totals: DataFrame, recent_dates: Column) -> DataFrame:
    return totals.withColumn(_RECENT_DATES_COL, recent_dates).withColumn(
        _DATE, get(_RECENT_DATES_COL, 0)[_DATE]
    )
