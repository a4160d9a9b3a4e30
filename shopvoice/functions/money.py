"""Exact money arithmetic.

Amounts are stored as doubles with cent precision. Floating-point sums depend on row order, so totals
are computed in integer cents and converted back to amounts at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, rint, when

from shopvoice.functions.expressions import ColumnOrName, as_column


def to_cents(amount: ColumnOrName) -> Column:
    return rint(as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    return as_column(cents).cast("double") / 100


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of the non-null amounts, or null if there are none."""
    return from_cents(F.sum(to_cents(amount)))


def mean(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact mean of the non-null amounts, rounded to cents (half away from zero)."""
    return average_amount(F.sum(to_cents(amount)), F.count(amount))


def average_amount(cents: Column, count: Column) -> Column:
    """Return ``cents / count`` as an amount, rounded half away from zero, or null if ``count`` is zero."""
    abs_mean_cents = call_function(
        "div", 2 * F.abs(cents) + count, 2 * nullif(count, lit(0))
    )
    return from_cents(when(cents < 0, -abs_mean_cents).otherwise(abs_mean_cents))


def round_to_cents(value: ColumnOrName) -> Column:
    """Round a number to two decimal places, half away from zero. NaN and infinities become null."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < float("inf"), F.round(number, 2))
