"""Date and time expressions for ``timestamp_ntz`` values. None depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, make_dt_interval, trunc, unix_date, when

from shopvoice.functions.expressions import ColumnOrName, as_column

MICROS_PER_DAY = 86_400_000_000

_DATE_OR_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def days_interval(num_days: Column | int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days).cast("int"))


def timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def interval_to_micros(interval: Column) -> Column:
    """Return the exact length of an interval in microseconds."""
    return (interval.cast("decimal(18,6)") * 1_000_000).cast("long")


def period_index(timestamp: ColumnOrName, period_days: int) -> Column:
    """Return the index of the ``period_days``-day period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_date(truncate_to_day(timestamp)) / period_days)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` (as midnight) or ``yyyy-MM-dd HH:mm:ss`` string; return null for anything else."""
    return when(text.rlike(_DATE_OR_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
