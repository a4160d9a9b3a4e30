"""Change data capture (CDC): each change upserts or deletes all rows for an ``order_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, max_by, raise_error, struct, when

from shopvoice.operators.joins import match
from shopvoice.schemas import CHANGE_HEADER

ORDER_KEY = ["order_id"]
UPSERT, DELETE = "upsert", "delete"


def change_version() -> Column:
    """Return a version that orders changes by ``changed_at``, breaking ties by ``change_id``."""
    return struct("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, deduplicating redelivered changes."""
    value_columns = [name for name in changes.columns if name not in ORDER_KEY]
    latest = changes.groupBy(*ORDER_KEY).agg(
        max_by(struct(*value_columns), change_version()).alias("winner")
    )
    return latest.select(*ORDER_KEY, "winner.*")


def get_unapplied_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each order's latest change, unless ``applied`` already has the same or a newer version."""
    applied_versions = applied.select(*ORDER_KEY, change_version().alias("_applied"))
    joined = get_latest_changes(changes).join(applied_versions, ORDER_KEY, "left")
    return joined.filter(
        col("_applied").isNull() | (change_version() > col("_applied"))
    ).drop("_applied")


def get_upserts(latest_changes: DataFrame) -> DataFrame:
    """Return the rows to upsert, without the change metadata columns."""
    return latest_changes.filter(_is_upsert()).drop(*CHANGE_HEADER.names)


def get_deletes(latest_changes: DataFrame) -> DataFrame:
    """Return the IDs of the orders to delete."""
    return latest_changes.filter(~_is_upsert()).select(*ORDER_KEY)


def apply_changes(df: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the latest changes to ``df``. Rows with no ID or no change are preserved, including duplicates."""
    return match(df, latest_changes.select(*ORDER_KEY), ORDER_KEY, "anti").unionByName(
        get_upserts(latest_changes).select(df.columns)
    )


def split_into_time_batches(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the change log into ``num_batches`` batches covering equal time intervals, oldest first."""
    min_ts, max_ts = changes.agg(F.min("changed_at"), F.max("changed_at")).first()
    if min_ts is None:
        return [changes]
    bounds = [
        lit(str(min_ts + (max_ts - min_ts) * i / num_batches)).cast("timestamp_ntz")
        for i in range(1, num_batches)
    ]
    start_filters = [lit(True), *(col("changed_at") >= bound for bound in bounds)]
    end_filters = [*(col("changed_at") < bound for bound in bounds), lit(True)]
    return [
        changes.filter(start & end) for start, end in zip(start_filters, end_filters)
    ]


def _is_upsert() -> Column:
    change_type = col("change_type")
    unknown_type_error = raise_error(
        concat_ws(" ", lit("unknown change_type"), change_type)
    )
    return (
        when(change_type == UPSERT, True)
        .when(change_type == DELETE, False)
        .otherwise(unknown_type_error)
    )
