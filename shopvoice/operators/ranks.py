"""Exact ranks without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, row_number, when

from shopvoice.operators.joins import match


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def compute_value_positions(
    counts: DataFrame, group_col: str, bucket_width: Column | int
) -> DataFrame:
    """Compute the sorted position of each distinct integer ``value`` within its group.

    ``counts`` has one row per group and ``value``, with its frequency in ``rows``. The result adds
    ``smaller``, the number of rows with a smaller value, and ``group_rows``, the group size. Values are
    sorted only within buckets of ``bucket_width`` and bucket offsets are computed separately, so each
    window partition is bounded by either the bucket width or the number of buckets.
    """
    bucketed = counts.withColumn(
        "bucket", call_function("div", col("value"), lit(bucket_width))
    )

    def sum_preceding_rows(order_col: str, *partition_cols: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("rows").over(preceding_window), lit(0))

    offsets = (
        bucketed.groupBy(group_col, "bucket")
        .agg(F.sum("rows").alias("rows"))
        .select(
            group_col,
            "bucket",
            sum_preceding_rows("bucket", group_col).alias("offset"),
            F.sum("rows").over(Window.partitionBy(group_col)).alias("group_rows"),
        )
    )
    with_offsets = match(
        bucketed.withColumn("inside", sum_preceding_rows("value", group_col, "bucket")),
        offsets,
        [group_col, "bucket"],
        "inner",
    )
    return with_offsets.select(
        group_col,
        "value",
        "rows",
        (col("offset") + col("inside")).alias("smaller"),
        "group_rows",
    )


def nth_smallest(position: Column) -> Column:
    """Aggregate :func:`compute_value_positions` output to the value at a 1-based ``position``."""
    return F.max(when(col("smaller") < position, col("value")))


def median() -> Column:
    """Aggregate :func:`compute_value_positions` output to the median, averaging the middle two for an even count."""
    lower, upper = (
        nth_smallest(call_function("div", col("group_rows") + offset, lit(2)))
        for offset in (1, 2)
    )
    return (lower + upper) / 2
