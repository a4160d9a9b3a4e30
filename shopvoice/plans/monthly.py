"""Enriched reviews partitioned by month, so that each month can be backfilled independently."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopvoice.functions.dates import truncate_to_month, timestamp_literal
from shopvoice.operators.enrichment import Enricher
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.tables import PartitionedTable

ENRICHED_BY_MONTH = "reviews_enriched_by_month"


def get_monthly_table(namespace: Namespace) -> PartitionedTable:
    return namespace.partitioned(ENRICHED_BY_MONTH, "review_month")


def write_monthly_partitions(
    namespace: Namespace, reviews: DataFrame, enrich: Enricher
) -> int:
    """Enrich all reviews and write one partition per month. Reviews with a null date get their own partition."""
    return get_monthly_table(namespace).replace(
        enrich(reviews).withColumn("review_month", truncate_to_month("review_date"))
    )


def backfill_month(
    namespace: Namespace, reviews: DataFrame, month: date | None, enrich: Enricher
) -> int:
    """Overwrite the partition containing ``month`` with its rows from ``reviews``; ``None`` selects null dates.

    Only those rows are read and enriched, and other partitions are left untouched.
    """
    review_date = col("review_date")
    if month is None:
        partition_filter = review_date.isNull()
    else:
        month = date(month.year, month.month, 1)
        next_month = date(month.year + month.month // 12, month.month % 12 + 1, 1)
        partition_filter = (review_date >= timestamp_literal(month.isoformat())) & (
            review_date < timestamp_literal(next_month.isoformat())
        )
    return get_monthly_table(namespace).replace_partition(
        month, enrich(reviews.filter(partition_filter))
    )
