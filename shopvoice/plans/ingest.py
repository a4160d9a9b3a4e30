"""Ingest landed files into the bronze tables and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from shopvoice import schemas
from shopvoice.plans.erasure import exclude_erased_customers
from shopvoice.sources.feeds import (
    is_accepted,
    parse_order_lines,
    parse_review_lines,
    read_lines,
)
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.parquet import Files
from shopvoice.sources.tables import StoredTable


@dataclass(frozen=True)
class Feed:
    parse: Callable[[DataFrame], DataFrame]
    schema: StructType
    table: str
    quarantine: str


ORDER_FEED = Feed(
    parse_order_lines,
    schemas.ORDERS,
    schemas.BRONZE_ORDERS,
    schemas.REJECTED_ORDER_LINES,
)
REVIEW_FEED = Feed(
    parse_review_lines,
    schemas.REVIEWS,
    schemas.BRONZE_REVIEWS,
    schemas.REJECTED_REVIEW_LINES,
)


def ingest(
    namespace: Namespace,
    feed: Feed,
    path: str,
    *,
    overwrite_schema: bool = False,
    label: str | None = None,
) -> dict[str, int]:
    """Overwrite a bronze table with the accepted lines under ``path``, and its quarantine table with the rest.

    Returns the number of rows written to each table.
    """
    bronze = namespace.table(feed.table)
    quarantine = namespace.table(feed.quarantine)
    parsed = exclude_erased_customers(
        namespace, feed.parse(read_lines(namespace.spark, path))
    )
    accepted, rejected = write_lines(bronze, parsed, feed.schema.names)
    quarantine.replace(rejected, overwrite_schema=True)
    bronze.replace(accepted, overwrite_schema=overwrite_schema, label=label)
    return {feed.table: accepted.rows, feed.quarantine: rejected.rows}


def write_lines(
    table: StoredTable, parsed: DataFrame, columns: Sequence[str]
) -> tuple[Files, Files]:
    """Write ``columns`` of the accepted lines and the raw text of the rejected lines in a single pass."""
    df = parsed.withColumn("raw_line", when(~is_accepted(), col("raw_line")))
    accepted, rejected = table.write_apart(df, is_accepted())
    return accepted.select(columns), rejected.select(schemas.REJECTED_LINES.names)
