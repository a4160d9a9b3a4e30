"""Append-only streaming jobs that write one partition per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    sha2,
    spark_partition_id,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from shopvoice.operators.enrichment import Enricher
from shopvoice.plans.erasure import exclude_erased_customers
from shopvoice.plans.ingest import write_lines
from shopvoice.schemas import ENRICHMENT, FEED_LINES, ORDERS, REJECTED_LINES, REVIEWS
from shopvoice.sources.feeds import (
    is_accepted,
    is_late,
    parse_order_lines,
    parse_review_lines,
    with_line_ids,
)
from shopvoice.sources.namespace import Namespace
from shopvoice.streaming.runner import start

LANDED_ORDERS = "bronze_orders_landed"
LANDED_ENRICHED = "reviews_enriched_landed"
DISTINCT_REVIEWS = "reviews_distinct"


def quarantine_table_name(table: str) -> str:
    return f"quarantine_{table}"


def ingest_orders(
    namespace: Namespace, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each valid CSV line exactly once, flagging late arrivals, and quarantine invalid lines."""

    def parse(batch_df: DataFrame) -> DataFrame:
        return exclude_erased_customers(
            namespace, parse_order_lines(batch_df)
        ).withColumn("is_late", is_late("order_date"))

    fields = [*ORDERS, StructField("is_late", BooleanType())]
    return _start_line_ingest(namespace, LANDED_ORDERS, lines, parse, fields, every)


def enrich_reviews(
    namespace: Namespace, lines: DataFrame, enrich: Enricher, every: str | None = None
) -> StreamingQuery:
    """Enrich and append each valid JSON line exactly once, and quarantine invalid lines without enriching them.

    The enricher receives each micro-batch as a static DataFrame, so it can distribute prompts or use a cache.
    """

    def parse(batch_df: DataFrame) -> DataFrame:
        reviews = exclude_erased_customers(namespace, parse_review_lines(batch_df))
        return enrich(
            reviews.withColumn("review_text", when(is_accepted(), col("review_text")))
        )

    return _start_line_ingest(
        namespace, LANDED_ENRICHED, lines, parse, [*REVIEWS, *ENRICHMENT], every
    )


def _start_line_ingest(
    namespace: Namespace,
    name: str,
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    fields: list[StructField],
    every: str | None,
) -> StreamingQuery:
    schema = StructType([FEED_LINES["line_id"], *fields])
    table = namespace.partitioned(name).ensure(schema)
    quarantine_table = namespace.partitioned(quarantine_table_name(name)).ensure(
        REJECTED_LINES
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = write_lines(
            table, parse(with_line_ids(batch_df)), schema.names
        )
        quarantine_table.replace_partition(batch_id, rejected)
        table.replace_partition(batch_id, accepted)

    return start(namespace, name, lines, process_batch, every)


def drop_redelivered_reviews(
    namespace: Namespace, reviews: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate reviews on all columns, appending only the first occurrence of each.

    The state store holds SHA-256 digests, not review content. Streaming deduplication has no map-side step, so
    a heavily duplicated review would overload one task. To avoid that skew, deduplicate per input partition first.
    """
    table = namespace.partitioned(DISTINCT_REVIEWS).ensure(REVIEWS)
    digest = unhex(
        sha2(to_json(array(*(col(name).cast("string") for name in REVIEWS.names))), 256)
    )
    hashed_df = reviews.withColumns({"digest": digest, "reader": spark_partition_id()})
    deduplicated_df = (
        hashed_df.dropDuplicates(["digest", "reader"])
        .dropDuplicates(["digest"])
        .select(REVIEWS.names)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_partition(
            batch_id, table.write(exclude_erased_customers(namespace, batch_df))
        )

    return start(namespace, DISTINCT_REVIEWS, deduplicated_df, process_batch, every)
