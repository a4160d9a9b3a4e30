"""Registry of named streaming jobs and the landing directories they read from."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopvoice.operators.enrichment import Enricher, WordListEnricher
from shopvoice.schemas import (
    BRONZE_ORDERS,
    ORDER_CHANGES,
    ORDERS,
    REVIEW_CHANGES,
    REVIEWS,
)
from shopvoice.sources.namespace import Namespace
from shopvoice.streaming import aggregates, complaints, ingest
from shopvoice.streaming.sources import read_line_stream, read_parquet_stream


@dataclass(frozen=True)
class LandingConfig:
    """A job's landing directories for order and review files, and its target namespace."""

    namespace: Namespace
    order_folder: str | None = None
    review_folder: str | None = None
    enrich: Enricher = field(default_factory=WordListEnricher)

    def orders(self, schema: StructType | None = ORDERS) -> DataFrame:
        return self._stream("order", self.order_folder, schema)

    def reviews(self, schema: StructType | None = REVIEWS) -> DataFrame:
        return self._stream("review", self.review_folder, schema)

    def enriched(self) -> DataFrame:
        return self.enrich(self.reviews())

    def _stream(
        self, kind: str, folder: str | None, schema: StructType | None
    ) -> DataFrame:
        """Stream Parquet files with the given schema, or raw text lines if ``schema`` is None."""
        if folder is None:
            raise ValueError(f"this job needs a folder of {kind} files")
        spark = self.namespace.spark
        return (
            read_line_stream(spark, folder)
            if schema is None
            else read_parquet_stream(spark, folder, schema)
        )


# Maps each job name to its entry point and a function that builds the arguments following the namespace.
JOBS: dict[
    str, tuple[Callable[..., StreamingQuery], Callable[[LandingConfig], list]]
] = {
    "order-lines": (ingest.ingest_orders, lambda config: [config.orders(None)]),
    "review-lines": (
        ingest.enrich_reviews,
        lambda config: [config.reviews(None), config.enrich],
    ),
    "distinct-reviews": (
        ingest.drop_redelivered_reviews,
        lambda config: [config.reviews()],
    ),
    "summary": (aggregates.maintain_summary, lambda config: [config.orders()]),
    "analytics": (
        aggregates.maintain_analytics,
        lambda config: [config.orders(), config.enriched()],
    ),
    "windows": (
        aggregates.maintain_sentiment_windows,
        lambda config: [config.enriched()],
    ),
    "order-changes": (
        aggregates.follow_order_changes,
        lambda config: [config.orders(ORDER_CHANGES)],
    ),
    "review-changes": (
        aggregates.follow_review_changes,
        lambda config: [config.reviews(REVIEW_CHANGES), config.enrich],
    ),
    "alerts": (
        complaints.raise_alerts,
        lambda config: [config.namespace.read(BRONZE_ORDERS), config.enriched()],
    ),
    "episodes": (complaints.maintain_episodes, lambda config: [config.enriched()]),
    "pairs": (
        complaints.pair_orders_with_reviews,
        lambda config: [config.orders(), config.enriched()],
    ),
}


def start_job(
    name: str,
    config: LandingConfig,
    every: str | None = None,
    backlog_share: float = 0.0,
) -> StreamingQuery:
    job_fn, build_inputs = JOBS[name]
    if backlog_share and not name.endswith("-changes"):
        raise ValueError("only the jobs that follow a change log keep a backlog")
    options = {"backlog_share": backlog_share} if backlog_share else {}
    return job_fn(config.namespace, *build_inputs(config), every=every, **options)
