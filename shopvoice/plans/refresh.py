"""Full refresh: rebuild every layer in one run.

Stages run in order, each reading the tables written by earlier stages. A failed stage aborts the run and leaves
its output table unchanged. Each table records the run that wrote it as part of the same commit.
Calling a refresh with the ``run_id`` of an interrupted run resumes after the last completed stage;
reusing the id of a completed run starts a new run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from shopvoice.models.inference import PROMPTS_PER_TASK, Model
from shopvoice.models.registry import OFFLINE
from shopvoice.operators.enrichment import Enricher, WordListEnricher
from shopvoice.operators.outreach import CUSTOMERS_PER_RUN, MIN_NEGATIVE_REVIEWS
from shopvoice.plans import layers
from shopvoice.plans.erasure import exclude_erased_customers
from shopvoice.plans.ingest import ORDER_FEED, REVIEW_FEED, Feed, ingest
from shopvoice.plans.runs import run_label
from shopvoice.schemas import (
    BRONZE_ORDERS,
    BRONZE_REVIEWS,
    DRAFTS,
    ENRICHED,
    GOLD,
    ORDERS,
    REVIEWS,
    SILVER,
)
from shopvoice.sources import synthetic
from shopvoice.sources.conform import conform_to_schema
from shopvoice.sources.namespace import Namespace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshOptions:
    enrich: Enricher = field(default_factory=WordListEnricher)
    draft_model: str | Model = OFFLINE
    min_negative: int = MIN_NEGATIVE_REVIEWS
    draft_limit: int | None = CUSTOMERS_PER_RUN
    prompts_per_task: int = PROMPTS_PER_TASK
    overwrite_schema: bool = False
    run_id: str | None = None


@dataclass(frozen=True)
class RefreshReport:
    """Row counts per table after the refresh, and the stages skipped because an earlier attempt completed them."""

    rows: dict[str, int]
    skipped: list[str]


def full_refresh(
    namespace: Namespace,
    orders: DataFrame,
    reviews: DataFrame,
    options: RefreshOptions = RefreshOptions(),
) -> RefreshReport:
    """Load the orders and reviews into bronze, then build silver, the enriched reviews, gold and the drafts."""
    inputs = {
        BRONZE_ORDERS: conform_to_schema(orders, ORDERS),
        BRONZE_REVIEWS: conform_to_schema(reviews, REVIEWS),
    }

    def load(name: str, label: str | None) -> int:
        df = exclude_erased_customers(namespace, inputs[name])
        return namespace.table(name).replace(
            df, overwrite_schema=options.overwrite_schema, label=label
        )

    return _run_refresh(
        namespace, {name: partial(load, name) for name in inputs}, options
    )


def demo_refresh(
    namespace: Namespace,
    size: int = synthetic.DEMO_ORDERS,
    seed: int = synthetic.DEFAULT_SEED,
    options: RefreshOptions = RefreshOptions(),
    *,
    products: Sequence[str] = synthetic.DEMO_PRODUCTS,
    templates: Sequence[str] = synthetic.DEMO_TEMPLATES,
) -> RefreshReport:
    """Run a full refresh on ``size`` synthetic orders and their reviews."""
    orders = synthetic.generate_orders(namespace.spark, size, products, seed=seed)
    return full_refresh(
        namespace,
        orders,
        synthetic.generate_reviews(orders, templates, seed=seed),
        options,
    )


def refresh_from_files(
    namespace: Namespace,
    order_folder: str,
    review_folder: str,
    options: RefreshOptions = RefreshOptions(),
) -> RefreshReport:
    """Run a full refresh from CSV order files and JSON review files. The report includes rejected line counts."""
    feed_folders = [(ORDER_FEED, order_folder), (REVIEW_FEED, review_folder)]

    def load(feed: Feed, folder: str, label: str | None) -> int:
        return ingest(
            namespace,
            feed,
            folder,
            overwrite_schema=options.overwrite_schema,
            label=label,
        )[feed.table]

    report = _run_refresh(
        namespace,
        {feed.table: partial(load, feed, folder) for feed, folder in feed_folders},
        options,
    )
    rejected_counts = {
        feed.quarantine: namespace.read(feed.quarantine).count()
        for feed, _ in feed_folders
    }
    return RefreshReport({**report.rows, **rejected_counts}, report.skipped)


def _run_refresh(
    namespace: Namespace,
    bronze_loaders: Mapping[str, Callable[..., int]],
    options: RefreshOptions,
) -> RefreshReport:
    stages = {
        **bronze_loaders,
        SILVER: partial(
            layers.build_silver, namespace, overwrite_schema=options.overwrite_schema
        ),
        ENRICHED: partial(layers.build_enriched, namespace, options.enrich),
        GOLD: partial(layers.build_gold, namespace),
        DRAFTS: partial(
            layers.build_drafts,
            namespace,
            options.draft_model,
            min_negative=options.min_negative,
            limit=options.draft_limit,
            prompts_per_task=options.prompts_per_task,
        ),
    }
    report = RefreshReport({}, [])
    label = options.run_id and run_label(
        options.run_id, namespace.table(BRONZE_ORDERS), namespace.table(DRAFTS)
    )
    resuming = label is not None
    for name, build in stages.items():
        table = namespace.table(name)
        resuming = resuming and table.label == label
        if resuming:
            report.skipped.append(name)
        report.rows[name] = table.read().count() if resuming else build(label=label)
        log.info(
            "%s: %d rows%s",
            table.name,
            report.rows[name],
            " (already built)" if resuming else "",
        )
    return report
