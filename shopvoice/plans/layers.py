"""One job per layer. Each reads its upstream tables, overwrites its output table and returns the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopvoice.models.inference import PROMPTS_PER_TASK, Model
from shopvoice.models.registry import OFFLINE, find_model
from shopvoice.operators import customers, outreach
from shopvoice.operators.enrichment import Enricher
from shopvoice.plans.erasure import exclude_erased_customers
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
from shopvoice.sources.conform import conform_to_schema
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.parquet import for_text_work


def load_bronze(
    namespace: Namespace,
    orders: DataFrame,
    reviews: DataFrame,
    *,
    overwrite_schema: bool = False,
) -> dict[str, int]:
    """Write both inputs to bronze as is, excluding erased customers. Both schemas are validated before any write."""
    conformed = {
        BRONZE_ORDERS: conform_to_schema(orders, ORDERS),
        BRONZE_REVIEWS: conform_to_schema(reviews, REVIEWS),
    }
    return {
        name: namespace.table(name).replace(
            exclude_erased_customers(namespace, df), overwrite_schema=overwrite_schema
        )
        for name, df in conformed.items()
    }


def build_silver(
    namespace: Namespace, *, overwrite_schema: bool = False, label: str | None = None
) -> int:
    summary = customers.customer_summary(namespace.read(BRONZE_ORDERS))
    return namespace.table(SILVER).replace(
        summary, overwrite_schema=overwrite_schema, label=label
    )


def build_enriched(
    namespace: Namespace, enrich: Enricher, *, label: str | None = None
) -> int:
    enriched = enrich(for_text_work(namespace.read(BRONZE_REVIEWS)))
    return namespace.table(ENRICHED).replace(
        enriched, overwrite_schema=True, label=label
    )


def build_gold(
    namespace: Namespace, *, sentiments: str = ENRICHED, label: str | None = None
) -> int:
    """Build the gold table. ``sentiments`` names the table with each review's order, customer and sentiment."""
    gold = customers.customer_analytics(
        namespace.read(SILVER), namespace.read(sentiments)
    )
    return namespace.table(GOLD).replace(gold, overwrite_schema=True, label=label)


def build_layers(
    namespace: Namespace, orders: DataFrame, reviews: DataFrame, enrich: Enricher
) -> dict[str, int]:
    """Build bronze, silver, the enriched reviews and gold in dependency order, without drafting emails."""
    return {
        **load_bronze(namespace, orders, reviews),
        SILVER: build_silver(namespace),
        ENRICHED: build_enriched(namespace, enrich),
        GOLD: build_gold(namespace),
    }


def build_drafts(
    namespace: Namespace,
    model: str | Model = OFFLINE,
    *,
    gold: DataFrame | None = None,
    min_negative: int = outreach.MIN_NEGATIVE_REVIEWS,
    limit: int | None = outreach.CUSTOMERS_PER_RUN,
    prompts_per_task: int = PROMPTS_PER_TASK,
    label: str | None = None,
) -> int:
    """Draft emails to the ``limit`` unhappiest customers, or to all eligible customers if ``limit`` is ``None``.

    Customers are selected from the stored gold table unless ``gold`` is given, and only those selected are sent to
    the model. A failed draft is stored with its error and does not fail the job.
    """
    recipients = outreach.get_unhappy_customers(
        namespace.read(GOLD) if gold is None else gold, min_negative, limit
    )
    requests = outreach.with_email_prompt(recipients)
    drafts = outreach.draft_emails(
        requests, find_model(namespace.spark, model), prompts_per_task
    )
    return namespace.table(DRAFTS).replace(drafts, overwrite_schema=True, label=label)
