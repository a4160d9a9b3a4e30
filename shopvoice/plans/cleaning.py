"""Data quality jobs that validate the stored layers, keep valid rows and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shopvoice.operators import quality
from shopvoice.plans.incremental import read_current
from shopvoice.schemas import BRONZE_ORDERS, BRONZE_REVIEWS, ENRICHED, GOLD, REVIEWS
from shopvoice.sources.namespace import Namespace

CLEAN_ORDERS = "orders_deduplicated"
ORDERS_WITHOUT_ID = "quarantine_orders"
VALID_REVIEWS = "reviews_checked"
QUARANTINED_REVIEWS = "quarantine_reviews"
RECONCILIATION = "layer_reconciliation"


class ReconciliationError(RuntimeError):
    """Raised when the gold layer does not reconcile with bronze."""


def clean_orders(namespace: Namespace) -> dict[str, int]:
    """Write the deduplicated orders and quarantine rows with a null ``order_id``."""
    orders = namespace.read(BRONZE_ORDERS)
    results = {
        ORDERS_WITHOUT_ID: orders.filter(col("order_id").isNull()).withColumn(
            "reason", lit("no order_id")
        ),
        CLEAN_ORDERS: quality.deduplicate_orders(orders),
    }
    return {
        name: namespace.table(name).replace(df, overwrite_schema=True)
        for name, df in results.items()
    }


def validate_reviews(namespace: Namespace) -> dict[str, int]:
    """Write the reviews that match their order, and quarantine the rest with the reason in ``status``.

    All reviews are validated in a single join; only the few that fail are diagnosed further.
    """
    orders = namespace.read(BRONZE_ORDERS)
    valid_table = namespace.table(VALID_REVIEWS)
    validated = quality.validate_reviews_against_orders(
        namespace.read(BRONZE_REVIEWS).select(REVIEWS.names), orders
    )
    valid_files, invalid_files = valid_table.write_apart(
        validated, col("status") == quality.STATUS_OK
    )
    diagnosed = quality.diagnose_unmatched_reviews(
        invalid_files.read(namespace.spark), orders
    )
    return {
        QUARANTINED_REVIEWS: namespace.table(QUARANTINED_REVIEWS).replace(
            diagnosed, overwrite_schema=True
        ),
        VALID_REVIEWS: valid_table.replace(valid_files, overwrite_schema=True),
    }


def reconcile_layers(namespace: Namespace, sentiments: str = ENRICHED) -> DataFrame:
    """Write and return a report reconciling bronze with gold, including its backlog; raise on any mismatch."""
    report = namespace.table(RECONCILIATION)
    layers = (
        read_current(namespace, name)
        for name in (BRONZE_ORDERS, BRONZE_REVIEWS, sentiments, GOLD)
    )
    report.replace(quality.reconcile(*layers))
    unbalanced = report.read().filter(quality.is_unbalanced()).collect()
    if unbalanced:
        raise ReconciliationError("; ".join(str(row.asDict()) for row in unbalanced))
    return report.read()
