"""Refresh the layers from full exports of orders and reviews, for shops that have no change log.

Each export is diffed against the stored tables, and the differences are applied like a change batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shopvoice.operators.changes import ORDER_KEY
from shopvoice.operators.enrichment import Enricher, WordListEnricher
from shopvoice.plans.erasure import exclude_erased_customers
from shopvoice.plans.incremental import (
    TableEdit,
    apply_edits,
    has_pending_deltas,
    enrich_with_cached_labels,
)
from shopvoice.schemas import BRONZE_ORDERS, BRONZE_REVIEWS, ENRICHED, ORDERS, REVIEWS
from shopvoice.sources.conform import conform_to_schema
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.scratch import staging
from shopvoice.sources.snapshots import difference
from shopvoice.sources.threads import run_concurrently


@dataclass(frozen=True)
class ExportReport:
    """Per-table counts of order ids that differed from the export, and of rows written to each changed table."""

    changed_orders: dict[str, int]
    rows_written: dict[str, int]


def apply_export(
    namespace: Namespace,
    orders: DataFrame | None = None,
    reviews: DataFrame | None = None,
    enrich: Enricher = WordListEnricher(),
) -> ExportReport:
    """Update the existing layers, except drafts, to match what a full refresh from this export would produce.

    Rows missing from an export are deleted, and a table with no export is left unchanged. Duplicate rows and null
    ids are preserved, and erased customers are excluded. Only changed key ranges are rewritten, only new or edited
    texts are enriched, and silver and gold are updated with signed deltas.

    Each table is diffed independently, so after a failure any later export repairs all of them. Previously applied
    change log entries remain tracked, so redelivering them does not undo the export.
    """
    inputs = [(BRONZE_ORDERS, orders, ORDERS), (BRONZE_REVIEWS, reviews, REVIEWS)]
    exports = {
        name: conform_to_schema(df, schema)
        for name, df, schema in inputs
        if df is not None
    }
    if missing := [name for name in exports if not namespace.table(name).exists()]:
        raise LookupError(
            f"the first export needs a full refresh, as there is no {' or '.join(missing)} yet"
        )
    if reviews is not None and namespace.table(ENRICHED).exists():
        exports[ENRICHED] = exports[BRONZE_REVIEWS]

    with staging(namespace.spark) as scope:

        def diff_table(name: str) -> tuple[int, TableEdit]:
            diff = difference(
                namespace.table(name),
                exclude_erased_customers(namespace, exports[name]),
                ORDER_KEY,
                scope,
            )
            upserts = scope.keep(diff.rows) if diff.size else diff.rows
            if name == ENRICHED and diff.size:
                upserts = scope.keep(
                    enrich_with_cached_labels(namespace, upserts, enrich)
                )
            return diff.size, TableEdit(namespace, name, diff.keys, upserts)

        table_diffs = run_concurrently(
            namespace.spark, (partial(diff_table, name) for name in exports)
        )
        edits = [edit for changed_count, edit in table_diffs if changed_count]
        rows_written = (
            apply_edits(namespace, edits, scope)
            if edits or has_pending_deltas(namespace)
            else {}
        )
    return ExportReport(
        {edit.name: changed_count for changed_count, edit in table_diffs}, rows_written
    )
