"""Track whether the stored customer totals are up to date with the stored orders and reviews.

The totals are labelled with the versions of their source tables. While the label matches, a change batch only
applies its deltas; otherwise the totals are recomputed from the full history. Deltas can also be deferred to a
backlog, which is labelled with its start and end versions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from shopvoice.operators.totals import CUSTOMER_KEY
from shopvoice.schemas import BRONZE_ORDERS, ENRICHED
from shopvoice.sources.tables import StoredTable, Table

CUSTOMER_TOTALS = "customer_totals"
PENDING_DELTAS = "outdated_customers"


def source_versions_label(tables: Mapping[str, StoredTable]) -> str:
    """Return a label identifying the current versions of the orders and enriched reviews in ``tables``."""
    source_tables = (tables.get(name) for name in (BRONZE_ORDERS, ENRICHED))
    return " ".join(
        table.edition for table in source_tables if isinstance(table, Table)
    )


def has_backlog(tables: Mapping[str, StoredTable]) -> bool:
    """Return whether a backlog exists that brings the totals up to the current source table versions."""
    label = (
        tables[PENDING_DELTAS].label
        if PENDING_DELTAS in tables and CUSTOMER_TOTALS in tables
        else None
    )
    return label is not None and label == backlog_label(tables)


def backlog_label(tables: Mapping[str, StoredTable]) -> str:
    return f"{tables[CUSTOMER_TOTALS].label} -> {source_versions_label(tables)}"


@contextmanager
def totals_kept_in_step(tables: Mapping[str, StoredTable]) -> Iterator[None]:
    """Keep up-to-date totals marked as current after a block that modifies both them and their source tables.

    Labels are updated only if the block succeeds. A valid backlog is relabelled too, so the block must apply the
    same changes to it.
    """
    totals = tables.get(CUSTOMER_TOTALS)
    were_current = totals is not None and totals.label == source_versions_label(tables)
    had_backlog = has_backlog(tables)
    yield
    if were_current and totals.label != (label := source_versions_label(tables)):
        totals.merge(totals.read().limit(0), CUSTOMER_KEY, label=label)
    if had_backlog and not has_backlog(tables):
        tables[PENDING_DELTAS].rewrite(
            lambda deltas: deltas, label=backlog_label(tables)
        )
