"""Apply change logs (CDC) incrementally to the stored layers.

A batch rewrites only the key ranges it touches and adds its signed deltas to each customer's totals. Batches
are idempotent and may arrive out of order: the latest applied change is tracked per order, so an older change
can neither overwrite it nor restore a deleted order.

Even a small batch has customers spread across all key ranges of silver and gold. Frequent batches can therefore
defer their deltas to a backlog and share one rewrite of those layers (deferred view maintenance, Colby et al., 1996).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit

from shopvoice.functions.expressions import safe_divide
from shopvoice.operators import changes as log
from shopvoice.operators import recent_dates, totals
from shopvoice.operators.enrichment import (
    Enricher,
    WordListEnricher,
    enrich_unlabelled_reviews,
)
from shopvoice.operators.joins import match, union_by_name
from shopvoice.plans.editions import (
    PENDING_DELTAS,
    CUSTOMER_TOTALS,
    backlog_label,
    source_versions_label,
    has_backlog,
)
from shopvoice.plans.erasure import exclude_erased_customers
from shopvoice.schemas import (
    BRONZE_ORDERS,
    BRONZE_REVIEWS,
    ENRICHED,
    ENRICHMENT,
    GOLD,
    ORDER_CHANGES,
    REVIEW_CHANGES,
    SILVER,
)
from shopvoice.sources.conform import conform_to_schema
from shopvoice.sources.key_ranges import RANGE_COLUMN
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.scratch import IntermediateScope, materialize, staging
from shopvoice.sources.tables import Table
from shopvoice.sources.threads import run_concurrently

_VERSION_COLUMNS = [*log.ORDER_KEY, "changed_at", "change_id"]
# Source tables of the customer totals, and the layers derived from those totals.
_DELTA_BUILDERS = {
    BRONZE_ORDERS: totals.order_differences,
    ENRICHED: totals.review_differences,
}
_DERIVED_TABLE_BUILDERS = {SILVER: totals.as_summary, GOLD: totals.as_analytics}
_MERGE_KEYS = dict.fromkeys(
    [BRONZE_REVIEWS, *_DELTA_BUILDERS], log.ORDER_KEY
) | dict.fromkeys(_DERIVED_TABLE_BUILDERS, totals.CUSTOMER_KEY)
_STATE_TABLES = [*_DELTA_BUILDERS, CUSTOMER_TOTALS, PENDING_DELTAS]


def apply_change_batch(
    namespace: Namespace,
    order_changes: DataFrame | None = None,
    review_changes: DataFrame | None = None,
    enrich: Enricher = WordListEnricher(),
    *,
    update_customers: bool = True,
    backlog_share: float = 0.0,
) -> int:
    """Merge one change batch into bronze and any downstream layers that exist in the namespace.

    Returns the number of changes applied. Each table is updated atomically, and the batch is marked as applied
    only after all tables are updated, so retrying the call after a failure completes the work. If
    ``update_customers`` is false, silver and gold are not updated until the next refresh. An upsert for an erased
    customer is treated as a delete.

    Writes to silver and gold are deferred while the number of pending deltas is below ``backlog_share`` times the
    customer count. :func:`read_current` reads the layers with the backlog applied; :func:`flush_backlog` writes it.

    The history is scanned in only two cases: a customer loses all of their recent order dates but has older ones,
    or a job other than maintenance or erasure has written to the tables, which requires :func:`count_totals`.
    """
    inputs = [
        (BRONZE_ORDERS, order_changes, ORDER_CHANGES),
        (BRONZE_REVIEWS, review_changes, REVIEW_CHANGES),
    ]
    change_logs = [
        (name, conform_to_schema(df, schema))
        for name, df, schema in inputs
        if df is not None
    ]
    spark = namespace.spark
    with staging(spark) as scope:
        all_batches = run_concurrently(
            spark,
            (
                partial(_ChangeBatch, namespace, name, df, scope)
                for name, df in change_logs
            ),
        )
        batches = [batch for batch in all_batches if batch.size]
        edits = [edit for batch in batches for edit in batch.edits(enrich)]
        if batches:
            marks = [batch.prepare for batch in batches]
            apply_edits(
                namespace,
                edits,
                scope,
                marks=marks,
                update_customers=update_customers,
                backlog_share=backlog_share,
            )
    return sum(batch.size for batch in batches)


def apply_edits(
    namespace: Namespace,
    edits: Sequence[TableEdit],
    scope: IntermediateScope,
    *,
    marks: Sequence[Callable[[], Callable[[], int]]] = (),
    update_customers: bool = True,
    backlog_share: float = 0.0,
) -> dict[str, int]:
    """Merge the edits, propagate their deltas to silver and gold, and return the rows written per edit.

    No edit is committed until all are written. ``marks`` prepare additional merges, which are committed last.
    """
    spark = namespace.spark
    should_propagate = update_customers and namespace.table(SILVER).exists()
    if should_propagate:
        has_valid_backlog = has_backlog(_get_existing_tables(namespace, _STATE_TABLES))
        recompute_jobs = [] if has_valid_backlog else [partial(count_totals, namespace)]
        delta_count, *_ = run_concurrently(
            spark,
            [
                partial(_record_deltas, namespace, edits, has_valid_backlog),
                *recompute_jobs,
            ],
        )
    commits = run_concurrently(spark, [*(edit.prepare for edit in edits), *marks])
    rows_written = run_concurrently(spark, commits[: len(edits)])
    if (
        should_propagate
        and backlog_share
        and delta_count < backlog_share * _estimate_customer_count(namespace)
    ):
        _retain_backlog(namespace)
    elif should_propagate:
        _update_customers(namespace, scope)
    run_concurrently(spark, commits[len(edits) :])
    return {
        edit.name: row_count
        for edit, row_count in zip(edits, rows_written, strict=True)
    }


def has_pending_deltas(namespace: Namespace) -> bool:
    """Return whether a backlog or a failed batch left deltas that may not have been applied to silver and gold."""
    return (
        namespace.table(PENDING_DELTAS).exists()
        and not namespace.read(PENDING_DELTAS).isEmpty()
    )


def flush_backlog(namespace: Namespace) -> int:
    """Apply all pending deltas to silver and gold, and return the number of customers affected."""
    if not has_pending_deltas(namespace):
        return 0
    customer_count = (
        namespace.read(PENDING_DELTAS).select(totals.CUSTOMER_KEY).distinct().count()
    )
    with staging(namespace.spark) as scope:
        apply_edits(namespace, [], scope)
    return customer_count


def read_current(namespace: Namespace, name: str) -> DataFrame:
    """Read a table, applying any pending deltas if it is silver or gold. No table is written.

    Only customers in the backlog are recomputed, using their stored totals. After a failed batch, or if another job
    has written to the orders or reviews, they are recomputed from their history instead. While a backlog exists,
    call this only between batches, because it reads several tables.
    """
    if name not in _DERIVED_TABLE_BUILDERS or not has_pending_deltas(namespace):
        return namespace.snapshot(name)
    tables = _get_existing_tables(namespace, _STATE_TABLES)
    deltas = namespace.read(PENDING_DELTAS)
    customers = deltas.select(totals.CUSTOMER_KEY).distinct()
    with staging(namespace.spark) as scope:
        if has_backlog(tables):
            updated_totals = _compute_updated_totals(namespace, deltas, scope)
        else:
            source_tables = [table for table in _DELTA_BUILDERS if table in tables]
            customer_history = {
                table: match(
                    namespace.snapshot(table), customers, totals.CUSTOMER_KEY, "semi"
                )
                for table in source_tables
            }
            updated_totals = recent_dates.build_initial_totals(
                *(_DELTA_BUILDERS[table](df) for table, df in customer_history.items())
            )
        updated_rows, customers = materialize(
            _DERIVED_TABLE_BUILDERS[name](updated_totals)
        ), materialize(customers)
    return match(
        namespace.snapshot(name), customers, totals.CUSTOMER_KEY, "anti"
    ).unionByName(updated_rows)


def enrich_with_cached_labels(
    namespace: Namespace, reviews: DataFrame, enrich: Enricher
) -> DataFrame:
    """Enrich reviews, reusing the labels in the enriched table for those whose text is unchanged."""
    join_keys = [*log.ORDER_KEY, "review_text"]
    stored = namespace.table(ENRICHED).read_matching(reviews.select(log.ORDER_KEY))
    cached_labels = stored.select(*join_keys, *ENRICHMENT.names).dropDuplicates(
        join_keys
    )
    return enrich_unlabelled_reviews(match(reviews, cached_labels, join_keys), enrich)


def prepare_for_changes(namespace: Namespace) -> dict[str, int]:
    """Run the setup that would slow down the first batch after a refresh; return each layer's key range count.

    Layers that have no key ranges yet are range-partitioned, which rewrites them, and the totals are computed.
    """
    layers = _get_existing_tables(namespace, _MERGE_KEYS)

    def ensure_range_partitioned(name: str) -> None:
        if layers[name].ranges(_MERGE_KEYS[name]) is None:
            layers[name].cut(_MERGE_KEYS[name])

    run_concurrently(
        namespace.spark, (partial(ensure_range_partitioned, name) for name in layers)
    )
    if SILVER in layers:
        count_totals(namespace)
    return {
        name: len(table.ranges(_MERGE_KEYS[name]).sizes)
        for name, table in layers.items()
    }


def count_totals(namespace: Namespace) -> None:
    """Recompute all customer totals from the stored orders and enriched reviews, unless they are up to date."""
    table = namespace.table(CUSTOMER_TOTALS)
    label = _current_versions_label(namespace)
    if table.label != label:
        deltas = (
            _DELTA_BUILDERS[name](source.read())
            for name, source in _get_existing_tables(namespace, _DELTA_BUILDERS).items()
        )
        table.replace(
            totals.settled(recent_dates.build_initial_totals(*deltas)),
            label=label,
            keys=totals.CUSTOMER_KEY,
        )


def estimate_merge_footprints(
    table: Table, changes: DataFrame, batch: Column
) -> DataFrame:
    """Estimate the cost of merging each ``batch`` of a change log into a table range-partitioned by order id.

    Returns, per batch and against the table's current state, the ``changed_orders``, the ``touched_ranges``, the
    ``rewritten_rows`` in those ranges and their ``share`` of the table. Once that share is near 1, larger batches
    add no cost. Only ids are read.
    """
    ranges = table.ranges(log.ORDER_KEY)
    if ranges is None:
        raise ValueError(
            f"{table.name} has no ranges of orders yet, so its first merge rewrites all of it"
        )
    by_range = ranges.place(changes).groupBy(batch.alias("batch"), RANGE_COLUMN)
    range_sizes = table.spark.table(table.name).groupBy(RANGE_COLUMN).count()
    touched_ranges = (
        by_range.agg(count_distinct(*log.ORDER_KEY).alias("orders"))
        .join(range_sizes, RANGE_COLUMN, "left")
        .fillna(0, ["count"])
    )
    return touched_ranges.groupBy("batch").agg(
        F.sum("orders").alias("changed_orders"),
        count("*").alias("touched_ranges"),
        F.sum("count").alias("rewritten_rows"),
        safe_divide(F.sum("count"), lit(table.read().count())).alias("share"),
    )


@dataclass(frozen=True)
class TableEdit:
    """An edit that replaces all rows matching ``keys`` in table ``name`` with ``rows``."""

    namespace: Namespace
    name: str
    keys: DataFrame
    rows: DataFrame

    def differences(self) -> list[DataFrame]:
        if self.name not in _DELTA_BUILDERS:
            return []
        old_rows = self.namespace.table(self.name).read_matching(self.keys)
        return [
            _DELTA_BUILDERS[self.name](old_rows, totals.TAKEN_BACK),
            _DELTA_BUILDERS[self.name](self.rows, totals.ADDED),
        ]

    def prepare(self) -> Callable[[], int]:
        return self.namespace.table(self.name).prepare_merge(
            self.rows, log.ORDER_KEY, deleted=self.keys
        )


class _ChangeBatch:
    """The unapplied changes for one bronze table."""

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        changes: DataFrame,
        scope: IntermediateScope,
    ):
        self._namespace = namespace
        self._name = name
        self._stage = scope
        self._applied = namespace.table(f"{name}_applied_changes")
        # A full reload of the bronze table invalidates the record of previously applied changes.
        self._load = namespace.table(name).load
        if self._applied.label != self._load:
            self._applied.reset(
                changes.select(_VERSION_COLUMNS).schema, label=self._load
            )
        pending = scope.write(
            log.get_unapplied_changes(
                changes, self._applied.read_matching(changes.select(log.ORDER_KEY))
            )
        )
        self.size = pending.rows
        self._changes = pending.read(namespace.spark)

    def edits(self, enrich: Enricher) -> list[TableEdit]:
        keys = self._changes.select(log.ORDER_KEY)
        upserts = exclude_erased_customers(
            self._namespace, log.get_upserts(self._changes)
        )
        upserts_by_table = {self._name: upserts}
        if self._name == BRONZE_REVIEWS and self._namespace.table(ENRICHED).exists():
            upserts_by_table[ENRICHED] = self._stage.keep(
                enrich_with_cached_labels(self._namespace, upserts, enrich)
            )
        return [
            TableEdit(self._namespace, name, keys, df)
            for name, df in upserts_by_table.items()
        ]

    def prepare(self) -> Callable[[], int]:
        """Prepare the merge that marks the changes as applied, and return its commit function."""
        return self._applied.prepare_merge(
            self._changes.select(_VERSION_COLUMNS), log.ORDER_KEY, label=self._load
        )


def _record_deltas(
    namespace: Namespace, edits: Sequence[TableEdit], has_valid_backlog: bool
) -> int:
    """Add the edits' deltas to the pending deltas table and return its new row count.

    Must run before the merges, which lose the previous customer of any reassigned or deleted row. Customers from a
    failed batch stay pending so that their silver and gold rows are written on the next run. For the same reason,
    new deltas are not netted against pending ones until the merges have succeeded.
    """
    pending_table = namespace.table(PENDING_DELTAS)
    previous_deltas = (
        pending_table.read()
        if pending_table.exists()
        else namespace.read(SILVER).limit(0)
    )
    carried_over = (
        previous_deltas if has_valid_backlog else totals.zero_deltas(previous_deltas)
    )
    net_deltas = totals.compute_net_deltas(
        carried_over.limit(0),
        *(deltas for edit in edits for deltas in edit.differences()),
    )
    return pending_table.replace(union_by_name(carried_over, net_deltas))


def _retain_backlog(namespace: Namespace) -> None:
    pending_table = namespace.table(PENDING_DELTAS)
    pending_table.rewrite(
        totals.shortened,
        label=backlog_label(_get_existing_tables(namespace, _STATE_TABLES)),
    )
    pending_table.expire(pending_table.folders_in_use())


def _estimate_customer_count(namespace: Namespace) -> int:
    """Estimate the number of customers in the totals table without scanning it."""
    return sum(
        namespace.table(CUSTOMER_TOTALS).ranges(totals.CUSTOMER_KEY).sizes.values()
    )


def _compute_updated_totals(
    namespace: Namespace, deltas: DataFrame, scope: IntermediateScope
) -> DataFrame:
    """Return the totals of the customers in ``deltas``, with those deltas applied."""
    stored_totals = namespace.table(CUSTOMER_TOTALS).read_matching(
        deltas.select(totals.CUSTOMER_KEY)
    )
    needs_refill = recent_dates.needs_date_refill()
    staged = scope.write(
        recent_dates.apply_deltas(stored_totals, deltas), used_up=count_if(needs_refill)
    )
    updated_totals = staged.read(namespace.spark)
    if not staged.metrics["used_up"]:
        return updated_totals
    customers_to_refill = scope.keep(
        updated_totals.filter(needs_refill).select(totals.CUSTOMER_KEY)
    )
    return scope.keep(
        recent_dates.refilled(
            updated_totals, customers_to_refill, namespace.read(BRONZE_ORDERS)
        )
    )


def _update_customers(namespace: Namespace, scope: IntermediateScope) -> None:
    """Apply the pending deltas to the totals, silver and gold, deleting customers with no orders from both layers."""
    pending_table = namespace.table(PENDING_DELTAS)
    deltas = pending_table.read()
    updated_totals = _compute_updated_totals(namespace, deltas, scope)
    totals_with_order_changes = match(
        updated_totals,
        deltas.filter(~totals.is_review_only_delta()),
        totals.CUSTOMER_KEY,
        "semi",
    )

    def build_merge_job(
        name: str, transform: Callable[[DataFrame], DataFrame], label: str | None = None
    ) -> Callable[[], int]:
        customers = totals_with_order_changes if name == SILVER else updated_totals
        return partial(
            namespace.table(name).merge,
            transform(customers),
            totals.CUSTOMER_KEY,
            deleted=customers,
            label=label,
        )

    layer_merges = [
        build_merge_job(name, _DERIVED_TABLE_BUILDERS[name])
        for name in _get_existing_tables(namespace, _DERIVED_TABLE_BUILDERS)
    ]
    run_concurrently(
        namespace.spark,
        [
            build_merge_job(
                CUSTOMER_TOTALS, totals.settled, _current_versions_label(namespace)
            ),
            *layer_merges,
        ],
    )
    pending_table.reset(deltas.schema)
    pending_table.expire(pending_table.folders_in_use())


def _current_versions_label(namespace: Namespace) -> str:
    return source_versions_label(_get_existing_tables(namespace, _DELTA_BUILDERS))


def _get_existing_tables(
    namespace: Namespace, names: Iterable[str]
) -> dict[str, Table]:
    return {
        name: namespace.table(name) for name in names if namespace.table(name).exists()
    }
