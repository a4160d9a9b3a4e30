"""Streaming jobs whose results can be updated by late-arriving data: alerts, episodes and order-review pairs.

Spark's session windows and stream-stream joins need a watermark and drop rows that arrive behind it. These
jobs keep their state in range-partitioned tables instead, and each micro-batch recomputes only the affected keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopvoice.operators import timelines
from shopvoice.operators.enrichment import is_negative
from shopvoice.operators.joins import match, union_by_name
from shopvoice.operators.outreach import MIN_NEGATIVE_REVIEWS, buyers
from shopvoice.operators.ranks import top_n_per_group
from shopvoice.plans.erasure import exclude_erased_customers
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.scratch import staging
from shopvoice.sources.tables import BATCH_COLUMN, PartitionedTable, Table
from shopvoice.streaming.runner import batch_label, start

ALERTS = "outreach_alerts"
RAISED_ALERTS = "outreach_alerts_raised"
COMPLAINT_COUNTS = "outreach_alerts_counts"
EPISODES = "complaint_episodes"
ORDER_REVIEW_PAIRS = "order_review_pairs"
PAIRING_INPUT = "order_review_pairs_input"
RECENT_PAIRING_INPUT = "order_review_pairs_recent_input"
RECENT_BATCHES = 8

_CUSTOMER, _ORDER = ["customer_id"], ["order_id"]
_ALERT_SCHEMA = (
    "customer_id string, negative_review_count bigint, qualified_at timestamp_ntz"
)
_COUNT_SCHEMA = "customer_id string, negative_review_count bigint, earliest array<timestamp_ntz>, counted_before bigint"


def raise_alerts(
    namespace: Namespace,
    orders: DataFrame,
    enriched_reviews: DataFrame,
    min_negative: int = MIN_NEGATIVE_REVIEWS,
    every: str | None = None,
) -> StreamingQuery:
    """Raise one alert per customer in the static ``orders`` table when they reach ``min_negative`` negative reviews.

    The alert is appended to that batch's partition of ``outreach_alerts_raised``. ``outreach_alerts`` is
    upserted as later reviews change the count or the date on which the customer qualified.
    """
    counts_table = namespace.table(COMPLAINT_COUNTS).ensure(
        StructType.fromDDL(_COUNT_SCHEMA)
    )
    alerts_table = namespace.table(ALERTS).ensure(StructType.fromDDL(_ALERT_SCHEMA))
    alert_log_table = namespace.partitioned(RAISED_ALERTS).ensure(
        StructType.fromDDL(_ALERT_SCHEMA)
    )
    customers_table = namespace.table(f"{ALERTS}_customers")
    customers_table.replace(
        exclude_erased_customers(namespace, buyers(orders)), keys=_CUSTOMER
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if counts_table.label == batch_label(batch_id):
            return
        with staging(namespace.spark) as stage:
            new_df = stage.keep(batch_df)
            keys_df = new_df.select(_CUSTOMER).distinct()
            totals_df = _update_complaint_counts(
                counts_table.read_matching(keys_df), new_df, min_negative
            )
            updated_df = stage.keep(
                totals_df.join(
                    customers_table.read_matching(keys_df), _CUSTOMER, "semi"
                )
            )
            qualified_df = updated_df.filter(
                col("negative_review_count") >= min_negative
            )
            alert_cols = [
                "customer_id",
                "negative_review_count",
                get("earliest", min_negative - 1).alias("qualified_at"),
            ]
            alert_log_table.replace_partition(
                batch_id,
                qualified_df.filter(col("counted_before") < min_negative).select(
                    alert_cols
                ),
            )
            alerts_table.merge(qualified_df.select(alert_cols), _CUSTOMER)
            counts_table.merge(updated_df, _CUSTOMER, label=batch_label(batch_id))

    complaints_df = enriched_reviews.filter(
        is_negative() & col("customer_id").isNotNull()
    ).select("customer_id", "review_date")
    return start(namespace, ALERTS, complaints_df, process_batch, every)


def _update_complaint_counts(
    existing_df: DataFrame, complaints_df: DataFrame, max_dates: int
) -> DataFrame:
    """Return the updated complaint count and earliest ``max_dates`` review dates for each customer in the batch."""
    batch_counts_df = complaints_df.groupBy(_CUSTOMER).agg(count("*").alias("added"))
    earliest_df = top_n_per_group(
        complaints_df.dropna(), _CUSTOMER, ["review_date"], max_dates
    )
    previous_count = coalesce(F.sum("negative_review_count"), lit(0))
    return (
        union_by_name(
            batch_counts_df,
            earliest_df.select("customer_id", array("review_date").alias("earliest")),
            existing_df,
        )
        .groupBy(_CUSTOMER)
        .agg(
            (previous_count + F.sum("added")).alias("negative_review_count"),
            F.slice(sort_array(flatten(collect_list("earliest"))), 1, max_dates).alias(
                "earliest"
            ),
            previous_count.alias("counted_before"),
        )
    )


def maintain_episodes(
    namespace: Namespace,
    enriched_reviews: DataFrame,
    gap_days: int = timelines.EPISODE_GAP_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each customer's negative reviews into episodes. A late-arriving review may merge two episodes."""
    table = namespace.table(EPISODES).ensure(
        timelines.build_daily_episodes(enriched_reviews).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.label == batch_label(batch_id):
            return
        with staging(namespace.spark) as stage:
            new_df = stage.keep(
                exclude_erased_customers(
                    namespace, timelines.build_daily_episodes(batch_df)
                )
            )
            existing_df = table.read_matching(new_df.select(_CUSTOMER))
            table.merge(
                timelines.merge_episodes(union_by_name(existing_df, new_df), gap_days),
                _CUSTOMER,
                label=batch_label(batch_id),
            )

    return start(
        namespace,
        EPISODES,
        enriched_reviews.select("customer_id", "review_date", "sentiment"),
        process_batch,
        every,
    )


def pair_orders_with_reviews(
    namespace: Namespace,
    orders: DataFrame,
    enriched_reviews: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a left join of each order row to its subsequent reviews, with nulls until a review arrives.

    The output is up to date after every batch. Input rows are appended to a buffer table and merged into their
    key ranges only every ``RECENT_BATCHES`` batches, because scattered IDs make a merge rewrite every range.
    """
    # Put reviews first in the union, because the model's quota is split across the first tasks of a stage.
    events_df = union_by_name(
        enriched_reviews.select(*_ORDER, *_CUSTOMER, "review_date", "sentiment").dropna(
            subset=["order_id", "review_date"]
        ),
        orders.select(*_ORDER, *_CUSTOMER, "order_date").dropna(
            subset=["order_id", "order_date"]
        ),
    ).select(*_ORDER, *_CUSTOMER, "order_date", "review_date", "sentiment")
    state_table = namespace.table(PAIRING_INPUT).ensure(events_df.schema)
    buffer_table = namespace.partitioned(RECENT_PAIRING_INPUT).ensure(events_df.schema)
    pairs_table = namespace.table(ORDER_REVIEW_PAIRS).ensure(events_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _compact_recent_rows(buffer_table, state_table)
        is_replay = buffer_table.has(batch_id) or state_table.label == batch_label(
            batch_id
        )
        with staging(namespace.spark) as stage:
            staged_files = (stage if is_replay else buffer_table).write(
                exclude_erased_customers(namespace, batch_df)
            )
            new_df = staged_files.read(namespace.spark)
            keys_df = new_df.select(_ORDER)
            buffered_df = match(
                buffer_table.read().drop(BATCH_COLUMN),
                keys_df.distinct(),
                _ORDER,
                "semi",
            )
            affected_df = stage.keep(
                union_by_name(state_table.read_matching(keys_df), buffered_df)
            )
            if not is_replay:
                buffer_table.replace_partition(batch_id, staged_files)
                affected_df = union_by_name(affected_df, new_df)
            pairs_table.merge(
                timelines.join_orders_with_reviews(affected_df, affected_df), _ORDER
            )

    return start(namespace, ORDER_REVIEW_PAIRS, events_df, process_batch, every)


def _compact_recent_rows(buffer_table: PartitionedTable, state_table: Table) -> None:
    """Flush the buffer into ``state_table`` once it is full. That table's label detects an interrupted flush."""
    batch_ids = [int(partition) for partition in buffer_table.partitions()]
    if not batch_ids:
        return
    label = batch_label(max(batch_ids))
    buffered_df = buffer_table.read().drop(BATCH_COLUMN)
    if state_table.label != label:
        if len(batch_ids) < RECENT_BATCHES:
            return
        state_table.merge(
            union_by_name(
                state_table.read_matching(buffered_df.select(_ORDER)), buffered_df
            ),
            _ORDER,
            label=label,
        )
    buffer_table.reset(buffered_df.schema)
    buffer_table.expire(buffer_table.folders_in_use())
