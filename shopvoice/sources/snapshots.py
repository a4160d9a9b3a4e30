"""Sync a table with a full snapshot, writing only what has changed.

Changes are detected by comparing sums of 64-bit row hashes, first per key range and then per key. The first pass
shuffles one number per range and task, and only ranges that differ reach the second. Sums support partial
aggregation in any order, so a hot key's rows are never shuffled to a single task. The probability of missing a
change is about 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from shopvoice.functions.expressions import quote_identifier
from shopvoice.operators.joins import match, union_by_name
from shopvoice.sources.key_ranges import RANGE_COLUMN, filter_by_ranges
from shopvoice.sources.scratch import IntermediateScope, staging
from shopvoice.sources.tables import Table

_DIGEST_COLUMN = "_digest"


@dataclass(frozen=True)
class SnapshotDiff:
    """The changed ``keys`` between a table and a snapshot, their count (``size``), and the matching snapshot ``rows``."""

    keys: DataFrame
    size: int
    rows: DataFrame


def sync_snapshot(table: Table, snapshot_df: DataFrame, keys: Sequence[str]) -> int:
    """Merge on ``keys`` so that the table matches the snapshot exactly, and return the number of rows written.

    Keys may be duplicated or null. An identical snapshot is a no-op, an empty one truncates the table, and one with
    different columns is rejected. The snapshot is read up to twice, so it must be deterministic.
    """
    if not table.exists():
        return table.replace(snapshot_df, keys=keys)
    table.check_columns(snapshot_df.schema)
    with staging(table.spark) as stage:
        diff = difference(table, snapshot_df, keys, stage)
        return table.merge(diff.rows, keys, deleted=diff.keys) if diff.size else 0


def difference(
    table: Table, snapshot_df: DataFrame, keys: Sequence[str], stage: IntermediateScope
) -> SnapshotDiff:
    """Diff the table against the snapshot on the snapshot's columns, taking duplicate rows into account.

    Only the table's writer should call this.
    """
    table.recover()
    stored_df, ranges, columns = (
        table.spark.table(table.name),
        table.ranges(keys),
        snapshot_df.drop(RANGE_COLUMN).columns,
    )
    if ranges and len(ranges.sizes) > 1:
        snapshot_df = ranges.place(snapshot_df)
        changed_ranges = [
            start
            for (start,) in _find_changed_groups(
                stored_df, snapshot_df, [RANGE_COLUMN], columns
            ).collect()
        ]
        if len(changed_ranges) < len(ranges.sizes):
            stored_df, snapshot_df = filter_by_ranges(
                stored_df, changed_ranges
            ), stage.keep(filter_by_ranges(snapshot_df, changed_ranges))
    staged_keys = stage.write(
        _find_changed_groups(stored_df, snapshot_df, keys, columns)
    )
    changed_keys_df = staged_keys.read(table.spark)
    return SnapshotDiff(
        changed_keys_df,
        staged_keys.rows,
        match(snapshot_df.drop(RANGE_COLUMN), changed_keys_df, keys, "semi"),
    )


def _find_changed_groups(
    old_df: DataFrame,
    new_df: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    values = [col(quote_identifier(name)) for name in columns]
    digest = xxhash64(*values, *(value.isNull() for value in values)).cast(
        "decimal(20, 0)"
    )
    signed_digests_df = union_by_name(
        old_df.select(*group_keys, (-digest).alias(_DIGEST_COLUMN)),
        new_df.select(*group_keys, digest.alias(_DIGEST_COLUMN)),
    )
    return (
        signed_digests_df.groupBy(*group_keys)
        .agg(F.sum(_DIGEST_COLUMN).alias(_DIGEST_COLUMN))
        .filter(col(_DIGEST_COLUMN) != 0)
        .drop(_DIGEST_COLUMN)
    )
