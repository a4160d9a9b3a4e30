"""Tests for syncing tables and layers from full snapshot exports. The reviews are synthetic."""

import pytest
from pyspark.errors import PySparkException
from shopvoice.plans import layers
from shopvoice.plans.erasure import erase_customers
from shopvoice.plans.exports import ExportReport, apply_export
from shopvoice.schemas import BRONZE_ORDERS, BRONZE_REVIEWS, ORDERS, REVIEWS
from shopvoice.sources import key_ranges
from shopvoice.sources.scratch import staging
from shopvoice.sources.snapshots import difference, sync_snapshot
from shopvoice.sources.tables import SchemaChangeError
from tests.support import (
    to_multiset,
    broken,
    column,
    day,
    get_matching_files,
    create_df,
)

NOTES_SCHEMA = "id string, first string, `a.b` string"


def test_sync_rewrites_only_changed_key_ranges(
    spark, namespace, as_if_large, monkeypatch
):
    monkeypatch.setattr(key_ranges, "MIN_ROWS_PER_RANGE", 20)
    table = namespace.table("notes")
    rows = [(f"N{i}", "x", None) for i in range(100)]
    assert sync_snapshot(table, create_df(spark, rows, NOTES_SCHEMA), ["id"]) == 100
    files_before = get_matching_files(table, "true")
    assert (
        sync_snapshot(table, create_df(spark, rows[::-1], NOTES_SCHEMA), ["id"]) == 0
        and get_matching_files(table, "true") == files_before
    )

    rows[3:5] = [("N3", None, "x")]
    assert (
        sync_snapshot(table, create_df(spark, rows, NOTES_SCHEMA), ["id"]) == 19
        and len(files_before & get_matching_files(table, "true")) == 4
    )
    with pytest.raises(PySparkException, match="out of order"):
        sync_snapshot(table, broken(create_df(spark, rows[:50], NOTES_SCHEMA)), ["id"])
    with pytest.raises(SchemaChangeError):
        sync_snapshot(table, create_df(spark, rows, NOTES_SCHEMA).drop("first"), ["id"])
    assert to_multiset(table.read()) == to_multiset(rows)
    assert (
        sync_snapshot(table, create_df(spark, [], NOTES_SCHEMA), ["id"]) == 0
        and table.read().isEmpty()
    )


def test_diff_detects_duplicates_null_keys_and_moved_values(spark, namespace):
    unchanged_rows = [
        ("same", "a", "b"),
        ("same", "a", "b"),
        ("same", None, None),
        ("", "", ""),
    ]
    old_rows = [
        ("twice", "a", "b"),
        ("gone", None, None),
        ("split", "ab", "c"),
        ("swap", "a", "b"),
        ("swap", "c", "d"),
    ]
    new_rows = [
        *[("twice", "a", "b")] * 3,
        ("split", "a", "bc"),
        ("swap", "a", "d"),
        ("swap", "c", "b"),
        (None, None, None),
    ]
    table = namespace.table("notes")
    table.replace(
        create_df(
            spark, [*unchanged_rows, *old_rows, ("blank", None, "")], NOTES_SCHEMA
        )
    )
    with staging(spark) as stage:
        diff = difference(
            table,
            create_df(
                spark, [*new_rows, ("blank", "", ""), *unchanged_rows], NOTES_SCHEMA
            ),
            ["id"],
            stage,
        )
        assert (
            set(column(diff.keys, "id"))
            == {"twice", "gone", "split", "swap", "blank", None}
            and diff.size == 6
        )
        assert to_multiset(diff.rows) == to_multiset([*new_rows, ("blank", "", "")])


def test_export_does_not_restore_erased_customers(spark, namespace):
    orders = [
        ("O1", "A", "Lamp", day(1), 1.0),
        ("O2", "B", "Lamp", day(2), 2.0),
        ("O3", "B", "Mug", None, None),
    ]
    with pytest.raises(LookupError, match="needs a full refresh"):
        apply_export(namespace, create_df(spark, orders, ORDERS))
    namespace.table(BRONZE_ORDERS).replace(create_df(spark, orders[:2], ORDERS))
    erase_customers(namespace, create_df(spark, [("A",)], "customer_id string"))
    assert apply_export(namespace, create_df(spark, orders, ORDERS)) == ExportReport(
        {BRONZE_ORDERS: 1}, {BRONZE_ORDERS: 2}
    )
    assert to_multiset(namespace.read(BRONZE_ORDERS)) == to_multiset(orders[1:])
