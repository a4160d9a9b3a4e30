"""Tests for deleting by any column while rewriting only the partitions with matching rows."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from shopvoice.plans import layers
from shopvoice.plans.erasure import erase_customers
from shopvoice.plans.incremental import (
    CUSTOMER_TOTALS,
    apply_change_batch,
    count_totals,
    prepare_for_changes,
)
from shopvoice.schemas import BRONZE_ORDERS, ORDER_CHANGES, ORDERS, SILVER
from shopvoice.sources import key_ranges
from shopvoice.sources.catalog import CatalogEntry
from shopvoice.sources.tables import ChangeCounts
from tests.support import (
    to_multiset,
    broken,
    day,
    get_matching_files,
    create_df,
    reopen_namespace,
)
from tests.test_erasure import find_files_containing, make_erasure_requests

VISITS_SCHEMA = "customer_id string, page bigint, month date"
MONTHS = [date(2026, 1, 1), date(2026, 2, 1), None]
ROWS = [
    ("gone", 1, MONTHS[0]),
    ("stays", 2, MONTHS[1]),
    ("gone", 3, None),
    ("gone", 3, None),
    (None, 4, None),
]


def test_deleting_customer_rewrites_only_affected_key_ranges(spark, namespace):
    table = namespace.table("visits")
    customer_col = when(col("id").isin(7, 8, 19_000), "gone").otherwise("stays")
    table.replace(
        spark.range(20_000).withColumn("customer_id", customer_col),
        keys=["id"],
        label="first",
    )
    files_before = get_matching_files(table, "true")
    counts = table.delete(make_erasure_requests(spark, "gone", "gone", "unknown"))
    assert (
        counts.rows_affected == 3
        and 0 < counts.rows_written < 2000
        and len(files_before - get_matching_files(table, "true")) == 2
    )
    assert to_multiset(
        reopen_namespace(namespace).read("visits").select("customer_id")
    ) == {("stays",): 19_997}
    assert table.label == "first"
    namespace.expire()
    assert (
        namespace.unused_folders()
        == list(find_files_containing(namespace, "gone"))
        == []
    )
    assert (
        table.merge(spark.range(7, 8).withColumn("customer_id", lit("new")), ["id"])
        < 1000
    )


def test_delete_rewrites_null_and_emptied_partitions_and_skips_unaffected(
    spark, namespace
):
    table = namespace.partitioned("visits", "month")
    table.replace(create_df(spark, ROWS, VISITS_SCHEMA))
    unaffected_files = get_matching_files(table, "page = 2")
    assert (
        table.delete(make_erasure_requests(spark, "gone")) == ChangeCounts(3, 1)
        and get_matching_files(table, "page = 2") == unaffected_files
    )
    namespace.expire()
    assert (
        to_multiset(table.read())
        == to_multiset(reopen_namespace(namespace).read("visits"))
        == to_multiset([ROWS[1], ROWS[4]])
    )
    assert (
        namespace.unused_folders()
        == list(find_files_containing(namespace, "gone"))
        == []
    )
    assert table.delete(make_erasure_requests(spark, None)) == ChangeCounts(1, 0)


@pytest.mark.parametrize("kind", ["plain", "ranged", "monthly"])
def test_unmatched_or_failed_delete_leaves_table_unchanged(
    spark, namespace, monkeypatch, kind
):
    monkeypatch.setattr(key_ranges, "MIN_ROWS_PER_RANGE", 1)
    table = (
        namespace.partitioned("visits", "month")
        if kind == "monthly"
        else namespace.table("visits")
    )
    table.replace(
        create_df(spark, ROWS, VISITS_SCHEMA),
        **({"keys": ["page"]} if kind == "ranged" else {}),
    )
    assert (
        table.delete(make_erasure_requests(spark, "unknown")) == ChangeCounts(0, 0)
        and len(table.versions()) == 1
    )
    with pytest.raises(PySparkException, match="out of order"):
        table.revise(lambda df: df, broken)

    original_move = CatalogEntry.move
    failures = iter([OSError("the metastore is away")])

    def flaky_move(entry, *args):
        if failure := next(failures, None):
            raise failure
        original_move(entry, *args)

    monkeypatch.setattr(CatalogEntry, "move", flaky_move)
    with pytest.raises(OSError, match="metastore is away"):
        table.delete(make_erasure_requests(spark, "gone"))
    assert (
        to_multiset(table.read())
        == to_multiset(reopen_namespace(namespace).read("visits"))
        == to_multiset(ROWS)
    )


def test_totals_are_rebuilt_after_direct_delete_but_not_compaction_or_erasure(
    spark, namespace
):
    orders_table = namespace.table(BRONZE_ORDERS)
    totals_table = namespace.table(CUSTOMER_TOTALS)
    rows = [
        (f"O{i}", customer, "Lamp", day(1), 1.0)
        for i, customer in enumerate(["gone", "a", "a", "b"])
    ]
    orders_table.replace(create_df(spark, rows, ORDERS).repartition(4, "order_id"))
    layers.build_silver(namespace)
    count_totals(namespace)
    totals_load = totals_table.load
    location_before = orders_table.location
    orders_table.compact(rows_per_file=100)
    assert orders_table.location != location_before
    prepare_for_changes(namespace)
    erase_customers(namespace, make_erasure_requests(spark, "gone"))

    def upsert_order_and_get_spend(change_id):
        change = (
            change_id,
            day(2),
            "upsert",
            f"O{change_id}",
            "a",
            "Lamp",
            day(2),
            5.0,
        )
        apply_change_batch(namespace, create_df(spark, [change], ORDER_CHANGES))
        return dict(
            namespace.read(SILVER).select("customer_id", "total_spend").collect()
        )

    assert (
        upsert_order_and_get_spend(8) == {"a": 7.0, "b": 1.0}
        and totals_table.load == totals_load
    )
    orders_table.delete(create_df(spark, [("O1",)], "order_id string"))
    assert (
        upsert_order_and_get_spend(9) == {"a": 11.0, "b": 1.0}
        and totals_table.load != totals_load
    )
