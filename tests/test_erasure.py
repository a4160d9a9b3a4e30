"""Tests for customer data erasure. The reviews and feed lines are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shopvoice.plans.erasure import erase_customers
from shopvoice.plans.refresh import RefreshOptions, refresh_from_files
from shopvoice.schemas import (
    BRONZE_ORDERS,
    ORDER_CHANGES,
    ORDERS,
    REJECTED_ORDER_LINES,
    REVIEWS,
    SILVER,
)
from shopvoice.sources import key_ranges
from shopvoice.streaming import aggregates, ingest
from shopvoice.streaming.sources import read_parquet_stream
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    to_multiset,
    broken,
    column,
    day,
    create_df,
    reopen_namespace,
    settings,
)

EDGE_CASE_TABLES = make_edge_case_tables()
VISITS_SCHEMA = "customer_id string, page bigint"


def make_erasure_requests(spark, *customers):
    return create_df(spark, zip(customers), "customer_id string")


def find_files_containing(namespace, *search_terms):
    """Yield files of any format that contain a search term, excluding folders listed for deletion."""
    excluded_dirs = [
        Path(folder.removeprefix("file:")) for folder in namespace.unused_folders()
    ]
    for path in Path(namespace.folder.path.removeprefix("file:")).rglob("*"):
        if path.is_file() and not any(map(path.is_relative_to, excluded_dirs)):
            content = (
                pq.ParquetFile(path).read().to_pylist()
                if path.suffix == ".parquet"
                else path.read_bytes()
            )
            if any(term in repr(content) for term in search_terms):
                yield path


def test_interrupted_erasure_completes_on_retry_and_purges_files(
    spark, namespace, monkeypatch
):
    visits_df = create_df(
        spark, [("gone", 1), ("gone", 1), ("Gone", 2), (None, 3)], VISITS_SCHEMA
    )
    for name in ("first", "first", "second"):
        namespace.table(name).replace(visits_df)
    requests_df = make_erasure_requests(spark, "gone", None)
    second_table = namespace.table("second")
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="out of order"
    ):
        patch.setattr(
            second_table,
            "rewrite",
            lambda change: type(second_table).rewrite(second_table, broken),
        )
        erase_customers(namespace, requests_df)
    assert to_multiset(erase_customers(namespace, requests_df)) == to_multiset(
        [("first", 2, 0, 2), ("second", 4, 2, 2)]
    )
    assert (
        to_multiset(namespace.read("first"))
        == to_multiset(second_table.read())
        == to_multiset([("Gone", 2), (None, 3)])
    )
    assert (
        namespace.unused_folders()
        == list(find_files_containing(namespace, "gone"))
        == []
    )


@pytest.mark.parametrize("keys", [["customer_id"], ["customer_id", "page"]])
def test_erasure_removes_customer_id_from_range_partition_names(
    spark, namespace, monkeypatch, keys
):
    monkeypatch.setattr(key_ranges, "MIN_ROWS_PER_RANGE", 10)
    rows = [(f"C{i}", i) for i in range(10, 50)]
    namespace.table("visits").replace(
        create_df(spark, rows, VISITS_SCHEMA), keys=keys, label="first"
    )
    reopened = reopen_namespace(namespace)
    hex_id = b"C20".hex().upper()
    table = reopened.table("visits")
    range_starts = table.entry.partitions()
    assert any(hex_id in start for start in range_starts)

    erase_customers(reopened, make_erasure_requests(spark, "C21"))
    assert table.entry.partitions() == range_starts
    erase_customers(reopened, make_erasure_requests(spark, "C20"))
    assert not any(hex_id in start for start in table.entry.partitions())
    assert (
        list(find_files_containing(reopened, "C20", hex_id)) == []
        and table.label == "first"
    )
    assert (
        to_multiset(table.read())
        == to_multiset(reopen_namespace(namespace).read("visits"))
        == to_multiset(rows[:10] + rows[12:])
    )
    assert sorted(Path(path).parent.name for path in reopened.unused_folders()) == [
        "_definitions",
        "visits.versions",
    ]


def test_streams_purge_erased_customer_and_do_not_reingest_them(
    spark, namespace, tmp_path
):
    def run_streams(target_namespace, amount):
        for name, schema, values in (
            ("orders", ORDERS, (None, amount)),
            ("reviews", REVIEWS, (f"Paid {amount}", None)),
        ):
            rows = [
                ("O1", customer, "Lamp", *values) for customer in ("LEAVER", "STAYER")
            ]
            create_df(spark, rows, schema).write.mode("append").parquet(
                str(tmp_path / name)
            )
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            aggregates.maintain_summary(
                target_namespace,
                read_parquet_stream(spark, f"{tmp_path}/orders", ORDERS),
            ).awaitTermination()
            reviews_stream = read_parquet_stream(spark, f"{tmp_path}/reviews", REVIEWS)
            ingest.drop_redelivered_reviews(
                target_namespace, reviews_stream
            ).awaitTermination()

    run_streams(namespace, 100.0)
    erase_customers(reopen_namespace(namespace), make_erasure_requests(spark, "LEAVER"))
    run_streams(reopened := reopen_namespace(namespace), 1.0)
    assert to_multiset(
        reopened.read(SILVER).select("customer_id", "total_spend")
    ) == to_multiset([("STAYER", 101.0)])
    assert (
        column(reopened.read(ingest.DISTINCT_REVIEWS), "customer_id") == ["STAYER"] * 2
    )
    assert list(find_files_containing(reopened, "LEAVER")) == []
