"""Erase customer data from a namespace and prevent it from being re-ingested."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, explode, regexp_replace, sha2, split

from shopvoice.functions.dates import timestamp_literal
from shopvoice.functions.expressions import ColumnOrName
from shopvoice.operators.joins import match, union_by_name
from shopvoice.plans.editions import totals_kept_in_step
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.scratch import staging
from shopvoice.sources.tables import ChangeCounts, StoredTable, Table
from shopvoice.sources.threads import run_concurrently

ERASED_CUSTOMERS = "erased_customers"

_CUSTOMER_HASH_COL = "customer_sha256"
_TEXT_HASH_COL = "_text_sha256"
_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"
)


def erase_customers(namespace: Namespace, customers: DataFrame) -> DataFrame:
    """Delete all data for the given ``customer_id`` values and return each table's row counts before and after.

    Rows are deleted from every table with that column, including streaming job state. A quarantined line is
    deleted if any of its fields or words matches one of the ids, ignoring punctuation. Text stored without a
    customer id, as in a model response cache, is retained only if a remaining review has the same text. Hashes of
    the ids are stored so that loads, streams and change logs cannot reintroduce these customers; see
    :func:`exclude_erased_customers`.

    Only the key ranges, batches or unpartitioned tables containing affected rows are rewritten, plus any table with
    a key range named after an erased id. Nothing is recomputed or re-enriched, and repeating the call completes an
    interrupted run. Superseded versions are then expired; :meth:`Namespace.unused_folders` lists those that the
    library is not allowed to delete.
    """
    with staging(namespace.spark) as scope:
        erased_ids = scope.keep(customers.select("customer_id").dropna().distinct())
        namespace.table(ERASED_CUSTOMERS).merge(
            erased_ids.select(_sha256("customer_id").alias(_CUSTOMER_HASH_COL)),
            [_CUSTOMER_HASH_COL],
        )
        tables = namespace.stored_tables()

        def find_tables_with(column: str) -> list[str]:
            return [
                name for name, table in tables.items() if column in table.read().columns
            ]

        def delete_from_tables(
            names: list[str], delete: Callable[[StoredTable], ChangeCounts]
        ) -> list[tuple[str, int, int, int]]:
            return run_concurrently(
                namespace.spark,
                (
                    partial(_delete_and_count, name, tables[name], delete)
                    for name in names
                ),
            )

        customer_tables = find_tables_with("customer_id")
        with totals_kept_in_step(tables):
            report = delete_from_tables(
                customer_tables, partial(_delete_customers, erased_ids)
            )
        report += delete_from_tables(
            find_tables_with("raw_line"),
            partial(_delete_customer_raw_lines, erased_ids),
        )
        reviews = [
            tables[name].read()
            for name in find_tables_with("review_text")
            if name in customer_tables
        ]
        text_tables = [
            name
            for name in find_tables_with("review_text")
            if name not in customer_tables
        ]
        report += delete_from_tables(
            text_tables, partial(_delete_orphaned_texts, reviews)
        )
    namespace.expire()
    return namespace.spark.createDataFrame(report, _REPORT_SCHEMA)


def exclude_erased_customers(namespace: Namespace, df: DataFrame) -> DataFrame:
    """Filter out rows whose ``customer_id`` has been erased from this namespace."""
    erased_table = namespace.table(ERASED_CUSTOMERS)
    if not erased_table.exists():
        return df
    return match(
        df.withColumn(_CUSTOMER_HASH_COL, _sha256("customer_id")),
        erased_table.read(),
        [_CUSTOMER_HASH_COL],
        "anti",
    ).drop(_CUSTOMER_HASH_COL)


def find_inactive_customers(
    orders: DataFrame, reviews: DataFrame, since: date
) -> DataFrame:
    """Return the customers whose latest order or review is before ``since``. Rows with a null date are ignored."""
    activity = union_by_name(
        orders.select("customer_id", col("order_date").alias("at")),
        reviews.select("customer_id", col("review_date").alias("at")),
    )
    latest_activity = (
        activity.dropna().groupBy("customer_id").agg(F.max("at").alias("at"))
    )
    return latest_activity.filter(
        col("at") < timestamp_literal(since.isoformat())
    ).select("customer_id")


def _sha256(text: ColumnOrName) -> Column:
    return sha2(text, 256)


def _delete_and_count(
    name: str, table: StoredTable, delete: Callable[[StoredTable], ChangeCounts]
) -> tuple[str, int, int, int]:
    table.recover()
    rows_before = table.read().count()
    rows_erased = delete(table).rows_affected
    return name, rows_before, rows_erased, rows_before - rows_erased


def _delete_customers(erased_ids: DataFrame, table: StoredTable) -> ChangeCounts:
    change_counts = table.delete(erased_ids)
    if isinstance(table, Table):
        table.forget(erased_ids)
    return change_counts


def _delete_customer_raw_lines(
    erased_ids: DataFrame, table: StoredTable
) -> ChangeCounts:
    def strip_non_alphanumeric(text: ColumnOrName) -> Column:
        return regexp_replace(text, r"[^\p{L}\p{N}]", "").alias("name")

    tokens = array_union(split("raw_line", r"[,;:\t]"), split("raw_line", r"[,;:\s]"))
    exploded = table.read().select(
        _sha256("raw_line").alias(_TEXT_HASH_COL), explode(tokens).alias("piece")
    )
    candidate_ids = exploded.select(
        _TEXT_HASH_COL, strip_non_alphanumeric("piece")
    ).filter(col("name") != "")
    return _delete_by_text_hash(
        table,
        "raw_line",
        match(
            candidate_ids,
            erased_ids.select(strip_non_alphanumeric("customer_id")),
            ["name"],
            "semi",
        ),
    )


def _delete_orphaned_texts(
    reviews: list[DataFrame], table: StoredTable
) -> ChangeCounts:
    texts = table.read()
    text_hash = _sha256("review_text").alias(_TEXT_HASH_COL)
    remaining_hashes = union_by_name(
        *(df.select(text_hash) for df in [texts.limit(0), *reviews])
    ).distinct()
    return _delete_by_text_hash(
        table,
        "review_text",
        match(texts.select(text_hash), remaining_hashes, [_TEXT_HASH_COL], "anti"),
    )


def _delete_by_text_hash(
    table: StoredTable, column: str, hashes: DataFrame
) -> ChangeCounts:
    with staging(table.spark) as scope:
        hashes_to_delete = scope.keep(hashes.select(_TEXT_HASH_COL).distinct())

        def join_on_hash(how: str, df: DataFrame) -> DataFrame:
            return match(
                df.withColumn(_TEXT_HASH_COL, _sha256(column)),
                hashes_to_delete,
                [_TEXT_HASH_COL],
                how,
            ).drop(_TEXT_HASH_COL)

        return table.revise(
            partial(join_on_hash, "semi"), partial(join_on_hash, "anti")
        )
