"""Tests for the medallion layers and full refreshes."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, month

from shopvoice.operators.customers import customer_analytics, customer_summary
from shopvoice.plans import campaign, cleaning, layers
from shopvoice.plans.refresh import RefreshOptions, demo_refresh, full_refresh
from shopvoice.schemas import (
    BRONZE_ORDERS,
    BRONZE_REVIEWS,
    DRAFTS,
    ENRICHED,
    GOLD,
    ORDERS,
    REVIEWS,
    SILVER,
)
from shopvoice.sources.conform import SchemaMismatchError, map_orders
from tests import by_hand
from tests.support import ENRICHER, to_multiset, column, day, create_df

ORDER_ROWS = [
    ("O1", "A'", "Lamp", day(1), 10.00),
    ("O2", "A'", "Lamp", day(3), 10.01),
    ("O3", "B", "Lamp", day(2), None),
    ("O4", "C", "Lamp", day(4), 5.00),
    ("O4", "C", "Lamp", day(4), 5.00),
    (None, "C", "Lamp", day(5), 20.00),
    ("O5", None, "Lamp", day(6), 7.00),
    ("O6", "D", "Lamp", None, -10.00),
    ("O7", "D", "Lamp", None, -10.01),
]
# Synthetic reviews.
REVIEW_ROWS = [
    ("O1", "A'", "Lamp", "It broke.", day(2)),
    ("O2", "A'", "Lamp", "Not good.", day(59.5)),
    ("O9", "A'", "Lamp", None, day(60)),
    (None, "C", "Lamp", "Rude staff.", day(90.9)),
    ("O5", None, "Lamp", "Late parcel.", day(91)),
    ("O8", "Z", "Lamp", "Bad.", None),
]
GOLD_ROWS = [
    ("A'", 2, 20.01, 10.01, day(3), 3, 2),
    ("B", 1, None, None, day(2), 0, 0),
    ("C", 2, 30.00, 10.00, day(5), 0, 1),
    ("D", 2, -20.01, -10.01, None, 0, 0),
    (None, 1, 7.00, 7.00, day(6), 0, 0),
]
ROW_COUNTS = {
    BRONZE_ORDERS: 9,
    BRONZE_REVIEWS: 6,
    SILVER: 5,
    ENRICHED: 6,
    GOLD: 5,
    DRAFTS: 1,
}


@pytest.fixture
def orders(spark):
    return create_df(spark, ORDER_ROWS, ORDERS)


@pytest.fixture
def reviews(spark):
    return create_df(spark, REVIEW_ROWS, REVIEWS)


def test_gold_handles_nulls_duplicates_and_unknown_customers(orders, reviews):
    assert to_multiset(
        customer_analytics(customer_summary(orders), ENRICHER(reviews))
    ) == to_multiset(GOLD_ROWS)


def test_full_refresh_is_idempotent(namespace, orders, reviews):
    for _ in range(2):
        assert (
            full_refresh(namespace, orders, reviews, RefreshOptions(ENRICHER)).rows
            == ROW_COUNTS
        )
    assert to_multiset(namespace.read(BRONZE_ORDERS)) == to_multiset(ORDER_ROWS)
    assert to_multiset(namespace.read(ENRICHED)) == to_multiset(
        map(by_hand.enriched, REVIEW_ROWS)
    )
    assert to_multiset(namespace.read(GOLD)) == to_multiset(GOLD_ROWS)
    [draft] = namespace.read(DRAFTS).collect()
    assert (draft.customer_id, draft.negative_review_count, draft.error) == (
        "A'",
        2,
        None,
    )
    assert (
        "A'" in draft.prompt
        and "A'" in draft.draft_email
        and len(draft.draft_email.split()) < 100
    )


def test_task_retries_do_not_change_results(namespace, orders, reviews):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the machine is gone")

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    options = RefreshOptions(lambda df: inject_failure(ENRICHER(df)))
    assert (
        full_refresh(
            namespace, inject_failure(orders), inject_failure(reviews), options
        ).rows
        == ROW_COUNTS
    )
    assert to_multiset(namespace.read(GOLD)) == to_multiset(GOLD_ROWS)


def test_unavailable_model_does_not_fail_refresh(namespace, orders, reviews):
    full_refresh(
        namespace, orders, reviews, RefreshOptions(ENRICHER, "retired", min_negative=1)
    )
    drafts = namespace.read(DRAFTS).collect()
    assert sorted(draft.customer_id for draft in drafts) == ["A'", "C"]
    assert all(
        draft.draft_email is None and "'retired' is not available" in draft.error
        for draft in drafts
    )


def test_campaign_contacts_customer_once_and_retries_failed_draft(
    namespace, orders, reviews
):
    layers.load_bronze(namespace, orders, reviews)
    layers.build_enriched(namespace, ENRICHER)
    runs = [(1, "retired"), (2, "offline"), (2, "offline"), (3, "offline")]
    assert [
        campaign.run_outreach(namespace, date(2026, 5, run_day), model)
        for run_day, model in runs
    ] == [1, 1, 1, 0]
    log_df = namespace.read(campaign.OUTREACH_LOG).select(
        "customer_id", F.day("contacted_on"), isnull("error")
    )
    assert to_multiset(log_df) == to_multiset([("A'", 1, False), ("A'", 2, True)])


def test_campaign_includes_undated_and_late_arriving_complaints(
    spark, namespace, orders
):
    undated = [("O3", "B", "Lamp", "Bad.", None)] * 3
    late = [("O3", "B", "Lamp", "Bad.", day(5))] * 2
    for rows, run_date in (
        (undated, date(2026, 3, 1)),
        (undated + late, date(2026, 6, 1)),
    ):
        layers.load_bronze(namespace, orders, create_df(spark, rows, REVIEWS))
        layers.build_enriched(namespace, ENRICHER)
        campaign.run_outreach(namespace, run_date)
    log_df = namespace.read(campaign.OUTREACH_LOG).select(
        month("contacted_on"), "negative_review_count"
    )
    assert to_multiset(log_df) == to_multiset([(3, 3), (6, 2)])


def test_demo_refresh_runs_without_input_data(namespace):
    row_counts = demo_refresh(namespace).rows
    assert (
        row_counts[BRONZE_ORDERS],
        row_counts[SILVER],
        row_counts[GOLD],
        row_counts[DRAFTS],
    ) == (500, 50, 50, 5)
    gold_rows = namespace.read(GOLD).collect()
    assert sum(row.total_orders for row in gold_rows) == 500
    assert (
        sum(row.review_count for row in gold_rows)
        == row_counts[BRONZE_REVIEWS]
        == row_counts[ENRICHED]
    )
    assert all(
        row.negative_review_count <= row.review_count <= row.total_orders
        for row in gold_rows
    )


def test_input_schemas_are_validated_before_any_write(namespace, orders, reviews):
    with pytest.raises(
        SchemaMismatchError, match="product is missing; review_date is string"
    ):
        layers.load_bronze(
            namespace,
            orders,
            reviews.drop("product").withColumn("review_date", lit("today")),
        )
    assert not namespace.table(BRONZE_ORDERS).exists()


def test_dates_and_numeric_keys_are_cast_to_schema_types(spark):
    source_df = create_df(
        spark, [(7, date(2026, 1, 2), 0.125)], "number int, placed date, price double"
    )
    mapped_df = map_orders(
        source_df, {"order_id": "number", "order_date": "placed", "amount": "price"}
    )
    assert to_multiset(mapped_df) == to_multiset([("7", None, None, day(2), 0.13)])
    with pytest.raises(SchemaMismatchError, match="no column price"):
        map_orders(source_df, {"price": "price"})


def test_quality_checks_quarantine_invalid_rows_and_detect_stale_gold(
    namespace, orders, reviews
):
    full_refresh(namespace, orders, reviews, RefreshOptions(ENRICHER))
    assert cleaning.clean_orders(namespace) == {
        cleaning.CLEAN_ORDERS: 7,
        cleaning.ORDERS_WITHOUT_ID: 1,
    }
    assert cleaning.validate_reviews(namespace) == {
        cleaning.VALID_REVIEWS: 1,
        cleaning.QUARANTINED_REVIEWS: 5,
    }
    statuses = sorted(column(namespace.read(cleaning.QUARANTINED_REVIEWS), "status"))
    assert statuses == [
        "bad_date",
        "no_order_id",
        "other_customer",
        "unknown_order",
        "unknown_order",
    ]
    assert ("reviews", 5, 3, 1, 1) in to_multiset(cleaning.reconcile_layers(namespace))

    namespace.table(BRONZE_ORDERS).replace(orders.filter("amount > 0"))
    with pytest.raises(cleaning.ReconciliationError, match="spend_cents"):
        cleaning.reconcile_layers(namespace)
