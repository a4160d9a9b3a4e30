"""Compare incremental change log processing with a row-by-row reference implementation."""

from itertools import count
from random import Random

import pytest
from pyspark.errors import PySparkException

from shopvoice.operators import recent_dates, totals
from shopvoice.operators.customers import customer_analytics, customer_summary
from shopvoice.plans import incremental, layers
from shopvoice.plans.incremental import apply_change_batch
from shopvoice.plans.refresh import RefreshOptions, full_refresh
from shopvoice.queries import changes, changes_sql
from shopvoice.schemas import (
    BRONZE_ORDERS,
    ENRICHED,
    GOLD,
    ORDER_CHANGES,
    ORDERS,
    REVIEW_CHANGES,
    REVIEWS,
    SILVER,
)
from shopvoice.sources import key_ranges
from tests import by_hand
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    ENRICHER,
    assert_matches_sql,
    to_multiset,
    column,
    day,
    fail_on_nth_call,
    get_matching_files,
    create_df,
    reopen_namespace,
)

TABLES = make_edge_case_tables(size=120)


def make_upsert_change(change_id, order_id, *values):
    return change_id, day(change_id), "upsert", order_id, *values


def delete(change_id, order_id):
    return change_id, day(change_id), "delete", order_id, None, None, None, None


def test_split_reordered_and_replayed_batches_produce_same_orders(
    spark, namespace, as_if_large
):
    orders = TABLES["bronze_orders"]
    change_log = TABLES["order_changes"]
    namespace.table(BRONZE_ORDERS).replace(create_df(spark, orders, ORDERS))
    newest_first = sorted(
        change_log, key=lambda change: (change[1], change[0]), reverse=True
    )
    for batch in (newest_first[:20:2], newest_first[15:], newest_first[:20]):
        apply_change_batch(namespace, create_df(spark, batch, ORDER_CHANGES))
    assert to_multiset(namespace.read(BRONZE_ORDERS)) == to_multiset(
        by_hand.apply_change_log(orders, change_log)
    )

    reopened = reopen_namespace(namespace)
    location_before = reopened.table(BRONZE_ORDERS).location
    assert (
        apply_change_batch(reopened, create_df(spark, change_log, ORDER_CHANGES)) == 0
    )
    assert reopened.table(BRONZE_ORDERS).location == location_before


def test_partially_applied_batch_completes_on_retry(spark, namespace, monkeypatch):
    orders = TABLES["bronze_orders"]
    reviews = TABLES["bronze_reviews"]
    change_dfs = create_df(spark, TABLES["order_changes"], ORDER_CHANGES), create_df(
        spark, TABLES["review_changes"], REVIEW_CHANGES
    )
    full_refresh(
        namespace,
        create_df(spark, orders, ORDERS),
        create_df(spark, reviews, REVIEWS),
        RefreshOptions(ENRICHER),
    )
    gold_before = to_multiset(namespace.read(GOLD))
    monkeypatch.setitem(
        incremental._DERIVED_TABLE_BUILDERS,
        GOLD,
        fail_on_nth_call(1, totals.as_analytics),
    )
    with pytest.raises(PySparkException, match="out of order"):
        apply_change_batch(namespace, *change_dfs, ENRICHER)
    assert to_multiset(namespace.read(GOLD)) == gold_before

    reopened = reopen_namespace(namespace)
    apply_change_batch(reopened, *change_dfs, ENRICHER)
    expected_silver_df = customer_summary(
        create_df(
            spark, by_hand.apply_change_log(orders, TABLES["order_changes"]), ORDERS
        )
    )
    updated_reviews = by_hand.apply_change_log(reviews, TABLES["review_changes"])
    assert to_multiset(reopened.read(ENRICHED)) == to_multiset(
        map(by_hand.enriched, updated_reviews)
    )
    assert to_multiset(reopened.read(GOLD)) == to_multiset(
        customer_analytics(
            expected_silver_df, ENRICHER(create_df(spark, updated_reviews, REVIEWS))
        )
    )


def test_history_is_read_only_when_all_recent_dates_are_retracted(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(recent_dates, "DATES_KEPT", 2)
    orders = [
        (f"O{i}", customer, "Lamp", day(i), 1.0)
        for i, customer in enumerate("AAABC", start=1)
    ]
    namespace.table(BRONZE_ORDERS).replace(create_df(spark, orders, ORDERS))
    layers.build_silver(namespace)
    incremental.count_totals(namespace)
    aggregated_order_ids = []
    refilled_customers = []
    original_refill = recent_dates.refilled

    def spy_order_differences(orders_df, *sign):
        aggregated_order_ids.extend(column(orders_df, "order_id"))
        return totals.order_differences(orders_df, *sign)

    def spy_refill(updated_df, customers_df, history):
        refilled_customers.extend(column(customers_df, "customer_id"))
        return original_refill(updated_df, customers_df, history)

    monkeypatch.setitem(
        incremental._DELTA_BUILDERS, BRONZE_ORDERS, spy_order_differences
    )
    monkeypatch.setattr(recent_dates, "refilled", spy_refill)
    order_insert = make_upsert_change(1, "O9", "C", "Lamp", day(2), None)
    price_update = make_upsert_change(2, "O3", "A", "Lamp", day(3), 4.0)
    assert (
        apply_change_batch(
            namespace,
            create_df(
                spark, [order_insert, price_update, delete(3, "O4")], ORDER_CHANGES
            ),
        )
        == 3
    )
    assert to_multiset(namespace.read(SILVER)) == to_multiset(
        [("A", 3, 6.0, 2.0, day(3)), ("C", 2, 1.0, 1.0, day(5))]
    )
    assert (
        sorted(aggregated_order_ids) == ["O3", "O3", "O4", "O9"]
        and refilled_customers == []
    )

    aggregated_order_ids.clear()
    apply_change_batch(
        namespace,
        create_df(
            spark,
            [make_upsert_change(4, "O3", None, "Lamp", day(9), 2.0)],
            ORDER_CHANGES,
        ),
    )
    assert to_multiset(namespace.read(SILVER)) == to_multiset(
        [
            ("A", 2, 2.0, 1.0, day(2)),
            ("C", 2, 1.0, 1.0, day(5)),
            (None, 1, 2.0, 2.0, day(9)),
        ]
    )
    assert aggregated_order_ids == ["O3", "O3"] and refilled_customers == []

    apply_change_batch(
        namespace, create_df(spark, [delete(5, "O2"), delete(6, "O5")], ORDER_CHANGES)
    )
    assert to_multiset(namespace.read(SILVER)) == to_multiset(
        [
            ("A", 1, 1.0, 1.0, day(1)),
            ("C", 1, None, None, day(2)),
            (None, 1, 2.0, 2.0, day(9)),
        ]
    )
    assert refilled_customers == ["A"]


def test_changes_rewrite_only_affected_layers(spark, namespace):
    # Synthetic reviews.
    orders = [("O1", "A", "Lamp", day(1), 1.0)]
    reviews = [("O1", "A", "Lamp", "good", None)]
    layers.build_layers(
        namespace,
        create_df(spark, orders, ORDERS),
        create_df(spark, reviews, REVIEWS),
        ENRICHER,
    )

    def upsert_and_get_rewritten_tables(change_id, product, review_text):
        locations_before = {
            name: namespace.table(name).location
            for name in (BRONZE_ORDERS, ENRICHED, SILVER, GOLD)
        }
        order_changes_df = create_df(
            spark,
            [make_upsert_change(change_id, "O1", "A", product, day(1), 1.0)],
            ORDER_CHANGES,
        )
        review_changes_df = create_df(
            spark,
            [make_upsert_change(change_id, "O1", "A", product, review_text, None)],
            REVIEW_CHANGES,
        )
        apply_change_batch(namespace, order_changes_df, review_changes_df, ENRICHER)
        return [
            name
            for name, location in locations_before.items()
            if namespace.table(name).location != location
        ]

    assert upsert_and_get_rewritten_tables(1, "Mug", "so good") == [
        BRONZE_ORDERS,
        ENRICHED,
    ]
    assert upsert_and_get_rewritten_tables(2, "Cup", "bad") == [
        BRONZE_ORDERS,
        ENRICHED,
        GOLD,
    ]
    assert to_multiset(namespace.read(GOLD)) == to_multiset(
        [("A", 1, 1.0, 1.0, day(1), 1, 1)]
    )


def test_review_changes_apply_with_silver_but_no_enrichment(spark, namespace):
    # A synthetic review.
    review = "O1", "A", "Lamp", "good", None
    layers.load_bronze(
        namespace,
        create_df(spark, [("O1", "A", "Lamp", day(1), 1.0)], ORDERS),
        create_df(spark, [], REVIEWS),
    )
    layers.build_silver(namespace)
    assert (
        apply_change_batch(
            namespace,
            review_changes=create_df(
                spark, [make_upsert_change(1, *review)], REVIEW_CHANGES
            ),
        )
        == 1
    )
    assert to_multiset(namespace.read(SILVER)) == to_multiset(
        [("A", 1, 1.0, 1.0, day(1))]
    )


def test_gold_matches_rebuild_after_each_random_change_batch(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(key_ranges, "MIN_ROWS_PER_RANGE", 12)
    monkeypatch.setattr(recent_dates, "DATES_KEPT", 2)
    rng, change_ids = Random(11), count(1)

    def pick_customer():
        return rng.choice([None, "hot", "hot", "hot", *map(str, range(25))])

    def make_order(order_id):
        return (
            order_id,
            pick_customer(),
            "Lamp",
            rng.choice([None, *map(day, range(4))]),
            rng.choice([None, 0.01, -2.5]),
        )

    def make_review(order_id):
        # Synthetic reviews.
        return (
            order_id,
            pick_customer(),
            "Lamp",
            rng.choice([None, "bad", "good"]),
            None,
        )

    def make_change_log(make_row):
        ids = ((next(change_ids), f"O{rng.randrange(60)}") for _ in range(25))
        return [
            (
                make_upsert_change(change_id, *make_row(key))
                if rng.random() < 0.6
                else delete(change_id, key)
            )
            for change_id, key in ids
        ]

    orders, reviews = (
        [make_row(None), *(make_row(f"O{i % 45}") for i in range(50))]
        for make_row in (make_order, make_review)
    )
    layers.build_layers(
        namespace,
        create_df(spark, orders, ORDERS),
        create_df(spark, reviews, REVIEWS),
        ENRICHER,
    )
    for _ in range(3):
        order_log = make_change_log(make_order)
        review_log = make_change_log(make_review)
        change_dfs = create_df(spark, order_log, ORDER_CHANGES), create_df(
            spark, review_log, REVIEW_CHANGES
        )
        apply_change_batch(namespace, *change_dfs, ENRICHER)
        orders = by_hand.apply_change_log(orders, order_log)
        reviews = by_hand.apply_change_log(reviews, review_log)
        expected_silver_df = customer_summary(create_df(spark, orders, ORDERS))
        assert to_multiset(namespace.read(SILVER)) == to_multiset(expected_silver_df)
        assert to_multiset(namespace.read(GOLD)) == to_multiset(
            customer_analytics(
                expected_silver_df, ENRICHER(create_df(spark, reviews, REVIEWS))
            )
        )


def test_new_order_rewrites_one_key_range_per_prepared_layer(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(key_ranges, "MIN_ROWS_PER_RANGE", 20)
    orders = [(f"O{i}", f"C{i}", "Lamp", day(1), 1.0) for i in range(100)]
    layers.build_layers(
        namespace,
        create_df(spark, orders, ORDERS),
        create_df(spark, [], REVIEWS),
        ENRICHER,
    )
    assert incremental.prepare_for_changes(namespace)[GOLD] == 5
    tables = [
        namespace.table(name)
        for name in (BRONZE_ORDERS, incremental.CUSTOMER_TOTALS, SILVER, GOLD)
    ]
    files_before = [get_matching_files(table, "true") for table in tables]
    apply_change_batch(
        namespace,
        create_df(
            spark,
            [make_upsert_change(1, "O100", "C7", "Lamp", day(2), 2.0)],
            ORDER_CHANGES,
        ),
    )
    assert [
        len(old_files & get_matching_files(table, "true"))
        for table, old_files in zip(tables, files_before)
    ] == [4] * 4
    assert to_multiset(
        namespace.read(GOLD).filter("customer_id = 'C7'")
    ) == to_multiset([("C7", 2, 3.0, 1.5, day(2), 0, 0)])


def test_estimated_merge_footprint_matches_rows_rewritten(
    spark, namespace, odd_dir, monkeypatch
):
    monkeypatch.setattr(key_ranges, "MIN_ROWS_PER_RANGE", 20)
    table = namespace.table(BRONZE_ORDERS)
    orders = [(f"O{i}", "A", "Lamp", None, 1.0) for i in range(100)]
    table.replace(create_df(spark, orders, ORDERS), keys=["order_id"])
    changes_df = create_df(
        spark, [make_upsert_change(1, *orders[i]) for i in (3, 3, 4, 99)], ORDER_CHANGES
    )
    assert to_multiset(
        incremental.estimate_merge_footprints(table, changes_df, changes_df.changed_at)
    ) == to_multiset([(day(1), 3, 2, 40, 0.4)])
    assert table.merge(changes_df.select(ORDERS.names).distinct(), ["order_id"]) == 40
    daily_counts_df = changes.order_merge_footprints(spark, odd_dir).select(
        "day", "changed_orders"
    )
    assert_matches_sql(daily_counts_df, changes_sql.CHANGED_ORDERS_PER_DAY, odd_dir)


def test_unknown_change_type_raises_and_leaves_table_unchanged(spark, namespace):
    orders = [("O1", "A", "Lamp", None, 1.0)]
    namespace.table(BRONZE_ORDERS).replace(create_df(spark, orders, ORDERS))
    with pytest.raises(PySparkException, match="unknown change_type truncate"):
        apply_change_batch(
            namespace,
            create_df(spark, [(1, day(1), "truncate", *orders[0])], ORDER_CHANGES),
        )
    assert to_multiset(namespace.read(BRONZE_ORDERS)) == to_multiset(orders)
