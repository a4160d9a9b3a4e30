"""Compare pending silver and gold deltas with a full rebuild of those layers. The reviews are synthetic."""

import math
from itertools import count
from random import Random

import pytest
from pyspark.errors import PySparkException

from shopvoice.operators import recent_dates
from shopvoice.operators.customers import customer_analytics, customer_summary
from shopvoice.plans import incremental, layers
from shopvoice.plans.editions import PENDING_DELTAS, CUSTOMER_TOTALS
from shopvoice.plans.erasure import erase_customers
from shopvoice.plans.incremental import (
    TableEdit,
    apply_change_batch,
    read_current,
    flush_backlog,
)
from shopvoice.schemas import (
    BRONZE_ORDERS,
    GOLD,
    ORDER_CHANGES,
    ORDERS,
    REVIEW_CHANGES,
    REVIEWS,
    SILVER,
)
from tests import by_hand
from tests.support import (
    ENRICHER,
    to_multiset,
    broken,
    day,
    create_df,
    reopen_namespace,
)
from tests.test_erasure import make_erasure_requests
from tests.test_incremental import delete, make_upsert_change


def order_of(customer, amount=1.0):
    return f"O{customer}", customer, "Lamp", day(1), amount


def setup_silver(spark, namespace, customers):
    namespace.table(BRONZE_ORDERS).replace(
        create_df(spark, map(order_of, customers), ORDERS)
    )
    layers.build_silver(namespace)


def apply(namespace, *changes, share=math.inf):
    return apply_change_batch(
        namespace,
        create_df(namespace.spark, changes, ORDER_CHANGES),
        backlog_share=share,
    )


def get_spend_by_customer(silver_df):
    return dict(silver_df.select("customer_id", "total_spend").collect())


def test_gold_with_backlog_matches_rebuild_and_is_written_once(
    spark, namespace, monkeypatch, as_if_large
):
    monkeypatch.setattr(recent_dates, "DATES_KEPT", 2)
    rng, change_ids = Random(5), count(1)

    def pick_customer():
        return rng.choice([None, "hot", "hot", "hot", *map(str, range(15))])

    def make_order(order_id):
        return (
            order_id,
            pick_customer(),
            "Lamp",
            rng.choice([None, *map(day, range(5))]),
            rng.choice([None, 0.01, -2.5]),
        )

    def make_review(order_id):
        return (
            order_id,
            pick_customer(),
            "Lamp",
            rng.choice([None, "bad", "good"]),
            None,
        )

    def make_change_log(make_row):
        ids = ((next(change_ids), f"O{rng.randrange(45)}") for _ in range(25))
        return [
            (
                make_upsert_change(change_id, *make_row(key))
                if rng.random() < 0.5
                else delete(change_id, key)
            )
            for change_id, key in ids
        ]

    orders, reviews = (
        [make_row(None), *(make_row(f"O{i % 35}") for i in range(40))]
        for make_row in (make_order, make_review)
    )
    layers.build_layers(
        namespace,
        create_df(spark, orders, ORDERS),
        create_df(spark, reviews, REVIEWS),
        ENRICHER,
    )
    incremental.count_totals(namespace)
    tables = [namespace.table(name) for name in (CUSTOMER_TOTALS, SILVER, GOLD)]
    locations_before = [table.location for table in tables]
    totals_load = tables[0].load
    for _ in range(2):
        order_log = make_change_log(make_order)
        review_log = make_change_log(make_review)
        change_dfs = create_df(spark, order_log, ORDER_CHANGES), create_df(
            spark, review_log, REVIEW_CHANGES
        )
        apply_change_batch(namespace, *change_dfs, ENRICHER, backlog_share=math.inf)
        orders = by_hand.apply_change_log(orders, order_log)
        reviews = by_hand.apply_change_log(reviews, review_log)
    expected_silver_df = customer_summary(create_df(spark, orders, ORDERS))
    expected_gold = to_multiset(
        customer_analytics(
            expected_silver_df, ENRICHER(create_df(spark, reviews, REVIEWS))
        )
    )
    assert (
        to_multiset(read_current(namespace, GOLD)) == expected_gold
        and [table.location for table in tables] == locations_before
    )

    reopened = reopen_namespace(namespace)
    assert flush_backlog(reopened) > 0 and flush_backlog(reopened) == 0
    assert (
        to_multiset(reopened.read(SILVER)) == to_multiset(expected_silver_df)
        and to_multiset(reopened.read(GOLD)) == expected_gold
    )
    assert reopened.table(CUSTOMER_TOTALS).load == totals_load


def test_backlog_survives_erasure_and_flushes_at_threshold(spark, namespace):
    setup_silver(spark, namespace, "abcdefgh")
    apply(
        namespace,
        make_upsert_change(1, *order_of("a", 2.0)),
        make_upsert_change(2, *order_of("b", 3.0)),
        share=0.4,
    )
    totals_load = namespace.table(CUSTOMER_TOTALS).load
    erase_customers(namespace, make_erasure_requests(spark, "b"))
    assert get_spend_by_customer(namespace.read(SILVER)) == dict.fromkeys(
        "acdefgh", 1.0
    )
    apply(namespace, delete(3, "Oc"), make_upsert_change(4, *order_of("z")), share=0.4)
    assert get_spend_by_customer(namespace.read(SILVER)) == dict.fromkeys(
        "defghz", 1.0
    ) | {"a": 2.0}
    assert (
        namespace.read(PENDING_DELTAS).isEmpty()
        and namespace.table(CUSTOMER_TOTALS).load == totals_load
    )


def test_backlog_is_preserved_when_offsetting_batch_fails(
    spark, namespace, monkeypatch
):
    setup_silver(spark, namespace, "a")
    apply(namespace, make_upsert_change(1, *order_of("b")))
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="out of order"
    ):
        patch.setattr(TableEdit, "prepare", lambda edit: broken(edit.keys).collect())
        apply(namespace, delete(2, "Ob"))
    assert get_spend_by_customer(read_current(namespace, SILVER)) == {
        "a": 1.0,
        "b": 1.0,
    }
    apply(namespace, make_upsert_change(3, *order_of("a", 5.0)))
    assert flush_backlog(namespace) == 2 and get_spend_by_customer(
        namespace.read(SILVER)
    ) == {"a": 5.0, "b": 1.0}
