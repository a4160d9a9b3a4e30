"""Check recent order dates against a full recomputation after random inserts and deletes."""

from collections import Counter
from datetime import datetime
from random import Random

import pytest

from shopvoice.operators import recent_dates, totals
from shopvoice.schemas import ORDERS
from shopvoice.sources.scratch import materialize
from tests.support import day, create_df, get_physical_plan


def expected_date_counts(orders, customer_id):
    counts = Counter(order[3] for order in orders if order[1] == customer_id)
    return sorted(
        counts.items(), key=lambda item: item[0] or datetime.min, reverse=True
    )


@pytest.mark.parametrize("kept", [1, 3])
def test_retains_latest_dates_with_correct_counts(spark, monkeypatch, kept):
    monkeypatch.setattr(recent_dates, "DATES_KEPT", kept)
    rng = Random(kept)
    customer_ids = [None, *["hot"] * 30, *map(str, range(60))]
    dates = [None, *map(day, range(9))]

    def make_orders(count):
        return [
            ("O", rng.choice(customer_ids), "Lamp", rng.choice(dates), 1.0)
            for _ in range(count)
        ]

    def make_deltas(rows, sign=totals.ADDED):
        return totals.order_differences(create_df(spark, rows, ORDERS), sign)

    orders, refill_count = make_orders(500), 0
    state_df = materialize(recent_dates.build_initial_totals(make_deltas(orders)))
    for delete_count, insert_count in ((250, 60), (100, 200), (300, 10)):
        deleted = orders[:delete_count]
        inserted = make_orders(insert_count)
        orders = [*orders[delete_count:], *inserted]
        net_deltas = totals.compute_net_deltas(
            make_deltas(deleted, totals.TAKEN_BACK), make_deltas(inserted)
        )
        updated_df = materialize(recent_dates.apply_deltas(state_df, net_deltas))
        refill_keys = updated_df.filter(recent_dates.needs_date_refill()).select(
            totals.CUSTOMER_KEY
        )
        state_df = materialize(
            totals.settled(
                recent_dates.refilled(
                    updated_df, refill_keys, create_df(spark, orders, ORDERS)
                )
            )
        )
        actual, refill_count = state_df.collect(), refill_count + refill_keys.count()
        assert {row.customer_id: row.order_rows for row in actual} == Counter(
            order[1] for order in orders
        )
        for row in actual:
            expected = expected_date_counts(orders, row.customer_id)
            assert (
                row.last_order_date == expected[0][0]
                and 1 <= len(row.recent_dates) <= kept
            )
            assert (
                list(map(tuple, row.recent_dates)) == expected[: len(row.recent_dates)]
            )
    assert refill_count > 0


def test_dates_per_customer_are_limited_before_shuffle(spark):
    orders = create_df(
        spark, [("O", "hot", "Lamp", day(i / 7), 1.0) for i in range(2000)], ORDERS
    )
    totals_df = recent_dates.build_initial_totals(totals.order_differences(orders))
    (row,) = totals_df.collect()
    assert (row.last_order_date, len(row.recent_dates)) == (
        day(1999 / 7),
        recent_dates.DATES_KEPT,
    )
    assert f"{recent_dates.DATES_KEPT}, Partial" in get_physical_plan(totals_df)
