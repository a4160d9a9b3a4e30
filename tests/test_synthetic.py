"""Tests for the synthetic order and review generators used by the demo."""

import itertools
from collections import Counter
from datetime import timedelta
from math import sqrt

import pytest

from shopvoice.queries import layers
from shopvoice.schemas import ORDERS, REVIEWS
from shopvoice.sources.synthetic import generate_orders, generate_reviews
from tests.odd_tables import CATALOGUE, TEMPLATES, make_edge_case_tables
from tests.support import to_multiset, day, create_df

SIZE = 20_000


def assert_uniform(values, expected_values):
    counts = Counter(values)
    assert set(counts) == set(expected_values)
    assert all(
        abs(count / counts.total() - 1 / len(counts)) < 2 / sqrt(counts.total())
        for count in counts.values()
    )


@pytest.fixture(scope="module")
def orders(spark):
    return generate_orders(spark, SIZE, CATALOGUE, customers=20)


def test_orders_have_sequential_ids_and_independent_uniform_values(orders):
    rows = orders.collect()
    assert [row.order_id for row in rows] == [f"ORD{i:05d}" for i in range(SIZE)]
    assert_uniform(
        (row.customer_id for row in rows), (f"CUST{i:04d}" for i in range(1, 21))
    )
    assert_uniform((row.order_date for row in rows), map(day, range(1, 202)))
    assert all(
        15 <= row.amount <= 250 and row.amount == round(row.amount, 2) for row in rows
    )
    bins = [
        (
            row.product,
            row.customer_id > "CUST0010",
            row.order_date > day(101),
            row.amount > 132.5,
        )
        for row in rows
    ]
    assert_uniform(bins, itertools.product(CATALOGUE, *[(False, True)] * 3))


def test_reviews_are_consistent_with_source_orders(orders):
    orders_by_id = {row.order_id: row for row in orders.collect()}
    reviews = generate_reviews(orders, TEMPLATES).collect()
    assert abs(len(reviews) / SIZE - 0.6) < 2 / sqrt(SIZE)
    assert all(row[:3] == orders_by_id[row.order_id][:3] for row in reviews)
    assert_uniform(
        (row.review_text.replace(row.product, "{product}") for row in reviews),
        TEMPLATES,
    )
    assert_uniform(
        (row.review_date - orders_by_id[row.order_id].order_date for row in reviews),
        map(timedelta, range(1, 15)),
    )


def test_generation_is_deterministic_for_given_seed(spark):
    orders = generate_orders(spark, 200)
    assert (
        to_multiset(orders)
        == to_multiset(generate_orders(spark, 200))
        != to_multiset(generate_orders(spark, 200, seed=1))
    )
    reviews = to_multiset(generate_reviews(orders))
    assert (
        reviews
        == to_multiset(generate_reviews(orders.repartition(3)))
        != to_multiset(generate_reviews(orders, seed=1))
    )


def test_review_generation_propagates_nulls(spark):
    rows = [
        (None, "C", "Lamp", day(1), 1.0),
        ("O1", None, None, None, None),
        ("O2", "C", "$1\\", day(1.5), None),
    ]
    reviews = generate_reviews(
        create_df(spark, rows, ORDERS), ["{product} {product}"], rate=1, lag_days=(2, 2)
    )
    assert to_multiset(reviews) == to_multiset(
        [("O1", None, None, None, None), ("O2", "C", "$1\\", "$1\\ $1\\", day(3.5))]
    )


def test_demo_queries_scale_with_dataset_size(spark, odd_dir, empty_dir):
    order_count = len(make_edge_case_tables()["bronze_orders"])
    orders = layers.synthetic_orders(spark, odd_dir)
    assert (orders.dtypes, orders.count()) == (
        create_df(spark, [], ORDERS).dtypes,
        order_count,
    )
    assert (
        layers.synthetic_reviews(spark, odd_dir).dtypes
        == create_df(spark, [], REVIEWS).dtypes
    )
    assert to_multiset(
        layers.demo_refresh(spark, odd_dir).select("customer_id", "total_orders")
    ) == to_multiset(Counter(row.customer_id for row in orders.collect()).items())
    assert layers.synthetic_orders(spark, empty_dir).isEmpty()
