"""Compare sketch and sample estimates with exact results. The reviews are synthetic."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from math import sqrt
from random import Random

from pyspark.sql.functions import lit

from shopvoice.operators import estimates
from shopvoice.queries import estimates as queries
from shopvoice.schemas import ORDERS, REVIEWS
from tests import by_hand
from tests.odd_tables import make_edge_case_tables
from tests.support import to_multiset, day, create_df

EDGE_CASE_TABLES = make_edge_case_tables()


def make_high_cardinality_orders():
    """Return edge-case orders plus orders for a product whose distinct buyers and amounts far exceed sketch capacity."""
    rng = Random(2)
    hot_product_orders = [
        (
            "O1",
            f"C{rng.randrange(40_000)}",
            "Lamp",
            day(rng.randint(1, 59)),
            rng.randrange(10**5) / 100,
        )
        for _ in range(60_000)
    ]
    return [*EDGE_CASE_TABLES["bronze_orders"], *hot_product_orders]


def assert_reach_is_close(actual_df, orders):
    buyers = defaultdict(list)
    for _, customer, product, order_date, _ in orders:
        if None not in (customer, product, order_date):
            for month in (date(order_date.year, order_date.month, 1), None):
                buyers[product, month].append(customer)
    rows = actual_df.collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*key, len(ids)) for key, ids in buyers.items()
    )
    for row in rows:
        exact_count = len(set(buyers[row.product, row.order_month]))
        assert abs(row.buyers - exact_count) <= 0.03 * exact_count


def assert_quantiles_are_close(actual_df, orders):
    amounts = defaultdict(list)
    for *_, product, _, amount in sorted(
        (row for row in orders if row[4] is not None), key=lambda row: row[4]
    ):
        amounts[product].append(amount)
    rows = actual_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (product, len(values)) for product, values in amounts.items()
    )
    for product, count, *approx_quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), approx_quantiles, strict=True):
            assert (
                bisect_left(amounts[product], value)
                <= (probability + 0.002) * count + 1
            )
            assert (
                bisect_right(amounts[product], value)
                >= (probability - 0.002) * count - 1
            )
            assert value in amounts[product]


def test_reach_and_quantiles_for_high_cardinality_product(spark):
    rows = make_high_cardinality_orders()
    orders_df = create_df(spark, rows, ORDERS)
    reach_df = estimates.customer_reach(estimates.build_reach_sketches(orders_df))
    assert_reach_is_close(reach_df, rows)
    assert_quantiles_are_close(estimates.order_quantiles(orders_df), rows)
    reach_with_duplicates_df = estimates.customer_reach(
        estimates.build_reach_sketches(orders_df.union(orders_df).repartition(5))
    )
    assert to_multiset(reach_with_duplicates_df.drop("order_rows")) == to_multiset(
        reach_df.drop("order_rows")
    )


def test_top_complainers_when_customers_exceed_sketch_capacity(spark):
    counts = {
        "hot": 30_000,
        "": 500,
        "just in": 456,
        "just out": 360,
        **{f"C{n}": 1 for n in range(59_684)},
    }
    customers = [*Counter(counts).elements(), *[None] * 999]
    Random(1).shuffle(customers)
    enriched_df = create_df(spark, zip(customers), "customer_id string").withColumn(
        "sentiment", lit("negative")
    )
    rows = estimates.top_complainers(enriched_df).collect()
    assert sorted(row.customer_id for row in rows) == ["", "hot", "just in"]
    assert all(
        abs(row.negative_estimate - counts[row.customer_id])
        <= 91
        == row.total_negatives / 1000
        for row in rows
    )


def test_spot_check_samples_rows_uniformly_and_deterministically(spark):
    rows = [
        (str(group), "O1", f"{group} {max(i, 9)}")
        for group in range(300)
        for i in range(30)
    ]
    enriched_df = create_df(
        spark, rows, "category string, order_id string, review_text string"
    )
    enriched_df = enriched_df.withColumn("sentiment", lit("neutral"))
    sample = estimates.spot_check(enriched_df, size=6).collect()
    assert to_multiset((row.category, row.group_size) for row in sample) == {
        (str(group), 30): 6 for group in range(300)
    }
    assert to_multiset(
        (row.category, row.order_id, row.review_text) for row in sample
    ) <= to_multiset(rows)
    duplicate_fraction = sum(row.review_text.endswith(" 9") for row in sample) / len(
        sample
    )
    assert abs(duplicate_fraction - 1 / 3) < 0.04
    assert to_multiset(
        estimates.spot_check(enriched_df.repartition(3), size=6)
    ) == to_multiset(sample)
    assert to_multiset(
        estimates.spot_check(enriched_df, size=6, seed=1)
    ) != to_multiset(sample)


def test_approximate_queries_handle_edge_case_rows(spark, odd_dir):
    assert_reach_is_close(
        queries.approx_customer_reach(spark, odd_dir), EDGE_CASE_TABLES["bronze_orders"]
    )
    assert_quantiles_are_close(
        queries.approx_order_quantiles(spark, odd_dir),
        EDGE_CASE_TABLES["bronze_orders"],
    )

    reviews = [
        by_hand.enriched(row)
        for row in EDGE_CASE_TABLES["bronze_reviews"]
        if row[3] is not None
    ]
    negative_counts = Counter(
        row[1] for row in reviews if row[5] == "negative" and row[1] is not None
    )
    total = negative_counts.total()
    expected = [
        (customer, count, total)
        for customer, count in negative_counts.items()
        if count >= 0.005 * total
    ]
    assert to_multiset(queries.approx_top_complainers(spark, odd_dir)) == to_multiset(
        expected
    )

    monthly_counts = Counter(
        date(row[4].year, row[4].month, 1) for row in reviews if row[4]
    )
    assert to_multiset(
        row[:2] for row in queries.approx_negative_share(spark, odd_dir).collect()
    ) == to_multiset(monthly_counts.items())

    group_sizes = Counter(row[5:7] for row in reviews)
    sample = queries.review_spot_check(spark, odd_dir).collect()
    assert to_multiset(row[:3] for row in sample) == {
        (*group, size): min(size, 20) for group, size in group_sizes.items()
    }
    assert to_multiset((*row[:2], *row[3:]) for row in sample) <= to_multiset(
        (*row[5:7], row[0], row[3]) for row in reviews
    )
