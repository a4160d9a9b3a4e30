"""Check the physical plan properties that keep jobs fast on large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when
from shopvoice.operators import estimates as sampling
from shopvoice.operators.joins import match, repeat_rows
from shopvoice.queries import estimates, outreach, quality, reports
from shopvoice.queries.common import build_enriched_reviews, compute_gold
from shopvoice.sources.dataset import Dataset
from tests.support import to_multiset, create_df, get_physical_plan, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def test_enrichment_tokenizes_once_without_shuffle_or_python_udf(data):
    plan = get_physical_plan(build_enriched_reviews(data))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("lower(") == 1


def test_sentiment_filter_does_not_score_text_twice(data):
    assert (
        get_physical_plan(
            build_enriched_reviews(data).filter("sentiment = 'negative'")
        ).count("lower(")
        == 1
    )


def test_gold_prunes_columns_and_shuffles_each_side_once_after_partial_aggregation(
    spark, data
):
    with settings(spark, NO_BROADCAST):
        plan = get_physical_plan(compute_gold(data))
    scanned_columns = [
        re.sub(r"#\d+", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)]", plan)
    ]
    assert scanned_columns == [
        "order_id,customer_id,order_date,amount",
        "order_id,customer_id,review_text",
    ]
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange .*\n.*HashAggregate.*partial_", plan))
        == 2
    )


def test_top_n_outreach_queries_avoid_full_sort(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        outreach.outreach_candidates(spark, odd_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(outreach.outreach_by_category(spark, odd_dir)),
    )


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark):
    skewed_df = spark.range(30_000, numPartitions=8).select(
        "id", when(col("id") % 3 > 0, col("id")).alias("key")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST | skew_join_conf):
        joined_df = match(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert sum(row["count"] == 10_000 for row in joined_df.collect()) == 10_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_repurchase_report_labels_each_review_once(spark, odd_dir):
    assert "lower(" not in get_physical_plan(
        reports.repurchase_after_review(spark, odd_dir)
    )


def test_sampling_does_not_shuffle_review_text(spark, odd_dir, monkeypatch):
    plans = []
    original_materialize = sampling.materialize
    monkeypatch.setattr(
        sampling,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    for query in (estimates.approx_negative_share, estimates.review_spot_check):
        plans.clear()
        query(spark, odd_dir)
        for plan in plans[:2]:
            assert "review_text" not in "".join(re.findall(r"Exchange .*\n.*", plan))


def test_repeat_rows_distributes_copies_across_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repeated_df = repeat_rows(
            create_df(
                spark, [("hot", 305_001), (None, 1)], "key string, copies bigint"
            ),
            "copies",
        )
        assert to_multiset(repeated_df.groupBy("key").count()) == to_multiset(
            [("hot", 305_001), (None, 1)]
        )
        assert (
            repeated_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 100_000
        )
