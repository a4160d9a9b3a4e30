"""Tests for source mixing, using synthetic documents."""

import math
from collections import Counter
from random import Random

import pytest

from shopvoice.llm import mixing, queries
from shopvoice.llm.mixing import mix_sources, repeat_documents, allocate_budget
from shopvoice.llm.texts import word_count
from tests.llm.corpus import documents, preserves_extra_columns, make_edge_case_rows
from tests.support import to_multiset, create_df, get_physical_plan

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def make_sized_rows():
    rng = Random(1)
    sources = (
        ["hot"] * 3000
        + ["mid"] * 900
        + ["small"] * 40
        + [None] * 700
        + ["unwanted"] * 50
    )
    return [
        (doc_id, source, math.ceil(rng.lognormvariate(5, 1.2)))
        for doc_id, source in enumerate(sources)
    ]


def test_excess_budget_of_capped_sources_is_redistributed_iteratively():
    assert allocate_budget([10, 100, 890], [1, 1, 1], 1000, 3) == [30, 300, 670]
    assert allocate_budget([0, 50, 50], [5, 1, 3], 100, 3) == [0, 25, 75]
    assert allocate_budget([10, 90], [1, 0], 100, 3) == [30, 0]
    with pytest.raises(ValueError, match="weight"):
        allocate_budget([1], [-1], 1, 3)


@pytest.mark.parametrize("tilt", [0, 0.5, 1])
def test_sampling_rates_are_exponentially_tilted_and_meet_targets(spark, tilt):
    weights = {"hot": 1, "mid": 6, "small": 3, None: 2}
    mixed_rows = mix_sources(
        create_df(spark, make_sized_rows(), SIZES_SCHEMA), weights, "size", tilt=tilt
    ).collect()
    assert sum(
        {row.source: row.target for row in mixed_rows}.values()
    ) == pytest.approx(sum(row.size for row in mixed_rows))
    for source in [*weights, "unwanted"]:
        rows = [row for row in mixed_rows if row.source == source]
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            rows[0].target, rel=2e-4
        )
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            rows[0].target, rel=2e-3
        )
        multipliers = [
            math.log(row.rate) / row.size**tilt
            for row in rows
            if 1e-200 < row.rate < 2.999
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))
    assert {row.copies for row in mixed_rows if row.source == "small"} == {3}
    assert {row.copies for row in mixed_rows} == {0, 1, 2, 3}


def test_rates_match_per_source_bisection_without_shuffling_documents(spark):
    mixed_df = mix_sources(
        create_df(spark, make_sized_rows(), SIZES_SCHEMA),
        {"hot": 2, "mid": 2, None: 1},
        "size",
        tolerance=1e-9,
    )
    mixed_rows = mixed_df.collect()
    for source in ("hot", "mid", None):
        rows, low, high = [row for row in mixed_rows if row.source == source], -5.0, 5.0
        for _ in range(60):
            mid = (low + high) / 2
            rates = [min(3, math.exp(mid * math.sqrt(row.size))) for row in rows]
            is_below_target = (
                sum(rate * row.size for rate, row in zip(rates, rows)) < rows[0].target
            )
            low, high = (mid, high) if is_below_target else (low, mid)
        assert [row.rate for row in rows] == pytest.approx(rates, rel=1e-6)
        assert sum(abs(row.copies - row.rate) < 1 for row in rows) > 0.95 * len(rows)
    assert "hashpartitioning" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)


def test_target_is_met_despite_heavily_duplicated_row(spark):
    df = create_df(
        spark, [*make_sized_rows(), *[(None, "hot", 200)] * 2000], SIZES_SCHEMA
    )
    hot_rows = (
        mix_sources(df, {"hot": 2, "mid": 1}, "size").filter("source = 'hot'").collect()
    )
    assert sum(row.size * row.copies for row in hot_rows) == pytest.approx(
        hot_rows[0].target, rel=0.01
    )


def test_mix_is_independent_of_partitioning(spark):
    df = create_df(spark, make_sized_rows(), SIZES_SCHEMA)
    single_partition_df, multi_partition_df = (
        mix_sources(df.repartition(n), queries.rotating_weights, "size") for n in (1, 7)
    )
    assert to_multiset(single_partition_df) == to_multiset(multi_partition_df)


def test_edge_case_rows_are_assigned_copy_counts_and_repeated(spark):
    rows = make_edge_case_rows()
    mixed_df = mix_sources(
        documents(spark, rows), queries.rotating_weights, word_count("text")
    )
    mixed_rows = mixed_df.collect()
    assert to_multiset(row[:3] for row in mixed_rows) == to_multiset(
        rows
    ) and preserves_extra_columns(mixed_rows)
    assert all(
        row["size"] == len((row.text or "").encode().split()) for row in mixed_rows
    )
    assert all(row.copies == 0 for row in mixed_rows if not row["size"])
    assert to_multiset(repeat_documents(mixed_df)) == to_multiset(
        row for row in mixed_rows for _ in range(row.copies)
    )


def test_empty_input_and_invalid_sizes_produce_no_copies(spark):
    assert mix_sources(create_df(spark, [], SIZES_SCHEMA), {}, "size").collect() == []
    mixed_df = mix_sources(
        create_df(spark, [(1, "a", None), (2, "a", -4)], SIZES_SCHEMA), {"a": 1}, "size"
    )
    assert to_multiset(mixed_df.select("size", "target", "copies")) == {(0, 0.0, 0): 2}


def test_raises_on_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(create_df(spark, make_sized_rows(), SIZES_SCHEMA), {}, "size")


def test_small_sample_sources_are_within_tolerance_of_targets(spark, sample_dirs):
    rows = queries.source_mix(spark, str(sample_dirs / "sf0.01")).collect()
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.taken
    targets = {row.source: row.target for row in rows}
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    first, second, third, fourth = (targets[source] for source in sorted(targets)[:4])
    assert (second, third, fourth) == pytest.approx((2 * first, 3 * first, first))
