"""Tests for hard negative mining against a brute-force all-pairs reference, using synthetic vectors."""

from itertools import count, islice, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shopvoice.llm import queries, queries_sql
from shopvoice.llm.negatives import (
    MiningConfig,
    fill_windows,
    mine_hard_negatives,
    pack_sort_key,
    build_training_examples,
)
from tests.support import assert_matches_sql, to_multiset, create_df

LABELLED_VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>, label string"


def brute_force_negatives(anchors, rows, mining, excluded_pairs=()):
    for anchor_id, anchor_vector, anchor_label in anchors:
        candidates = [row for row in rows if row[0] != anchor_id]
        scored = [
            (
                sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in candidates
        ]
        scored.sort(key=lambda candidate: (-candidate[0], candidate[1]))
        for positive_score, positive_id, _ in [
            candidate for candidate in scored if candidate[2]
        ][: mining.positives]:
            low, high = (
                mining.lowest_percent * positive_score,
                mining.highest_percent * positive_score,
            )
            eligible = [
                (vec_id, score)
                for score, vec_id, is_positive in scored
                if not is_positive and low <= 100 * score <= high
            ]
            eligible = [
                (vec_id, score)
                for vec_id, score in eligible
                if (anchor_id, vec_id) not in excluded_pairs
            ]
            for rank, (vec_id, score) in enumerate(
                eligible[: mining.negatives], start=1
            ):
                yield anchor_id, positive_id, rank, vec_id, positive_score, score


@pytest.mark.parametrize(
    ("kind", "mining"),
    [
        ("spread", MiningConfig()),
        ("tied", MiningConfig(3, 4, 0, 100)),
        ("huge", MiningConfig(2, 3)),
    ],
)
def test_triplets_match_brute_force(spark, kind, mining):
    rng = np.random.default_rng(8)
    make_vector = {
        "spread": lambda _: rng.integers(-50, 50, 6).tolist(),
        "tied": lambda vec_id: (
            [2, 1, 0] if vec_id % 3 == 0 else rng.integers(-2, 3, vec_id % 5).tolist()
        ),
        "huge": lambda _: (rng.integers(1, 10**9, 4) + 1).tolist(),
    }[kind]
    rows = [
        (
            vec_id,
            make_vector(vec_id),
            str(rng.choice(["hot", "hot", "b", "", f"only {vec_id}"])),
        )
        for vec_id in range(-60, 200)
    ]
    anchors = rows[::7]
    result_df = mine_hard_negatives(
        create_df(spark, anchors, LABELLED_VECTORS_SCHEMA),
        create_df(spark, rows, LABELLED_VECTORS_SCHEMA),
        mining,
        25,
    )
    expected = to_multiset(brute_force_negatives(anchors, rows, mining))
    assert to_multiset(result_df) == expected and len(expected) > 100


def test_excluded_pairs_are_replaced_by_next_ranked_negatives(spark):
    rng = np.random.default_rng(9)
    mining = MiningConfig(2, 3)
    rows = [
        (vec_id, rng.integers(-50, 50, 6).tolist(), "abc"[vec_id % 3])
        for vec_id in range(150)
    ]
    anchors = rows[::10]
    baseline = list(brute_force_negatives(anchors, rows, mining))
    excluded_pairs = [
        (triplet[0], triplet[3]) for triplet in baseline if triplet[2] == 1
    ] + [(10, vec_id) for vec_id in range(150)]
    edge_case_pairs = [excluded_pairs[0], (None, 1), (0, None), (0, 999), (999, 0)]
    excluded_df = create_df(
        spark, excluded_pairs + edge_case_pairs, "anchor_id int, vec_id int"
    ).withColumn("row_part", lit("mine"))
    input_dfs = (
        create_df(spark, data, LABELLED_VECTORS_SCHEMA) for data in (anchors, rows)
    )
    actual = to_multiset(
        mine_hard_negatives(*input_dfs, mining, 40, excluded=excluded_df)
    )
    assert (
        actual
        == to_multiset(
            brute_force_negatives(anchors, rows, mining, set(excluded_pairs))
        )
        and len(actual) == len(baseline) - 6
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    valid_rows = [
        (5, [10, 0], "a"),
        (6, [10, 0], "a"),
        (7, [0, 1], "a"),
        (8, [-3], "a"),
        (1, [0, 0], "b"),
        (2, [3], "b"),
    ]
    ignored_rows = [
        valid_rows[0],
        (2, [9], "a"),
        (None, [5], "b"),
        (3, None, "b"),
        (4, [5, None], "b"),
        (9, [5], None),
    ]
    conflicting_columns = {
        name: lit(name)
        for name in ("score", "kind", "anchor_id", "row_part", "first", "a.b")
    }
    df = create_df(
        spark, valid_rows + ignored_rows, LABELLED_VECTORS_SCHEMA
    ).withColumns(conflicting_columns)
    actual = to_multiset(mine_hard_negatives(df, df))
    assert actual == to_multiset(
        brute_force_negatives(valid_rows, valid_rows, MiningConfig())
    )
    assert {(5, 6, 1, 2, 100, 30), (5, 7, 1, 1, 0, 0)} < {*actual}
    assert mine_hard_negatives(df.limit(0), df).collect() == []
    assert mine_hard_negatives(df, df.limit(0)).collect() == []


def test_keys_sort_by_anchor_descending_score_kind_and_id():
    boundary_values = [-(2**63), -1, 0, 1, 2**63 - 1]
    ordered_fields = product(
        boundary_values, reversed(boundary_values), [0, 1], boundary_values
    )
    keys = [
        pack_sort_key(anchor_id, score, vec_id, kind)
        for anchor_id, score, kind, vec_id in ordered_fields
    ]
    assert keys == sorted(set(keys))


def test_fill_windows_yields_before_exhausting_anchor_keys():
    infinite_keys = (pack_sort_key(1, 1000 - i, i, kind=int(i > 0)) for i in count())
    assert list(islice(fill_windows(infinite_keys, MiningConfig()), 2)) == [
        (1, 0, 1, 100, 1000, 900),
        (1, 0, 2, 101, 1000, 899),
    ]


def test_hard_negatives_match_sql_on_sample_embeddings(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.1")
    assert_matches_sql(
        queries.hard_negatives(spark, data_dir),
        queries_sql.HARD_NEGATIVES_SQL,
        data_dir,
    )


def test_training_examples_include_content_with_negatives_in_rank_order(
    spark, as_if_large
):
    triplets = [(1, 2, 2, 3), (1, 2, 1, 4), (1, 2, 1, 4), (2, 1, 1, 4), (2, 1, 2, 9)]
    triplets_df = create_df(
        spark,
        triplets,
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint",
    )
    texts = [
        (1, "one"),
        (2, ""),
        (3, None),
        (4, "four"),
        (4, "four again"),
        (None, "no id"),
    ]
    texts_df = create_df(spark, texts, "vec_id bigint, text string").withColumn(
        "place", lit("mine")
    )
    expected = [
        (1, 2, "one", "", ["four", None], [4, 3]),
        (2, 1, "", "one", ["four", None], [4, 9]),
    ]
    assert to_multiset(build_training_examples(triplets_df, texts_df)) == to_multiset(
        expected
    )
    assert build_training_examples(triplets_df.limit(0), texts_df).isEmpty()
