"""Key-range merges: partial writes, partition pruning and failure recovery."""

from collections import Counter
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit, when, xxhash64

from shopvoice.sources import key_ranges
from shopvoice.sources.catalog import CatalogEntry
from shopvoice.sources.key_ranges import RANGE_COLUMN, KeyRanges
from shopvoice.sources.tables import MERGED_VERSIONS_TO_KEEP, Table
from tests.support import (
    to_multiset,
    column,
    get_matching_files,
    create_df,
    get_physical_plan,
    reopen_namespace,
    settings,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


def make_sequential_df(spark, start, stop, value=0):
    key = concat(lit("ORD"), col("id").cast("string")).alias("key")
    return spark.range(start, stop).select(key, lit(value).cast("long").alias("value"))


def count_rows_per_range(table) -> Counter:
    return Counter(column(table.spark.table(table.name), RANGE_COLUMN))


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(key_ranges, "MIN_ROWS_PER_RANGE", 10)


def test_small_batch_reads_and_writes_only_affected_ranges(spark, namespace):
    table = namespace.table("orders")
    row_count = 20_000
    table.replace(make_sequential_df(spark, 0, row_count), keys=["key"])
    assert max(count_rows_per_range(table).values()) < 0.05 * row_count
    files_before = get_matching_files(table, "true")

    assert (
        0
        < table.merge(make_sequential_df(spark, 77, 78, value=1), ["key"])
        < 0.05 * row_count
    )
    assert len(files_before - get_matching_files(table, "true")) == 1
    assert (
        table.merge(
            make_sequential_df(spark, row_count - 50, row_count + 100, value=2), ["key"]
        )
        < 0.05 * row_count
    )
    assert to_multiset(reopen_namespace(namespace).read("orders").select("value")) == {
        (0,): row_count - 51,
        (1,): 1,
        (2,): 150,
    }

    matched_df = table.read_matching(make_sequential_df(spark, 77, 79).select("key"))
    assert to_multiset(matched_df) == to_multiset([("ORD77", 1), ("ORD78", 0)])
    assert "InMemoryFileIndex(1 paths)" in get_physical_plan(matched_df)


def test_merges_that_split_and_empty_ranges_match_reference_dict(
    spark, namespace, small_ranges, as_if_large
):
    rng, table = Random(3), namespace.table("pairs")
    keys = [
        None,
        "",
        " ",
        "it's",
        "é/=%",
        "x" * 300,
        "x" * 299 + "y",
        *map(str, range(110)),
    ]
    expected = {key: [(key, 0)] * rng.randint(1, 2) for key in keys[:40]}
    table.replace(create_df(spark, sum(expected.values(), []), KEY_VALUE_SCHEMA))
    steps = [
        (keys[:3], keys[5:8]),
        (keys[40:], []),
        ([], keys[10:70]),
        (rng.sample(keys, 9), keys[:2]),
    ]
    for step, (upserted_keys, deleted_keys) in enumerate(steps, start=1):
        upserts = {key: [(key, step)] * rng.randint(1, 2) for key in upserted_keys}
        deleted_df = create_df(spark, zip(deleted_keys), "key string")
        table.merge(
            create_df(spark, sum(upserts.values(), []), KEY_VALUE_SCHEMA),
            ["key"],
            deleted=deleted_df,
        )
        expected |= dict.fromkeys(deleted_keys, []) | upserts
        assert to_multiset(table.read()) == to_multiset(sum(expected.values(), []))
        assert max(count_rows_per_range(table).values()) <= 20
    assert to_multiset(reopen_namespace(namespace).read("pairs")) == to_multiset(
        table.read()
    )


def test_range_lookup_finds_last_start_at_or_before_each_position(spark):
    df = make_sequential_df(spark, 0, 120).withColumn("day", lit(date(2026, 1, 1)))
    single_range = KeyRanges.single(df.schema, ["key", "day"], 120)
    positions = column(df, single_range.position())
    assert positions == sorted(positions)
    for split_count in (1, 2, 7, 8):
        starts = [*single_range.sizes, *positions[5::13][:split_count]]
        actual = column(
            KeyRanges(single_range.keys, dict.fromkeys(starts, 1)).place(df),
            RANGE_COLUMN,
        )
        assert actual == [
            max(start for start in starts if start <= position)
            for position in positions
        ]
    with pytest.raises(TypeError, match="unlike value"):
        KeyRanges.single(df.withColumn("value", lit(0.0)).schema, ["value"], 1)


def test_hot_key_range_is_written_by_multiple_tasks(spark, namespace):
    table = namespace.table("pairs")
    key = when(col("id") % 3 > 0, col("id").cast("string"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}):
        table.replace(
            spark.range(9000, numPartitions=8).select(key.alias("key"), xxhash64("id")),
            keys=["key"],
        )
    assert (
        len(get_matching_files(table, "key IS NULL")) > 2
        and table.read().count() == 9000
    )


@pytest.mark.parametrize("writer_dies", [False, True])
def test_merge_rolls_back_on_failure_between_partitions(
    spark, namespace, small_ranges, monkeypatch, writer_dies
):
    table = namespace.table("pairs")
    original_move = CatalogEntry.move
    move_calls = []
    table.replace(make_sequential_df(spark, 0, 60), keys=["key"], label="first")

    def flaky_move(entry, *args):
        move_calls.append(args)
        if args in move_calls[2:3]:
            raise OSError("the metastore is away")
        original_move(entry, *args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="metastore is away"
    ):
        patch.setattr(CatalogEntry, "move", flaky_move)
        if writer_dies:
            patch.setattr(
                Table, "recover", lambda failed_table: failed_table.entry.describe()
            )
        table.merge(make_sequential_df(spark, 0, 60, value=1), ["key"], label="second")
    assert set(column(table.read(), "value")) == ({0, 1} if writer_dies else {0})
    assert to_multiset(namespace.snapshot("pairs")) == to_multiset(
        make_sequential_df(spark, 0, 60)
    )
    namespace.expire()
    assert table.read().count() == 60
    assert table.label == "first" and set(
        column(reopen_namespace(namespace).read("pairs"), "value")
    ) == {0}

    table.merge(make_sequential_df(spark, 0, 1, value=2), ["key"])
    assert to_multiset(table.read().select("value")) == {(0,): 59, (2,): 1}


def test_snapshot_is_consistent_during_and_after_merge(
    spark, namespace, small_ranges, monkeypatch
):
    table = namespace.table("pairs")
    original_move = CatalogEntry.move
    snapshots = []
    table.replace(make_sequential_df(spark, 0, 60))
    assert to_multiset(table.snapshot()) == to_multiset(
        make_sequential_df(spark, 0, 60)
    )
    table.merge(
        make_sequential_df(spark, 0, 0),
        ["key"],
        deleted=make_sequential_df(spark, 0, 1),
    )
    table.merge(
        make_sequential_df(spark, 0, 0),
        ["key"],
        deleted=make_sequential_df(spark, 0, 20),
    )

    def snapshot_then_move(entry, *args):
        snapshots.append(table.snapshot())
        original_move(entry, *args)

    monkeypatch.setattr(CatalogEntry, "move", snapshot_then_move)
    table.merge(make_sequential_df(spark, 0, 60, value=1), ["key"])
    assert len(snapshots) > 2 and all(
        to_multiset(df) == to_multiset(make_sequential_df(spark, 20, 60))
        for df in snapshots
    )
    assert to_multiset(table.snapshot()) == to_multiset(
        make_sequential_df(spark, 0, 60, value=1)
    )


def test_prepared_merge_is_invisible_until_commit_and_fails_on_write_conflict(
    spark, namespace
):
    table = namespace.table("pairs")
    table.replace(make_sequential_df(spark, 0, 1), keys=["key"])
    commit_first, commit_second = (
        table.prepare_merge(make_sequential_df(spark, i, i + 1), ["key"])
        for i in (1, 2)
    )
    assert column(table.read(), "key") == ["ORD0"] and commit_second() == 2
    with pytest.raises(RuntimeError, match="written by someone else"):
        commit_first()
    assert sorted(column(table.read(), "key")) == ["ORD0", "ORD2"]


def test_compaction_coalesces_small_ranges_after_deletes(
    spark, namespace, small_ranges
):
    table = namespace.table("pairs")
    table.replace(make_sequential_df(spark, 0, 100), keys=["key"])
    original_load = table.load
    table.merge(
        make_sequential_df(spark, 0, 0),
        ["key"],
        deleted=table.read().filter("key NOT RLIKE '[05]$'"),
        label="thinned",
    )
    assert len(table.entry.partitions()) == 10
    assert table.compact(rows_per_file=100) == 20 and sorted(
        count_rows_per_range(table).values()
    ) == [10, 10]
    assert (len(table.entry.partitions()), table.label, table.load) == (
        2,
        "thinned",
        original_load,
    )


def test_replaced_ranges_are_deleted_past_retention_limit_or_on_expiry(
    spark, namespace, small_ranges, tmp_path
):
    table = namespace.table("pairs")
    table.replace(make_sequential_df(spark, 0, 40), keys=["key"])
    for value in range(MERGED_VERSIONS_TO_KEEP + 2):
        table.merge(
            make_sequential_df(spark, 39 * (value % 2), 39 * (value % 2) + 1, value),
            ["key"],
        )
    assert (
        len(list(tmp_path.rglob("part-*.parquet")))
        == len(count_rows_per_range(table)) + MERGED_VERSIONS_TO_KEEP - 1
    )
    table.merge(make_sequential_df(spark, 15, 16), ["key"])
    assert any(
        Path(folder).name.startswith(RANGE_COLUMN)
        for folder in namespace.unused_folders()
    )
    namespace.expire()
    assert namespace.unused_folders() == []
    assert (
        spark.read.parquet(*map(str, tmp_path.rglob("part-*.parquet"))).count()
        == table.read().count()
        == 40
    )
