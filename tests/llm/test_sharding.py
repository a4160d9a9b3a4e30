"""Test histogram-sort sharding, using synthetic documents."""

import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, create_map, desc, lit, octet_length

from shopvoice.llm import queries
from shopvoice.llm.sharding import assign_shards, compute_key_ranges, write_shards
from tests.llm.corpus import documents, preserves_extra_columns, make_edge_case_rows
from tests.support import to_multiset, create_df, get_physical_plan


def has_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    return to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        (shard, slot) for shard in counts for slot in range(counts[shard])
    )


def test_skewed_keys_produce_sorted_shards_balanced_within_tolerance(spark, tmp_path):
    rng = Random(2)
    keys = [-(2**63), 2**63 - 1, *range(10**12, 10**12 + 3000)]
    keys += [rng.getrandbits(bits % 62 + 1) for bits in range(2000)]
    df = create_df(
        spark,
        [(key, rng.randint(1, 60)) for key in set(keys)],
        "id bigint, size bigint",
    )
    sharded_df = assign_shards(df, 5, "id", "size", tolerance=0.002)
    actual = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [row.id for row in actual] == sorted(set(keys)) and has_contiguous_slots(
        actual
    )
    target_size = sum(row.size for row in actual) / 5
    assert [
        sum(row.size for row in actual if row.shard == shard) for shard in range(5)
    ] == pytest.approx([target_size] * 5, rel=0.004)
    assert get_physical_plan(sharded_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == to_multiset(actual)


def test_key_ranges_do_not_exceed_per_task_row_limit(spark):
    ranges = compute_key_ranges(
        spark.range(16_000).selectExpr("id * id * id AS key", "1 AS size")
    )
    assert (
        sum(key_range.rows for key_range in ranges) == 16_000
        and max(key_range.rows for key_range in ranges) <= 1000
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    for rows in (make_edge_case_rows(), [(1, "alone", "a")], []):
        actual = assign_shards(
            documents(spark, rows), 8, "doc_id", octet_length("text")
        ).collect()
        assert (
            to_multiset(row[:3] for row in actual) == to_multiset(rows)
            and has_contiguous_slots(actual)
            and preserves_extra_columns(actual)
        )
        assert len({(row.doc_id, row.shard) for row in actual}) == len(
            {row[0] for row in rows}
        )


def test_sample_documents_produce_eight_balanced_shards(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.1")
    actual = queries.byte_balanced_shards(spark, data_dir).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.documents(spark, data_dir).collect()
    }
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    shard_sizes = [
        sum(row["size"] for row in actual if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 2 * max(
        row["size"] for row in actual
    ) and has_contiguous_slots(actual)


def test_slots_for_tied_keys_and_sizes_are_independent_of_input_order(spark):
    df = spark.range(200).select("id", create_map("id", "id").alias("notes"))
    forward_df, reversed_df = (
        assign_shards(input_df, 3, col("id") % 7, lit(1))
        for input_df in (df, df.orderBy(desc("id")))
    )
    assert sorted(forward_df.drop("notes").collect()) == sorted(
        reversed_df.drop("notes").collect()
    )
