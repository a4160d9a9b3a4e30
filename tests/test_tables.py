"""Tests for stored tables: safe replacement, schema validation, merges and partitions."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from shopvoice.sources.catalog import CatalogEntry
from shopvoice.sources.files import Location
from shopvoice.sources.key_ranges import RANGE_COLUMN
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_shared_folder,
    staging,
)
from shopvoice.sources.tables import MERGED_VERSIONS_TO_KEEP, SchemaChangeError
from tests.support import (
    to_multiset,
    broken,
    get_matching_files,
    get_file_mtimes,
    create_df,
    reopen_namespace,
)

KEY_VALUE_SCHEMA = "key string, value bigint"
MONTHLY_SCHEMA = "value bigint, month date"
MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)


def assert_table_rows(table, expected):
    """Assert that both ``table.read()`` and ``spark.table()`` return the expected rows."""
    assert (
        to_multiset(table.read())
        == to_multiset(table.spark.table(table.name).drop(RANGE_COLUMN))
        == to_multiset(expected)
    )


def test_replace_overwrites_rows_and_returns_row_count(spark, namespace):
    table = namespace.table("pairs")
    rows = [("a", 1), ("a", 1), (None, None)]
    assert [
        table.replace(create_df(spark, rows, KEY_VALUE_SCHEMA)) for _ in range(2)
    ] == [3, 3]
    assert_table_rows(table, rows)
    assert table.replace(create_df(spark, [], KEY_VALUE_SCHEMA)) == 0
    assert_table_rows(table, [])


def test_failed_write_leaves_table_and_files_unchanged(spark, namespace, tmp_path):
    table = namespace.table("pairs")
    table.replace(create_df(spark, [("old", 1)], KEY_VALUE_SCHEMA))
    mtimes_before = get_file_mtimes(tmp_path)
    updates_df = create_df(spark, [("old", 2)], KEY_VALUE_SCHEMA)
    for write in (table.replace, lambda df: table.merge(df, ["key"])):
        with pytest.raises(PySparkException, match="out of order"):
            write(broken(updates_df))
        assert_table_rows(table, [("old", 1)])
    assert get_file_mtimes(tmp_path) == mtimes_before
    table.replace(updates_df)
    assert_table_rows(table, [("old", 2)])


def test_column_type_change_requires_overwrite_schema(spark, namespace):
    table = namespace.table("pairs")
    df = create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    table.replace(df)
    string_value_df = df.withColumn("value", col("value").cast("string"))
    with pytest.raises(
        SchemaChangeError, match="value would change from bigint to string"
    ):
        table.replace(string_value_df)
    assert_table_rows(table, [("a", 1)])
    table.replace(string_value_df, overwrite_schema=True)
    assert_table_rows(table, [("a", "1")])


def test_replace_from_query_can_overwrite_its_source_table(spark, namespace):
    namespace.replace_from_query(
        "pairs", "SELECT * FROM VALUES ('a', 1), ('a', 2), ('b', 4) AS t(key, value)"
    )
    namespace.replace_from_query(
        "pairs", "SELECT sum(value) AS total FROM pairs WHERE key = :key", key="a"
    )
    assert_table_rows(namespace.table("pairs"), [(3,)])
    assert spark.catalog.currentDatabase() == "default"


def test_random_merges_match_dict_reference_model(spark, namespace):
    rng = Random(5)
    keys = [None, "", *map(str, range(38))]
    expected = {key: [(key, 0)] * rng.randint(1, 2) for key in keys}
    table = namespace.table("pairs")
    table.replace(create_df(spark, sum(expected.values(), []), KEY_VALUE_SCHEMA))
    for step, num_keys in enumerate([2, 3, 3, 30, 2], start=1):
        deleted_keys, upserted_keys = rng.sample(keys[:8], 2), rng.sample(
            keys[: num_keys + 3], num_keys
        )
        upserts = {key: [(key, step)] * rng.randint(1, 2) for key in upserted_keys}
        deleted_keys_df = create_df(spark, zip(deleted_keys), "key string")
        table.merge(
            create_df(spark, sum(upserts.values(), []), KEY_VALUE_SCHEMA),
            ["key"],
            deleted=deleted_keys_df,
        )
        expected |= dict.fromkeys(deleted_keys, []) | upserts
        assert_table_rows(table, sum(expected.values(), []))
    assert len(table.versions()) == 1 + MERGED_VERSIONS_TO_KEEP
    table.compact(rows_per_file=100)
    assert_table_rows(table, sum(expected.values(), []))


def test_merge_does_not_rewrite_existing_files(spark, namespace, tmp_path):
    table = namespace.table("pairs")
    table.replace(create_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA))
    mtimes_before = get_file_mtimes(Path(table.location.removeprefix("file:")))
    snapshot_df = table.read()
    table.merge(create_df(spark, [("a", 3)], KEY_VALUE_SCHEMA), ["key"])
    assert mtimes_before and mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert to_multiset(snapshot_df) == to_multiset([("a", 1), ("b", 2)])


def test_read_matching_returns_latest_rows_after_merges(spark, namespace, as_if_large):
    table = namespace.table("pairs")
    table.replace(
        create_df(spark, [("a", 1), ("b", 1), ("c", 2), (None, 1)], KEY_VALUE_SCHEMA)
    )
    table.merge(create_df(spark, [("a", 2), ("d", 1)], KEY_VALUE_SCHEMA), ["key"])
    table.merge(create_df(spark, [("d", 3), ("c", 1)], KEY_VALUE_SCHEMA), ["key"])
    key_matches_df = table.read_matching(
        create_df(spark, zip(["a", "d", None]), "key string")
    )
    assert to_multiset(key_matches_df) == to_multiset([("a", 2), ("d", 3), (None, 1)])
    assert to_multiset(
        table.read_matching(create_df(spark, [(1,)], "value bigint"))
    ) == to_multiset([("b", 1), ("c", 1), (None, 1)])


@pytest.mark.parametrize(
    "failing", ["SET LOCATION", "CREATE", "pairs_replaced", "pairs_new"]
)
def test_catalog_failure_preserves_original_table(
    spark, namespace, monkeypatch, failing
):
    table = namespace.table("pairs")
    original_alter = CatalogEntry.alter
    table.replace(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))

    def failing_alter(entry, change=None):
        statement = f"{entry.name} {change}" if change else "CREATE"
        if failing in statement and not (
            "pairs_replaced" in entry.name and "RENAME" in statement
        ):
            raise OSError("the metastore is away")
        original_alter(entry, change)

    monkeypatch.setattr(CatalogEntry, "alter", failing_alter)
    if failing == "CREATE":
        monkeypatch.setattr(
            CatalogEntry, "create", lambda entry, _: failing_alter(entry)
        )
    with pytest.raises(OSError, match="metastore is away"):
        updates_df = create_df(spark, [("a", 2)], KEY_VALUE_SCHEMA)
        (
            table.replace(updates_df)
            if failing == "SET LOCATION"
            else table.merge(updates_df, ["key"])
        )
    assert_table_rows(table, [("a", 1)])
    assert [
        row.tableName for row in spark.sql(f"SHOW TABLES IN {namespace.name}").collect()
    ] == ["pairs"]


def test_replaces_externally_created_table_without_filesystem_access(
    spark, monkeypatch
):
    monkeypatch.setattr(
        Location,
        "_files",
        property(lambda _: pytest.fail("a remote session has no file system")),
    )
    namespace = Namespace(spark, "taken_over", format="ORC", keep_definitions=False)
    spark.sql(
        "CREATE TABLE taken_over.pairs USING json AS SELECT 'stale' AS key, 0L AS value"
    )
    namespace.table("pairs").replace(
        create_df(spark, [("a\n\u00e9", 1)], KEY_VALUE_SCHEMA)
    )
    assert_table_rows(namespace.table("pairs"), [("a\n\u00e9", 1)])
    assert namespace.table("pairs").entry.describe().layout.format == "orc"


def test_replace_partition_leaves_other_partitions_unchanged(spark, namespace):
    table = namespace.partitioned("monthly", "month")
    table.replace(create_df(spark, [(1, MARCH), (2, APRIL), (3, None)], MONTHLY_SCHEMA))
    april_files = get_matching_files(table, f"month = '{APRIL}'")
    table.replace_partition(MARCH, create_df(spark, [(4,), (5,)], "value bigint"))
    table.replace_partition(None, create_df(spark, [], "value bigint"))
    assert_table_rows(table, [(4, MARCH), (5, MARCH), (2, APRIL)])
    assert get_matching_files(table, f"month = '{APRIL}'") == april_files


def test_reopened_namespace_restores_tables(spark, namespace):
    namespace.table("pairs").replace(
        create_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA)
    )
    namespace.table("pairs").merge(
        create_df(spark, [("a", 3)], KEY_VALUE_SCHEMA), ["key"], label="done"
    )
    namespace.partitioned("monthly", "month").replace(
        create_df(spark, [(1, MARCH), (3, None)], MONTHLY_SCHEMA)
    )
    namespace.partitioned("monthly", "month").replace_partition(
        None, create_df(spark, [(4,)], "value bigint")
    )
    reopened = reopen_namespace(namespace)
    assert reopened.table("pairs").label == "done"
    assert_table_rows(reopened.table("pairs"), [("a", 3), ("b", 2)])
    assert_table_rows(reopened.partitioned("monthly", "month"), [(1, MARCH), (4, None)])


def test_truncated_definition_does_not_block_reads_or_writes(
    spark, namespace, tmp_path
):
    namespace.table("pairs").replace(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    latest_path = max(tmp_path.rglob("_definitions/*.json"))
    # Simulate the partial file left by a crash on storage without atomic renames.
    latest_path.with_name(f"{int(latest_path.stem) + 1:012d}.json").write_text(
        latest_path.read_text()[:20]
    )
    reopened = reopen_namespace(namespace)
    assert_table_rows(reopened.table("pairs"), [("a", 1)])
    reopened.table("pairs").replace(create_df(spark, [("a", 2)], KEY_VALUE_SCHEMA))
    assert_table_rows(reopen_namespace(namespace).table("pairs"), [("a", 2)])


def test_merge_and_append_preserve_file_format(spark, tmp_path):
    orc_namespace = Namespace(spark, "in_orc", str(tmp_path), format="orc")
    df = create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    orc_namespace.table("pairs").replace(df)
    orc_namespace.partitioned("log").ensure(df.schema)
    reopened = reopen_namespace(orc_namespace)
    reopened.table("pairs").merge(
        create_df(spark, [("b", 2)], KEY_VALUE_SCHEMA), ["key"]
    )
    reopened.partitioned("log").append(df)
    assert_table_rows(reopened.table("pairs"), [("a", 1), ("b", 2)])
    assert_table_rows(reopened.partitioned("log"), [("a", 1, 0)])
    assert reopened.table("pairs").entry.describe().layout.format == "orc" and not list(
        tmp_path.rglob("*.parquet")
    )


def test_replace_refuses_to_overwrite_externally_created_view(spark, namespace):
    spark.sql(f"CREATE VIEW {namespace.name}.pairs AS SELECT 1 AS theirs")
    with pytest.raises(ValueError, match="is a view"):
        namespace.table("pairs").replace(
            create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), overwrite_schema=True
        )
    assert to_multiset(namespace.sql("SELECT * FROM pairs")) == to_multiset([(1,)])


def test_expire_removes_only_versions_from_current_run(spark, namespace):
    namespace.table("pairs").replace(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    reopened = reopen_namespace(namespace)
    previous_run_location = reopened.table("pairs").location
    for value in (2, 3, 4):
        reopened.table("pairs").replace(
            create_df(spark, [("a", value)], KEY_VALUE_SCHEMA)
        )
    reopened.expire(keep_versions=1)
    assert len(reopened.unused_folders()) == 2
    reopened.expire()
    assert [Path(folder).name for folder in reopened.unused_folders()] == [
        Path(previous_run_location).name
    ]
    assert_table_rows(reopened.table("pairs"), [("a", 4)])


def test_table_path_supports_special_characters(spark, tmp_path):
    table = Namespace(spark, "awkward", str(tmp_path / "it's a $shop")).table("pairs")
    table.replace(create_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA))
    table.merge(create_df(spark, [("a", 3)], KEY_VALUE_SCHEMA), ["key"])
    assert_table_rows(table, [("a", 3), ("b", 2)])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    shared_dir = get_shared_folder(spark)
    assert shared_dir.path == spark.conf.get(
        CHECKPOINT_DIR_KEY, spark.sparkContext.getCheckpointDir()
    ).rstrip("/")
    assert all(
        f"{shared_dir.path.rpartition(':')[2]}/rows-" in path
        for path in materialize(spark.range(3)).inputFiles()
    )
    with staging(spark) as staging_area:
        staged_location = Location(spark, staging_area.write(spark.range(3)).path)
        assert (
            staged_location.path.startswith(shared_dir.path)
            and staged_location.exists()
        )
    assert not staged_location.exists()
