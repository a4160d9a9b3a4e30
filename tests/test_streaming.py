"""Test streaming jobs with restarts, crashes and late data. The reviews and feed lines are synthetic."""

import gzip
import os
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, xxhash64
from shopvoice.plans import layers
from shopvoice.schemas import (
    BRONZE_ORDERS,
    GOLD,
    ORDER_CHANGES,
    ORDERS,
    REVIEWS,
    SILVER,
)
from shopvoice.sources import scratch
from shopvoice.sources.feeds import read_lines_with_blocks, with_line_ids
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.tables import BATCH_COLUMN, PartitionedTable
from shopvoice.streaming import aggregates, complaints, ingest, runner
from shopvoice.streaming.jobs import JOBS, LandingConfig, start_job
from shopvoice.streaming.sources import read_line_stream, read_parquet_stream
from tests.support import (
    ENRICHER,
    to_multiset,
    column,
    day,
    get_file_mtimes,
    create_df,
    write_landing_file,
    reopen_namespace,
    settings,
)


class LandingFolder:
    """A streaming source directory that receives Parquet files between job runs."""

    def __init__(self, spark, folder: Path, schema):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        folder.mkdir()

    def drop(self, *rows) -> None:
        create_df(self._spark, rows, self._schema).coalesce(1).write.mode(
            "append"
        ).parquet(str(self._folder))

    def stream(self):
        return read_parquet_stream(self._spark, str(self._folder), self._schema)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def orders(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "orders", ORDERS)


@pytest.fixture
def reviews(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "reviews", REVIEWS)


@pytest.fixture
def crash_and_restart(namespace, monkeypatch):
    """Crash a job after it writes its next batch but before Spark commits the checkpoint, then restart it."""

    def start_with_crash(ns, name, stream, write_batch, *args, **kwargs):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return runner.start(ns, name, stream, write_then_crash, *args, **kwargs)

    def run(job) -> Namespace:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            for module in (aggregates, complaints, ingest):
                patch.setattr(module, "start", start_with_crash)
            job(reopen_namespace(namespace)).awaitTermination()
        restarted_ns = reopen_namespace(namespace)
        job(restarted_ns).awaitTermination()
        return restarted_ns

    return run


def order(order_id, customer_id, order_day, amount=1.0):
    return order_id, customer_id, "Lamp", order_day and day(order_day), amount


def review(order_id, customer_id, review_day, text="bad"):
    return order_id, customer_id, "Lamp", text, review_day and day(review_day)


def test_order_lines_are_ingested_exactly_once(
    spark, namespace, tmp_path, crash_and_restart
):
    def job(ns):
        return ingest.ingest_orders(ns, read_line_stream(spark, str(tmp_path / "csv")))

    write_landing_file(tmp_path / "csv", ["O1,A,Lamp,2020-01-01,1", "header"])
    job(namespace).awaitTermination()
    write_landing_file(
        tmp_path / "csv", ["O1,A,Lamp,2020-01-01,1", "O2,A,Lamp,,2", "O3,A,Lamp,,NaN"]
    )
    restarted_ns = crash_and_restart(job)
    loaded_df = restarted_ns.read(ingest.LANDED_ORDERS).select("order_id", "is_late")
    assert to_multiset(loaded_df) == to_multiset(
        [("O1", True), ("O1", True), ("O2", False)]
    )
    assert (
        len(set(column(restarted_ns.read(ingest.LANDED_ORDERS), "line_id")) - {None})
        == 3
    )
    rejected_df = restarted_ns.read(
        ingest.quarantine_table_name(ingest.LANDED_ORDERS)
    ).select("raw_line", "reason")
    assert to_multiset(rejected_df) == to_multiset(
        [("header", "not five well-formed fields"), ("O3,A,Lamp,,NaN", "bad amount")]
    )


def test_large_file_is_split_across_tasks_with_stable_line_ids(
    spark, namespace, tmp_path
):
    lines = [
        f"O{number % 50},Zoë{'x' * (number % 70)},Lamp,,1" if number % 40 else ""
        for number in range(400)
    ]
    terminated_lines = [
        line + ("\r\n" if number % 3 else "\n") for number, line in enumerate(lines)
    ]
    (folder := tmp_path / "csv").mkdir()
    (folder / "large.txt").write_bytes(
        ("\ufeff" + "".join(terminated_lines) + "O1,A,Mug,,1\rO2,A,Mug,,2").encode()
    )
    (folder / "packed.txt.gz").write_bytes(gzip.compress(b"O3,A,Pen,,3\n"))
    offsets = [0, *accumulate(len(line.encode()) for line in terminated_lines)]
    line_positions = [
        (offset, 0, line) for offset, line in zip(offsets, [*lines, "O1,A,Mug,,1"])
    ]
    line_positions.append((offsets[-1], 1, "O2,A,Mug,,2"))
    expected_df = create_df(
        spark, line_positions, "offset bigint, part int, raw_line string"
    ).select(xxhash64(lit(f"file:{folder}/large.txt"), "offset", "part"), "raw_line")
    for block_bytes, min_partitions in (("1m", 1), ("997", 20), ("64", 300)):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
            lines_df = read_lines_with_blocks(spark.read, str(folder / "large.txt"))
            assert lines_df.rdd.getNumPartitions() >= min_partitions
            assert to_multiset(
                with_line_ids(lines_df).select("line_id", "raw_line")
            ) == to_multiset(expected_df)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        ingest.ingest_orders(
            namespace, read_line_stream(spark, str(folder))
        ).awaitTermination()
    loaded_df = namespace.read(ingest.LANDED_ORDERS)
    assert set(column(loaded_df.filter("product <> 'Pen'"), "line_id")) == {
        key for key, line in to_multiset(expected_df) if line
    }
    assert loaded_df.count() == 393


def test_new_file_with_old_mtime_is_not_skipped(namespace, tmp_path):
    config = LandingConfig(namespace, order_folder=str(tmp_path / "csv"))
    write_landing_file(tmp_path / "csv", ["O1,A,Lamp,,1"])
    start_job("order-lines", config).awaitTermination()
    os.utime(write_landing_file(tmp_path / "csv", ["O2,A,Lamp,,1"]), (1e9, 1e9))
    start_job("order-lines", config).awaitTermination()
    assert sorted(column(namespace.read(ingest.LANDED_ORDERS), "order_id")) == [
        "O1",
        "O2",
    ]


@pytest.mark.parametrize("name", JOBS)
def test_every_job_starts_on_empty_folders(namespace, tmp_path, name):
    namespace.table(BRONZE_ORDERS).reset(ORDERS)
    (tmp_path / "empty").mkdir()
    start_job(
        name, LandingConfig(namespace, *[str(tmp_path / "empty")] * 2)
    ).awaitTermination()


def test_enriched_reviews_are_written_exactly_once(spark, tmp_path, crash_and_restart):
    write_landing_file(
        tmp_path / "json",
        [
            '{"review_text": "Late parcel. Again"}',
            '{"review_text": "bad", "order_id": 1}',
        ],
    )
    lines_df = read_line_stream(spark, str(tmp_path / "json"))
    restarted_ns = crash_and_restart(
        lambda ns: ingest.enrich_reviews(ns, lines_df, ENRICHER)
    )
    enriched_df = restarted_ns.read(ingest.LANDED_ENRICHED).select(
        "sentiment", "category", "review_summary"
    )
    assert to_multiset(enriched_df) == to_multiset(
        [("negative", "shipping", "Late parcel.")]
    )
    assert column(
        restarted_ns.read(ingest.quarantine_table_name(ingest.LANDED_ENRICHED)),
        "reason",
    ) == ["order_id is not a string"]


def test_redelivered_reviews_are_deduplicated_across_restarts(
    spark, namespace, reviews, crash_and_restart
):
    def job(ns):
        return ingest.drop_redelivered_reviews(ns, reviews.stream())

    initial_rows = [
        review("O1", "A", 1),
        review(None, "A", None),
        review("A", None, None),
    ]
    reviews.drop(*initial_rows, *initial_rows)
    job(namespace).awaitTermination()
    new_rows = [review("O1", "A", 1, "Bad"), review("", "A", None)]
    reviews.drop(*initial_rows, *new_rows)
    assert to_multiset(
        crash_and_restart(job).read(ingest.DISTINCT_REVIEWS).drop(BATCH_COLUMN)
    ) == to_multiset([*initial_rows, *new_rows])
    for operator_id in (0, 1):
        state_df = spark.read.load(
            namespace.checkpoint(ingest.DISTINCT_REVIEWS),
            "statestore",
            operatorId=operator_id,
        )
        assert set(state_df.select("key.*").columns) <= {"digest", "reader"}


def test_late_orders_are_counted_without_regressing_last_order_date(
    namespace, orders, crash_and_restart
):
    def job(ns):
        return aggregates.maintain_summary(ns, orders.stream())

    orders.drop(order("O1", "A", 200), order("O2", None, None))
    job(namespace).awaitTermination()
    orders.drop(order("O3", "A", 1, 2.01))
    assert to_multiset(crash_and_restart(job).read(SILVER)) == to_multiset(
        [("A", 2, 3.01, 1.51, day(200)), (None, 1, 1.0, 1.0, None)]
    )


def test_reviews_are_excluded_from_gold_until_customer_has_an_order(
    namespace, orders, reviews, crash_and_restart
):
    def job(ns):
        return aggregates.maintain_analytics(
            ns, orders.stream(), ENRICHER(reviews.stream())
        )

    reviews.drop(review("O1", "A", 1), review("O9", "Z", 1))
    job(namespace).awaitTermination()
    assert namespace.read(GOLD).isEmpty()
    orders.drop(order("O1", "A", 1))
    reviews.drop(review(None, "A", None))
    assert to_multiset(crash_and_restart(job).read(GOLD)) == to_multiset(
        [("A", 1, 1.0, 1.0, day(1), 1, 2)]
    )


def test_late_review_updates_sentiment_windows(namespace, reviews, crash_and_restart):
    def job(ns):
        return aggregates.maintain_sentiment_windows(
            ns, ENRICHER(reviews.stream()), window_days=2
        )

    reviews.drop(review("O1", "A", 67.1), review("O2", "A", 200))
    job(namespace).awaitTermination()
    reviews.drop(review("O3", "A", 68, "good"))
    windows = (
        crash_and_restart(job)
        .read(aggregates.SENTIMENT_WINDOWS)
        .select("window_start", "negative_share")
    )
    assert to_multiset(windows) == to_multiset(
        [
            (day(66), 1.0),
            (day(67), 0.5),
            (day(68), 0.0),
            (day(199), 1.0),
            (day(200), 1.0),
        ]
    )


def test_late_upsert_does_not_restore_deleted_order(
    spark, namespace, tmp_path, crash_and_restart
):
    changes = LandingFolder(spark, tmp_path / "changes", ORDER_CHANGES)

    def job(ns):
        return aggregates.follow_order_changes(ns, changes.stream())

    namespace.table(BRONZE_ORDERS).replace(
        create_df(spark, [order("O1", "A", 9), order("O2", "B", 9)], ORDERS)
    )
    layers.build_silver(namespace)
    changes.drop((2, day(20), "delete", "O2", None, None, None, None))
    job(namespace).awaitTermination()
    changes.drop(
        (1, day(10), "upsert", *order("O2", "B", 9)),
        (3, day(10), "upsert", *order("O1", "A", 2)),
    )
    assert to_multiset(crash_and_restart(job).read(SILVER)) == to_multiset(
        [("A", 1, 1.0, 1.0, day(2))]
    )


def test_alert_is_raised_once_per_customer_in_batch_reaching_threshold(
    spark, namespace, reviews, crash_and_restart
):
    orders_df = create_df(
        spark, [order("O1", customer_id, 1) for customer_id in "ABC"], ORDERS
    )

    def job(ns):
        return complaints.raise_alerts(ns, orders_df, ENRICHER(reviews.stream()))

    reviews.drop(
        review("O1", "A", 5),
        review("O1", "A", 9),
        review("O1", "B", None),
        *[review("O1", "Z", 1)] * 2,
    )
    job(namespace).awaitTermination()
    reviews.drop(review("O1", "A", 2), review("O1", "B", 3), review("O1", "C", 3))
    restarted_ns = crash_and_restart(job)
    assert to_multiset(
        restarted_ns.read(complaints.RAISED_ALERTS).select("customer_id", BATCH_COLUMN)
    ) == to_multiset([("A", 0), ("B", 1)])
    assert to_multiset(restarted_ns.read(complaints.ALERTS)) == to_multiset(
        [("A", 3, day(5)), ("B", 2, None)]
    )


def test_late_review_merges_adjacent_episodes(namespace, reviews, crash_and_restart):
    def job(ns):
        return complaints.maintain_episodes(ns, ENRICHER(reviews.stream()))

    reviews.drop(review("O1", "A", 1), review("O2", "A", 15), review("O3", "A", 22.5))
    job(namespace).awaitTermination()
    assert namespace.read(complaints.EPISODES).count() == 3
    reviews.drop(review("O4", "A", 8))
    episodes = crash_and_restart(job).read(complaints.EPISODES)
    assert to_multiset(episodes) == to_multiset(
        [("A", day(1), day(15), 3), ("A", day(22.5), day(22.5), 1)]
    )


def test_order_has_null_review_columns_until_review_arrives(
    namespace, orders, reviews, crash_and_restart
):
    def job(ns):
        return complaints.pair_orders_with_reviews(
            ns, orders.stream(), ENRICHER(reviews.stream())
        )

    orders.drop(order("O1", "A", 1), order("O1", "A", 1))
    reviews.drop(review("O2", "B", 2, "good"))
    job(namespace).awaitTermination()
    assert to_multiset(namespace.read(complaints.ORDER_REVIEW_PAIRS)) == to_multiset(
        [("O1", "A", day(1), None, None)] * 2
    )
    orders.drop(order("O2", "B", 1))
    reviews.drop(review("O1", "X", 15), review("O1", "A", 15.5))
    assert to_multiset(
        crash_and_restart(job).read(complaints.ORDER_REVIEW_PAIRS)
    ) == to_multiset(
        [
            *[("O1", "A", day(1), day(15), "negative")] * 2,
            ("O2", "B", day(1), day(2), "positive"),
        ]
    )


def test_batch_does_not_rewrite_existing_join_input(
    namespace, orders, reviews, tmp_path
):
    def run_and_get_mtimes():
        complaints.pair_orders_with_reviews(
            namespace, orders.stream(), ENRICHER(reviews.stream())
        ).awaitTermination()
        return get_file_mtimes(
            tmp_path / "tables" / f"{complaints.PAIRING_INPUT}.versions"
        )

    orders.drop(order("O1", "A", 1))
    mtimes_before = run_and_get_mtimes()
    reviews.drop(review("O1", "A", 3))
    assert run_and_get_mtimes() == mtimes_before
    assert to_multiset(namespace.read(complaints.ORDER_REVIEW_PAIRS)) == to_multiset(
        [("O1", "A", day(1), day(3), "negative")]
    )


def test_crash_during_flush_to_key_ranges_does_not_duplicate_rows(
    namespace, orders, reviews, monkeypatch
):
    def run():
        complaints.pair_orders_with_reviews(
            namespace, orders.stream(), ENRICHER(reviews.stream())
        ).awaitTermination()

    def simulate_crash(*_):
        raise RuntimeError("power cut")

    monkeypatch.setattr(complaints, "RECENT_BATCHES", 1)
    orders.drop(order("O1", "A", 1), order("O2", "B", 1))
    run()
    reviews.drop(review("O1", "A", 3))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(PartitionedTable, "reset", simulate_crash)
        run()
    run()
    orders.drop(order("O1", "A", 1))
    run()
    assert namespace.read(complaints.PAIRING_INPUT).count() == 3
    assert namespace.read(complaints.RECENT_PAIRING_INPUT).count() == 1
    assert to_multiset(namespace.read(complaints.ORDER_REVIEW_PAIRS)) == to_multiset(
        [
            *[("O1", "A", day(1), day(3), "negative")] * 2,
            ("O2", "B", day(1), None, None),
        ]
    )
