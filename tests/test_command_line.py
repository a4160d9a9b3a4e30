"""Tests that run CLI commands in sequence against the same namespace."""

import json
import shutil
from uuid import uuid4

from shopvoice.command_line import main
from shopvoice.plans.reports import REPORTS
from shopvoice.queries import changes_sql, layers_sql, reports_sql
from shopvoice.schemas import BRONZE_ORDERS, DRAFTS, ENRICHED, GOLD
from shopvoice.sources.key_ranges import RANGE_COLUMN
from tests.support import assert_matches_sql, column


def cli(tmp_path, capsys):
    namespace_name = f"shop_{uuid4().hex[:8]}"

    def run(command, *options):
        main(
            [
                command,
                namespace_name,
                "--location",
                str(tmp_path / "tables"),
                *map(str, options),
            ]
        )
        return json.loads(capsys.readouterr().out)

    return namespace_name, run


def test_refresh_check_report_and_apply_changes(spark, odd_dir, tmp_path, capsys):
    namespace_name, run = cli(tmp_path, capsys)

    def make_input_args(orders_name, reviews_name):
        path_args = (
            "--orders",
            f"{odd_dir}/{orders_name}.parquet",
            "--reviews",
            f"{odd_dir}/{reviews_name}.parquet",
        )
        return *path_args, "--words", odd_dir

    assert (
        run(
            "refresh",
            *make_input_args("bronze_orders", "bronze_reviews"),
            "--draft-limit",
            3,
        )["rows"][DRAFTS]
        == 3
    )
    assert run("check")["rows"]["quarantine_reviews"] > 0
    assert run("outreach", "--day", "2026-08-01")["drafts"] > 3
    row_counts = run("report")["rows"]
    assert list(row_counts) == list(REPORTS) and all(row_counts.values())
    assert_matches_sql(
        spark.table(f"{namespace_name}.product_analytics"),
        reports_sql.PRODUCT_METRICS,
        odd_dir,
    )
    assert run("prepare-changes")["ranges"][GOLD] == 1
    assert (
        run("apply-changes", *make_input_args("order_changes", "review_changes"))[
            "applied"
        ]
        > 0
    )
    assert_matches_sql(
        spark.table(f"{namespace_name}.{GOLD}").drop(RANGE_COLUMN),
        changes_sql.ANALYTICS_AFTER_CHANGES,
        odd_dir,
    )
    assert all(
        run("apply-export", *make_input_args("bronze_orders", "bronze_reviews"))[
            "changed_orders"
        ].values()
    )
    assert_matches_sql(
        spark.table(f"{namespace_name}.{GOLD}").drop(RANGE_COLUMN),
        layers_sql.CUSTOMER_ANALYTICS,
        odd_dir,
    )


def test_train_and_use_models(spark, odd_dir, tmp_path, capsys):
    _, run = cli(tmp_path, capsys)
    assert set(
        run("train", "--labels", f"{odd_dir}/review_labels.parquet")["accuracy"]
    ) == {"sentiment", "category"}
    assert (
        run("demo", "--size", 30, "--enrich-with", "trained")["rows"][BRONZE_ORDERS]
        == 30
    )


def test_stream_applies_review_and_order_changes(spark, odd_dir, tmp_path, capsys):
    namespace_name, run = cli(tmp_path, capsys)
    bronze_args = (
        "--orders",
        f"{odd_dir}/bronze_orders.parquet",
        "--reviews",
        f"{odd_dir}/bronze_reviews.parquet",
    )
    run("refresh", *bronze_args, "--words", odd_dir)
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{odd_dir}/review_changes.parquet", tmp_path / "landing")
    options = (
        "--job",
        "review-changes",
        "--reviews",
        tmp_path / "landing",
        "--words",
        odd_dir,
    )
    assert run("stream", *options) == {"last_batch": 0}
    assert_matches_sql(
        spark.table(f"{namespace_name}.{ENRICHED}").drop(RANGE_COLUMN),
        changes_sql.ENRICHED_AFTER_CHANGES,
        odd_dir,
    )

    (tmp_path / "orders").mkdir()
    shutil.copy(f"{odd_dir}/order_changes.parquet", tmp_path / "orders")
    run(
        "stream",
        "--job",
        "order-changes",
        "--orders",
        tmp_path / "orders",
        "--backlog-share",
        1000,
    )
    assert (
        run("check")
        and run("settle")["customers"] > 0
        and run("settle") == {"customers": 0}
    )
    assert_matches_sql(
        spark.table(f"{namespace_name}.{GOLD}").drop(RANGE_COLUMN),
        changes_sql.ANALYTICS_AFTER_CHANGES,
        odd_dir,
    )
