"""Tests for ingesting folders of CSV and JSON files. All lines, including malformed ones, are synthetic."""

from shopvoice.plans.ingest import ORDER_FEED, REVIEW_FEED, ingest
from shopvoice.plans.refresh import RefreshOptions, refresh_from_files
from shopvoice.schemas import (
    BRONZE_ORDERS,
    BRONZE_REVIEWS,
    GOLD,
    REJECTED_ORDER_LINES,
    REJECTED_REVIEW_LINES,
)
from tests.odd_tables import BAD_ORDER_LINES, BAD_REVIEW_LINES
from tests.support import ENRICHER, to_multiset, column, day, write_landing_file

ORDER_LINES = {
    "O1,C1,Lamp,2026-01-02,19.9": ("O1", "C1", "Lamp", day(2), 19.9),
    '"O2","C1","Kettle, 2"" spout",2026-03-08 02:30:00,-5': (
        "O2",
        "C1",
        'Kettle, 2" spout',
        day(67 + 2.5 / 24),
        -5.0,
    ),
    'O3, c1 ,back\\slash\\,"",': ("O3", " c1 ", "back\\slash\\", None, None),
    ",,,,": (None, None, None, None, None),
}
REVIEW_LINES = {
    '{"review_date": "2026-01-03", "review_text": "Bad\\n\\u00e9 é", "customer_id": "C1", "order_id": "O1"}': (
        ("O1", "C1", None, "Bad\né é", day(3))
    ),
    ' {"order_id": null, "product": "", "ORDER_ID": 1, "more": {"product": 2}} ': (
        None,
        None,
        "",
        None,
        None,
    ),
    '{"order_id":"A","tag":1,"tag":{"x":1,"x":2},"order_id":"B","_seal":[]}': (
        "B",
        None,
        None,
        None,
        None,
    ),
    "{}": (None, None, None, None, None),
}


def assert_routes_lines(namespace, landing_dir, feed, valid_lines, invalid_lines):
    invalid_lines = [line for line in invalid_lines if line is not None]
    write_landing_file(landing_dir, [*valid_lines, *invalid_lines])
    write_landing_file(landing_dir, valid_lines)
    assert ingest(namespace, feed, str(landing_dir)) == {
        feed.table: 2 * len(valid_lines),
        feed.quarantine: len(invalid_lines),
    }
    assert to_multiset(namespace.read(feed.table)) == to_multiset(
        [*valid_lines.values()] * 2
    )
    rejected_df = namespace.read(feed.quarantine)
    assert sorted(column(rejected_df, "raw_line")) == sorted(invalid_lines)
    assert all(column(rejected_df, "reason")) and all(column(rejected_df, "file_name"))


def test_each_order_line_is_parsed_or_quarantined(namespace, tmp_path):
    assert_routes_lines(
        namespace, tmp_path / "csv", ORDER_FEED, ORDER_LINES, BAD_ORDER_LINES
    )


def test_each_review_line_is_parsed_or_quarantined(namespace, tmp_path):
    assert_routes_lines(
        namespace, tmp_path / "json", REVIEW_FEED, REVIEW_LINES, BAD_REVIEW_LINES
    )


def test_refresh_from_files_reports_accepted_and_rejected_lines(namespace, tmp_path):
    write_landing_file(tmp_path / "csv", [*ORDER_LINES, "O4,C1,Lamp,2026-01-02,NaN"])
    write_landing_file(tmp_path / "json", REVIEW_LINES)
    row_counts = refresh_from_files(
        namespace,
        str(tmp_path / "csv"),
        str(tmp_path / "json"),
        RefreshOptions(ENRICHER),
    ).rows
    table_names = (
        BRONZE_ORDERS,
        REJECTED_ORDER_LINES,
        BRONZE_REVIEWS,
        REJECTED_REVIEW_LINES,
    )
    assert [row_counts[name] for name in table_names] == [4, 1, 4, 0]
    assert ("C1", 2, 14.9, 7.45, day(67 + 2.5 / 24), 1, 1) in to_multiset(
        namespace.read(GOLD)
    )
    assert column(namespace.read(REJECTED_ORDER_LINES), "reason") == ["bad amount"]
