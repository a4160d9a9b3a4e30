"""Shared SQL fragments for the DuckDB reference queries. Subqueries are returned in parentheses."""

from __future__ import annotations

from collections.abc import Sequence

from shopvoice.schemas import CATEGORIES

ORDER_COLUMNS = "order_id, customer_id, product, order_date, amount"
REVIEW_COLUMNS = "order_id, customer_id, product, review_text, review_date"
CENTS = "CAST(round(amount * 100) AS BIGINT)"
NEGATIVE_COUNT = "count(*) FILTER (sentiment = 'negative')"
SENTIMENT_COUNTS = """
    count(*) FILTER (sentiment = 'positive') AS positive_count,
    count(*) FILTER (sentiment = 'neutral') AS neutral_count,
    count(*) FILTER (sentiment = 'negative') AS negative_count"""

_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def summary(text: str) -> str:
    single_line = rf"trim(regexp_replace({text}, '[ \t\r\n]+', ' ', 'g'), ' ')"
    first_sentence = f"regexp_replace({single_line}, '(?s)([.!?]) .*', '\\1')"
    return f"CASE WHEN {text} IS NOT NULL THEN array_to_string(string_split({first_sentence}, ' ')[1:20], ' ') END"


def labelled_reviews_sql(source: str, labels: Sequence[str] = CATEGORIES) -> str:
    """Return SQL adding ``score``, ``sentiment``, ``category``, ``cue_hits`` and ``review_summary`` to ``source``."""
    label_values = ", ".join(
        f"({index}, '{label}')" for index, label in enumerate(labels)
    )
    return f"""(
        WITH source AS MATERIALIZED (SELECT * FROM {source}),
        texts AS MATERIALIZED (
            SELECT row_number() OVER () AS id, review_text, {tokens("review_text")} AS words
            FROM (SELECT DISTINCT review_text FROM source WHERE review_text IS NOT NULL)),
        words AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
        kinds AS (
            SELECT id, kind, lag(kind) OVER (PARTITION BY id ORDER BY place) AS before
            FROM words LEFT JOIN sentiment_words USING (word)),
        scores AS (
            SELECT id, sum(CASE kind WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END
                           * CASE before WHEN 'negator' THEN -1 ELSE 1 END) AS score
            FROM kinds GROUP BY id),
        labels(number, label) AS (VALUES {label_values}),
        cues AS (
            SELECT number, label, unnest({tokens("label")}) AS word FROM labels
            UNION SELECT number, label, cue FROM labels JOIN category_cues ON category = label),
        best AS (
            SELECT id, label, count(*) AS hits FROM words JOIN cues USING (word) GROUP BY id, number, label
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY hits DESC, number) = 1),
        answers AS (
            SELECT review_text, CAST(coalesce(score, 0) AS BIGINT) AS score,
                   CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment,
                   coalesce(label, '{labels[0]}') AS category, coalesce(hits, 0) AS cue_hits,
                   {summary("review_text")} AS review_summary
            FROM texts LEFT JOIN scores USING (id) LEFT JOIN best USING (id))
        SELECT source.*, answers.* EXCLUDE (review_text) FROM source LEFT JOIN answers USING (review_text))"""


def silver_sql(orders: str) -> str:
    return f"""(
        SELECT customer_id, total_orders, CAST(cents AS DOUBLE) / 100 AS total_spend,
               CAST(sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)) AS DOUBLE) / 100 AS avg_order_value,
               last_order_date
        FROM (SELECT customer_id, count(order_id) AS total_orders, sum({CENTS}) AS cents,
                     nullif(count(amount), 0) AS amounts, max(order_date) AS last_order_date
              FROM {orders} GROUP BY customer_id))"""


def gold_sql(orders: str, reviews: str) -> str:
    """Return the gold subquery. It joins before aggregating, whereas the Spark code aggregates first."""
    return f"""(
        SELECT s.*, count(r.order_id) AS review_count, {NEGATIVE_COUNT} AS negative_review_count
        FROM {silver_sql(orders)} s LEFT JOIN {labelled_reviews_sql(reviews)} r ON r.customer_id = s.customer_id
        GROUP BY ALL)"""


def apply_changes_sql(table: str, change_log: str, columns: str) -> str:
    return f"""(
        SELECT {columns} FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM {change_log} c WHERE c.order_id = t.order_id)
        UNION ALL
        SELECT {columns}
        FROM (SELECT * FROM {change_log}
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1)
        WHERE change_type = 'upsert')"""


def _parse_timestamp_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') THEN try_cast({text} AS TIMESTAMP) END"


def _order_lines_sql() -> str:
    record_pattern = "^" + ",".join([_CSV_FIELD_PATTERN] * 5) + "$"
    field_exprs = ", ".join(
        f"""nullif(CASE WHEN f.{name} LIKE '"%' THEN replace(f.{name}[2:-2], '""', '"') ELSE f.{name} END, '')"""
        f" AS {name}"
        for name in "abcde"
    )
    return f"""(
        SELECT line_id, file_name, received_at, a AS order_id, b AS customer_id, c AS product,
               {_parse_timestamp_sql("d")} AS order_date, try_cast(e AS DOUBLE) AS amount,
               coalesce(whole AND (d IS NULL OR order_date IS NOT NULL)
                        AND (e IS NULL OR regexp_full_match(e, '-?[0-9]{{1,9}}([.][0-9]{{1,2}})?')), false) AS accepted
        FROM (SELECT *, {field_exprs}
              FROM (SELECT *, regexp_matches(raw_line, '{record_pattern}') AS whole,
                           regexp_extract(raw_line, '{record_pattern}', ['a', 'b', 'c', 'd', 'e']) AS f
                    FROM order_feed)))"""


def _review_lines_sql() -> str:
    column_names = REVIEW_COLUMNS.split(", ")
    field_exprs = ", ".join(
        f"json_extract_string(doc, '$.{name}') AS {name}" for name in column_names[:-1]
    )
    type_checks = " AND ".join(
        f"coalesce(json_type(doc, '$.{name}'), 'NULL') IN ('NULL', 'VARCHAR')"
        for name in column_names
    )
    return f"""(
        SELECT line_id, file_name, received_at, {field_exprs}, {_parse_timestamp_sql("written")} AS review_date,
               coalesce(json_type(doc) = 'OBJECT' AND {type_checks}
                        AND (written IS NULL OR review_date IS NOT NULL), false) AS accepted
        FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS doc,
                     json_extract_string(doc, '$.review_date') AS written
              FROM review_feed))"""


ORDER_LINES = _order_lines_sql()
REVIEW_LINES = _review_lines_sql()
ENRICHED = labelled_reviews_sql("bronze_reviews")
GOLD = gold_sql("bronze_orders", "bronze_reviews")
CHANGED_ORDERS = apply_changes_sql("bronze_orders", "order_changes", ORDER_COLUMNS)
CHANGED_REVIEWS = apply_changes_sql("bronze_reviews", "review_changes", REVIEW_COLUMNS)
