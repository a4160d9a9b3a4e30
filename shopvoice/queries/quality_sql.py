"""DuckDB SQL equivalents of the data quality checks."""

from shopvoice.queries.common_sql import (
    CENTS,
    ENRICHED,
    GOLD,
    ORDER_COLUMNS,
    ORDER_LINES,
    REVIEW_COLUMNS,
    REVIEW_LINES,
    labelled_reviews_sql,
)


def _shared_rules(table: str, columns: str) -> dict[str, str]:
    return {
        "null_value": " OR ".join(
            f"{column} IS NULL" for column in columns.split(", ")
        ),
        "repeated_order_id": f"order_id IN (SELECT order_id FROM {table} GROUP BY order_id HAVING count(*) > 1)",
        "bad_customer_id": "NOT regexp_full_match(customer_id, 'CUST[0-9]{4,}')",
        "unknown_product": "product IS NOT NULL AND product NOT IN (SELECT product FROM product_list)",
    }


_RULES = {
    "bronze_orders": {
        **_shared_rules("bronze_orders", ORDER_COLUMNS),
        "amount_out_of_range": "amount < 15 OR amount > 250",
        "date_too_early": "order_date < TIMESTAMP '2026-01-01'",
    },
    "bronze_reviews": {
        **_shared_rules("bronze_reviews", REVIEW_COLUMNS),
        "blank_text": r"regexp_full_match(review_text, '[ \t\r\n]*')",
    },
}

RULE_VIOLATION_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS total_rows,
               count(*) FILTER ({condition}) AS failing_rows
        FROM {table}"""
    for table, rules in _RULES.items()
    for rule, condition in rules.items()
)

DEDUPLICATED_ORDERS = f"""
    SELECT {ORDER_COLUMNS}, CAST(sum(copies) OVER same_id AS BIGINT) AS copies, count(*) OVER same_id > 1 AS conflicting
    FROM (SELECT {ORDER_COLUMNS}, count(*) AS copies FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY ALL)
    WINDOW same_id AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS LAST, amount DESC NULLS LAST,
                                                              customer_id NULLS LAST, product NULLS LAST) = 1"""

_SAME_ORDER = "SELECT 1 FROM bronze_orders o WHERE o.order_id = r.order_id"
_SAME_CUSTOMER = f"{_SAME_ORDER} AND o.customer_id = r.customer_id"
_SAME_PRODUCT = f"{_SAME_CUSTOMER} AND o.product = r.product"
_WITHIN_REVIEW_LAG = "r.review_date BETWEEN o.order_date + INTERVAL 1 DAY AND o.order_date + INTERVAL 14 DAY"

REVIEW_STATUS = f"""
    SELECT order_id, customer_id, product, review_date,
           CASE WHEN order_id IS NULL THEN 'no_order_id'
                WHEN NOT EXISTS ({_SAME_ORDER}) THEN 'unknown_order'
                WHEN NOT EXISTS ({_SAME_CUSTOMER}) THEN 'other_customer'
                WHEN NOT EXISTS ({_SAME_PRODUCT}) THEN 'other_product'
                WHEN NOT EXISTS ({_SAME_PRODUCT} AND {_WITHIN_REVIEW_LAG}) THEN 'bad_date'
                ELSE 'ok' END AS status
    FROM bronze_reviews r"""

_UNMATCHED_REVIEW_COUNTS = """count(*) FILTER (customer_id IS NULL),
           count(*) FILTER (customer_id IS NOT NULL
                            AND NOT EXISTS (SELECT 1 FROM bronze_orders o WHERE o.customer_id = r.customer_id))"""

LAYER_TOTALS = f"""
    WITH gold AS (SELECT * FROM {GOLD}),
    totals(measure, bronze, in_gold, no_customer, unknown_customer) AS (
        SELECT 'orders', count(order_id), (SELECT sum(total_orders) FROM gold), 0, 0 FROM bronze_orders
        UNION ALL
        SELECT 'spend_cents', sum({CENTS}), (SELECT sum(CAST(round(total_spend * 100) AS BIGINT)) FROM gold), 0, 0
        FROM bronze_orders
        UNION ALL
        SELECT 'reviews', count(*), (SELECT sum(review_count) FROM gold), {_UNMATCHED_REVIEW_COUNTS}
        FROM bronze_reviews r WHERE order_id IS NOT NULL
        UNION ALL
        SELECT 'negative_reviews', count(*), (SELECT sum(negative_review_count) FROM gold), {_UNMATCHED_REVIEW_COUNTS}
        FROM {ENRICHED} r WHERE sentiment = 'negative')
    SELECT measure, CAST(coalesce(bronze, 0) AS BIGINT) AS bronze_total,
           CAST(coalesce(in_gold, 0) AS BIGINT) AS gold_total,
           no_customer AS lost_null_customer, unknown_customer AS lost_unknown_customer
    FROM totals"""

_HUMAN_LABELS = "(SELECT review_text, sentiment AS human_sentiment, category AS human_category FROM review_labels)"

CONFUSION_MATRICES = f"""
    WITH judged AS (SELECT * FROM {labelled_reviews_sql(_HUMAN_LABELS)} WHERE review_text IS NOT NULL),
    pairs(task, human_label, model_label) AS (
        SELECT 'sentiment', human_sentiment, sentiment FROM judged
        UNION ALL SELECT 'category', human_category, category FROM judged)
    SELECT task, human_label, model_label, count(*) AS row_count,
           count(*) / CAST(sum(count(*)) OVER (PARTITION BY task, human_label) AS DOUBLE) AS share
    FROM pairs WHERE human_label IS NOT NULL GROUP BY task, human_label, model_label"""

LINES_PER_FILE = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, file_name, count(*) AS line_count, count(*) FILTER (accepted) AS accepted_count,
               count(*) FILTER (NOT accepted) AS rejected_count,
               count(*) FILTER (accepted AND received_at > {date_column} + INTERVAL 7 DAY) AS late_count,
               max(received_at) AS last_received_at
        FROM {lines} GROUP BY file_name"""
    for feed, lines, date_column in (
        ("orders", ORDER_LINES, "order_date"),
        ("reviews", REVIEW_LINES, "review_date"),
    )
)

CUSTOMER_ID_VARIANTS = f"""
    WITH ids AS (
        SELECT customer_id, upper(trim(customer_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS meant_id
        FROM (SELECT customer_id FROM bronze_orders UNION SELECT customer_id FROM bronze_reviews))
    SELECT customer_id, meant_id,
           (SELECT count(*) FROM bronze_orders o WHERE o.customer_id = ids.customer_id) AS order_rows,
           (SELECT sum({CENTS}) / 100 FROM bronze_orders o WHERE o.customer_id = ids.customer_id) AS total_spend,
           (SELECT count(*) FROM bronze_reviews r WHERE r.customer_id = ids.customer_id) AS review_rows,
           EXISTS (SELECT 1 FROM bronze_orders o WHERE o.customer_id = meant_id) AS meant_id_has_orders
    FROM ids WHERE meant_id <> customer_id AND regexp_full_match(meant_id, 'CUST[0-9]{{4,}}')"""
