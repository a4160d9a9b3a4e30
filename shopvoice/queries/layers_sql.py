"""DuckDB reference queries for the bronze, silver and gold layers."""

from shopvoice.queries.common_sql import (
    CENTS,
    ENRICHED,
    GOLD,
    ORDER_COLUMNS,
    ORDER_LINES,
    REVIEW_COLUMNS,
    REVIEW_LINES,
    gold_sql,
    silver_sql,
)

CUSTOMER_SUMMARY = f"SELECT * FROM {silver_sql('bronze_orders')}"

ENRICHED_REVIEWS = (
    f"SELECT {REVIEW_COLUMNS}, sentiment, category, review_summary FROM {ENRICHED}"
)

CUSTOMER_ANALYTICS = f"SELECT * FROM {GOLD}"

ANALYTICS_WITH_PICKS = f"""
    SELECT *, negative_review_count >= 2
              AND row_number() OVER (ORDER BY negative_review_count DESC, customer_id) <= 5 AS picked
    FROM {GOLD}"""

ACCEPTED_ORDERS = f"SELECT {ORDER_COLUMNS} FROM {ORDER_LINES} WHERE accepted"

ACCEPTED_REVIEWS = f"SELECT {REVIEW_COLUMNS} FROM {REVIEW_LINES} WHERE accepted"

ANALYTICS_FROM_FEEDS = (
    f"SELECT * FROM {gold_sql(f'({ACCEPTED_ORDERS})', f'({ACCEPTED_REVIEWS})')}"
)

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM {table}"""
    for table, columns in (
        ("bronze_orders", ORDER_COLUMNS),
        ("bronze_reviews", REVIEW_COLUMNS),
    )
    for column in columns.split(", ")
)

_MAPPED_ORDERS = """(
    SELECT o_orderkey AS order_id, 'CUST' || printf('%04d', o_custkey) AS customer_id, o_orderdate AS order_date,
           CASE WHEN isfinite(o_totalprice) THEN round(CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(38, 18)), 2) END
               AS amount
    FROM orders)"""

SUMMARY_OF_MAPPED_ORDERS = f"SELECT * FROM {silver_sql(_MAPPED_ORDERS)}"

REVENUE_BY_PRODUCT = f"""
    SELECT product, count(order_id) AS order_count, CAST(sum({CENTS}) AS DOUBLE) / 100 AS revenue
    FROM bronze_orders GROUP BY product"""
