"""DuckDB SQL batch queries that compute the expected final output of the streaming jobs."""

from shopvoice.queries.common_sql import (
    ENRICHED,
    NEGATIVE_COUNT,
    ORDER_COLUMNS,
    ORDER_LINES,
    REVIEW_COLUMNS,
    REVIEW_LINES,
    labelled_reviews_sql,
)

LANDED_ORDERS = f"""
    SELECT line_id, {ORDER_COLUMNS}, coalesce(received_at > order_date + INTERVAL 7 DAY, false) AS is_late
    FROM {ORDER_LINES} WHERE accepted"""

LANDED_ENRICHED_REVIEWS = f"""
    SELECT line_id, {REVIEW_COLUMNS}, sentiment, category, review_summary
    FROM {labelled_reviews_sql(REVIEW_LINES)} WHERE accepted"""

DISTINCT_REVIEWS = f"SELECT DISTINCT {REVIEW_COLUMNS} FROM bronze_reviews"

SEVEN_DAY_WINDOWS = f"""
    SELECT window_start, category, count(*) AS review_count, {NEGATIVE_COUNT} AS negative_count,
           negative_count / review_count AS negative_share
    FROM (SELECT *, CAST(CAST(review_date AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS TIMESTAMP) AS window_start
          FROM {ENRICHED} WHERE review_text IS NOT NULL AND review_date IS NOT NULL)
    GROUP BY window_start, category"""

ALERTED_CUSTOMERS = f"""
    SELECT customer_id, count(*) AS negative_review_count,
           list(review_date ORDER BY review_date NULLS LAST)[2] AS qualified_at
    FROM {ENRICHED} WHERE sentiment = 'negative' AND customer_id IN (SELECT customer_id FROM bronze_orders)
    GROUP BY customer_id HAVING count(*) >= 2"""

COMPLAINT_EPISODES = f"""
    SELECT customer_id, min(review_date) AS first_review_at, max(review_date) AS last_review_at,
           count(*) AS negative_review_count
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY review_date) AS episode
          FROM (SELECT customer_id, review_date,
                       review_date > lag(review_date) OVER (PARTITION BY customer_id ORDER BY review_date)
                                     + INTERVAL 7 DAY AS starts
                FROM {ENRICHED} WHERE sentiment = 'negative' AND customer_id IS NOT NULL AND review_date IS NOT NULL))
    GROUP BY customer_id, episode"""

ORDERS_WITH_REVIEWS = f"""
    SELECT o.order_id, o.customer_id, order_date, review_date, sentiment
    FROM bronze_orders o LEFT JOIN {ENRICHED} r
    ON r.order_id = o.order_id AND review_date BETWEEN order_date + INTERVAL 1 DAY AND order_date + INTERVAL 14 DAY
    WHERE o.order_id IS NOT NULL AND order_date IS NOT NULL"""
