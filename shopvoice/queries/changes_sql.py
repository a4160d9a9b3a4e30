"""DuckDB reference queries that fully recompute each layer after applying the change logs."""

from shopvoice.queries.common_sql import (
    CHANGED_ORDERS,
    CHANGED_REVIEWS,
    GOLD,
    REVIEW_COLUMNS,
    gold_sql,
    labelled_reviews_sql,
    silver_sql,
)

ORDERS_AFTER_CHANGES = f"SELECT * FROM {CHANGED_ORDERS}"

SUMMARY_AFTER_CHANGES = f"SELECT * FROM {silver_sql(CHANGED_ORDERS)}"

ENRICHED_AFTER_CHANGES = f"""
    SELECT {REVIEW_COLUMNS}, sentiment, category, review_summary FROM {labelled_reviews_sql(CHANGED_REVIEWS)}"""

ANALYTICS_AFTER_CHANGES = f"SELECT * FROM {gold_sql(CHANGED_ORDERS, CHANGED_REVIEWS)}"

ANALYTICS_DIFFERENCES = f"""
    WITH earlier AS (SELECT * FROM {GOLD}), later AS ({ANALYTICS_AFTER_CHANGES})
    SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
           CASE WHEN o.total_orders IS NULL THEN 'added' WHEN n.total_orders IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind,
           o.total_spend AS old_spend, n.total_spend AS new_spend,
           o.negative_review_count AS old_negatives, n.negative_review_count AS new_negatives,
           coalesce(n.negative_review_count, 0) >= 2 AND coalesce(o.negative_review_count, 0) < 2 AS newly_unhappy
    FROM earlier o FULL JOIN later n ON o.customer_id IS NOT DISTINCT FROM n.customer_id
    WHERE o IS DISTINCT FROM n"""

CHANGED_ORDERS_PER_DAY = """
    SELECT CAST(changed_at AS DATE) AS day, count(DISTINCT order_id) AS changed_orders
    FROM order_changes GROUP BY ALL"""
