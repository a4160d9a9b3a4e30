"""DuckDB SQL equivalents of the exact (non-approximate) reports."""

from shopvoice.queries.common_sql import (
    CENTS,
    ENRICHED,
    GOLD,
    NEGATIVE_COUNT,
    SENTIMENT_COUNTS,
    tokens,
)

_REVIEWS_WITH_TEXT = f"(SELECT * FROM {ENRICHED} WHERE review_text IS NOT NULL)"

MONTHLY_ANALYTICS = f"""
    WITH events AS (
        SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, true AS is_order,
               order_id, {CENTS} AS cents, NULL AS reviewed, NULL AS sentiment
        FROM bronze_orders
        UNION ALL
        SELECT customer_id, CAST(date_trunc('month', review_date) AS DATE), false, NULL, NULL, order_id, sentiment
        FROM {ENRICHED}),
    months AS (SELECT DISTINCT customer_id, month AS valid_from FROM events)
    SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
           count(order_id) AS total_orders, CAST(sum(cents) AS DOUBLE) / 100 AS total_spend,
           count(reviewed) AS review_count, {NEGATIVE_COUNT} AS negative_review_count
    FROM months JOIN events USING (customer_id)
    WHERE month <= valid_from
    GROUP BY customer_id, valid_from HAVING bool_or(is_order)"""

VALUE_SCORES = f"""
    SELECT customer_id,
           CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score,
           negative_review_count
    FROM {GOLD} WHERE customer_id IS NOT NULL AND total_spend IS NOT NULL AND last_order_date IS NOT NULL"""

SPEND_BY_BAND = f"""
    SELECT band, count(*) AS customer_count, CAST(coalesce(sum(cents), 0) AS DOUBLE) / 100 AS total_spend,
           coalesce(sum(cents), 0) / CAST(nullif(sum(sum(cents)) OVER (), 0) AS DOUBLE) AS spend_share,
           median(cents) / 100 AS median_spend
    FROM (SELECT CAST(least(negative_review_count, 5) AS INTEGER) AS band,
                 CAST(round(total_spend * 100) AS BIGINT) AS cents
          FROM {GOLD} WHERE customer_id IS NOT NULL)
    GROUP BY band"""

PRODUCT_METRICS = f"""
    WITH reviews AS (SELECT *, {NEGATIVE_COUNT} OVER (PARTITION BY product, category) AS complaints FROM {_REVIEWS_WITH_TEXT})
    SELECT s.*, count(review_text) AS review_count, {NEGATIVE_COUNT} AS negative_count,
           negative_count / nullif(review_count, 0) AS negative_share,
           first(category ORDER BY complaints DESC, category) FILTER (complaints > 0) AS top_complaint
    FROM (SELECT product, count(order_id) AS total_orders, CAST(sum({CENTS}) AS DOUBLE) / 100 AS revenue
          FROM bronze_orders GROUP BY product) s
    LEFT JOIN reviews r ON r.product = s.product
    GROUP BY s.product, total_orders, revenue"""

SENTIMENT_ROLLUP = f"""
    SELECT ['product_category', 'product', 'category', 'total'][grouping(product, category) + 1] AS level,
           product, category, {SENTIMENT_COUNTS}
    FROM {_REVIEWS_WITH_TEXT} GROUP BY CUBE (product, category) HAVING count(*) > 0"""


def _weekly_counts_sql(group_column: str) -> str:
    return f"""
        SELECT {group_column}, CAST(date_trunc('week', review_date) AS DATE) AS week_start,
               count(*) AS review_count, {NEGATIVE_COUNT} AS negative_count
        FROM {_REVIEWS_WITH_TEXT} WHERE review_date IS NOT NULL AND {group_column} IS NOT NULL GROUP BY ALL"""


WEEKLY_NEGATIVE_SHARE = f"""
    WITH weeks AS ({_weekly_counts_sql("category")})
    SELECT w.*, w.negative_count / w.review_count AS negative_share,
           CAST(sum(p.negative_count) AS DOUBLE) / sum(p.review_count) AS moving_share
    FROM weeks w JOIN weeks p ON p.category = w.category AND w.week_start - p.week_start BETWEEN 0 AND 21
    GROUP BY ALL"""

WEEKLY_SPIKES = f"""
    WITH weeks AS ({_weekly_counts_sql("product")})
    SELECT *, negative_count >= 5 AND base_reviews >= 10
              AND negative_count * base_reviews >= 2 * base_negatives * review_count AS is_spike
    FROM (SELECT w.*, CAST(coalesce(sum(p.review_count), 0) AS BIGINT) AS base_reviews,
                 CAST(coalesce(sum(p.negative_count), 0) AS BIGINT) AS base_negatives
          FROM weeks w LEFT JOIN weeks p ON p.product = w.product AND w.week_start - p.week_start BETWEEN 7 AND 28
          GROUP BY ALL)"""

DISTINCTIVE_TERMS = f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY ratio DESC, term) AS INTEGER) AS rank
    FROM (SELECT category, term, {NEGATIVE_COUNT} AS negative_reviews, count(*) - negative_reviews AS other_reviews,
                 (negative_reviews + 1) / (other_reviews + 1) AS ratio
          FROM (SELECT category, sentiment, unnest(list_distinct({tokens("review_text")})) AS term FROM {_REVIEWS_WITH_TEXT})
          WHERE term NOT IN (SELECT word FROM sentiment_words)
          GROUP BY category, term HAVING negative_reviews >= 5)
    QUALIFY rank <= 20"""

REPURCHASE_RATES = f"""
    SELECT review_month, sentiment, count(*) AS review_count, count(*) FILTER (gap <= 30) AS repurchase_count,
           repurchase_count / review_count AS repurchase_rate, avg(gap) FILTER (gap <= 30) AS mean_days
    FROM (SELECT CAST(date_trunc('month', review_date) AS DATE) AS review_month, sentiment,
                 (epoch_us(order_date) - epoch_us(review_date)) / 86400000000 AS gap
          FROM (SELECT * FROM {_REVIEWS_WITH_TEXT} WHERE customer_id IS NOT NULL AND review_date IS NOT NULL) r
          ASOF LEFT JOIN (SELECT * FROM bronze_orders WHERE order_date IS NOT NULL) o
          ON r.customer_id = o.customer_id AND r.review_date < o.order_date)
    GROUP BY review_month, sentiment"""

REVIEW_LAGS = """
    SELECT CAST(date_trunc('month', ordered) AS DATE) AS order_month, count(*) AS order_count,
           count(r.order_id) AS reviewed_count, reviewed_count / order_count AS review_rate,
           CAST(median(CAST(written AS DATE) - CAST(ordered AS DATE)) AS DOUBLE) AS median_lag_days
    FROM (SELECT order_id, min(order_date) AS ordered FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY order_id) o
    LEFT JOIN (SELECT order_id, min(review_date) AS written FROM bronze_reviews GROUP BY order_id) r
    ON r.order_id = o.order_id
    WHERE ordered IS NOT NULL GROUP BY order_month"""

MONTHLY_COHORTS = """
    WITH dated AS (
        SELECT customer_id, amount, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
               min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM bronze_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
    sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
    SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
           CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
    FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, order_month, cohort_size"""
