"""DuckDB reference queries for outreach candidate selection."""

from shopvoice.queries.common_sql import ENRICHED, GOLD

UNHAPPY_CUSTOMERS = f"SELECT customer_id, negative_review_count FROM {GOLD} WHERE negative_review_count >= 2"

UNHAPPIEST_CUSTOMERS = f"""
    SELECT *, CAST(row_number() OVER (ORDER BY negative_review_count DESC, customer_id) AS INTEGER) AS rank
    FROM ({UNHAPPY_CUSTOMERS}) QUALIFY rank <= 5"""

_COMPLAINTS = f"""(
    SELECT * FROM {ENRICHED} WHERE sentiment = 'negative' AND customer_id IN (SELECT customer_id FROM bronze_orders))"""

UNHAPPIEST_BY_CATEGORY = f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY negative_review_count DESC, customer_id)
                   AS INTEGER) AS rank
    FROM (SELECT category, customer_id, count(*) AS negative_review_count FROM {_COMPLAINTS} GROUP BY ALL)
    WHERE negative_review_count >= 2 QUALIFY rank <= 5"""

COMPLAINT_CONTEXT = f"""
    SELECT customer_id, count(*) AS negative_review_count,
           first(category ORDER BY same_category DESC, category) AS top_category,
           first(product ORDER BY same_product DESC, product) AS top_product,
           list(review_summary ORDER BY review_date DESC NULLS LAST, review_summary)[1:3] AS recent_summaries
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, category) AS same_category,
                 count(product) OVER (PARTITION BY customer_id, product) AS same_product
          FROM {_COMPLAINTS})
    GROUP BY customer_id HAVING count(*) >= 2"""

REPLY_PROMPTS = f"""
    SELECT order_id, 'Reply to ' || customer_id || ' about ' || product || ': ' || review_text AS prompt
    FROM {ENRICHED} WHERE sentiment = 'negative'"""

CAMPAIGN_CONTACTS = f"""
    WITH RECURSIVE runs(run, today) AS (VALUES (1, DATE '2026-04-01'), (2, DATE '2026-05-01'), (3, DATE '2026-07-01')),
    complaints AS MATERIALIZED (SELECT customer_id, review_date FROM {_COMPLAINTS}),
    steps(run, customer_id, last_contact, answered, written, negatives) AS (
        SELECT DISTINCT 0, customer_id, DATE '0001-01-01', CAST(0 AS BIGINT), false, CAST(0 AS BIGINT) FROM complaints
        UNION ALL
        SELECT run, customer_id, if(due, today, last_contact), if(due, known, answered), due, known - answered
        FROM (SELECT *, known - answered >= 2 AND today - last_contact >= 45 AS due
              FROM (SELECT r.run, s.customer_id, today, last_contact, answered,
                           count(*) FILTER (review_date IS NULL OR review_date < today) AS known
                    FROM steps s JOIN runs r ON r.run = s.run + 1 JOIN complaints c ON c.customer_id = s.customer_id
                    GROUP BY r.run, s.customer_id, today, last_contact, answered)))
    SELECT last_contact AS contacted_on, customer_id, negatives AS negative_review_count FROM steps WHERE written"""

REORDERS_BY_CONTACT = f"""
    WITH unhappy AS (
        SELECT customer_id, list(review_date ORDER BY review_date)[2] AS since FROM {_COMPLAINTS}
        WHERE review_date IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2),
    customers AS (
        SELECT CAST(date_trunc('month', since) AS DATE) AS unhappy_month,
               EXISTS (FROM outreach_log l WHERE l.customer_id = u.customer_id
                       AND sent_at BETWEEN since AND since + INTERVAL 14 DAY) AS emailed,
               since + INTERVAL 44 DAY <= (SELECT max(order_date) FROM bronze_orders) AS observed,
               EXISTS (FROM bronze_orders o WHERE o.customer_id = u.customer_id
                       AND order_date > since + INTERVAL 14 DAY AND order_date <= since + INTERVAL 44 DAY) AS reordered
        FROM unhappy u)
    SELECT unhappy_month, emailed, count(*) AS customer_count, count(*) FILTER (observed) AS observed_count,
           count(*) FILTER (observed AND reordered) AS reorder_count,
           reorder_count / nullif(observed_count, 0) AS reorder_rate
    FROM customers GROUP BY GROUPING SETS ((unhappy_month, emailed), (emailed))"""
