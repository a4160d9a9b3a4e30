"""DuckDB SQL equivalents of the text analysis queries."""

from shopvoice.queries.common_sql import (
    ENRICHED,
    SENTIMENT_COUNTS,
    labelled_reviews_sql,
    summary,
    tokens,
)
from shopvoice.queries.text import DEFECTS

SENTIMENT_SCORES = f"SELECT order_id, review_text, score, sentiment FROM {ENRICHED}"

CATEGORIES = f"SELECT order_id, review_text, category FROM {ENRICHED}"

DEFECTS_BY_PRODUCT = f"""
    SELECT product, category AS defect, count(*) AS review_count
    FROM {labelled_reviews_sql("bronze_reviews", DEFECTS)} WHERE review_text IS NOT NULL GROUP BY ALL"""

_SENTENCES = r"""(
    SELECT product, unnest(regexp_split_to_array(review_text, '[.!?][ \t\r\n]')) AS review_text FROM bronze_reviews)"""

SENTENCE_COUNTS = f"""
    SELECT product, category, {SENTIMENT_COUNTS} FROM {labelled_reviews_sql(_SENTENCES)} WHERE cue_hits > 0 GROUP BY ALL"""

DOCUMENT_SUMMARIES = f"SELECT doc_id, {summary('text')} AS summary FROM documents"

KEY_SENTENCES = rf"""
    WITH rarity AS (
        SELECT token, ln((SELECT count(review_text) FROM bronze_reviews) / count(*)) AS rarity
        FROM (SELECT unnest(list_distinct({tokens("review_text")})) AS token FROM bronze_reviews) GROUP BY token),
    texts AS MATERIALIZED (
        SELECT row_number() OVER () AS id, review_text, string_split(regexp_replace(
            trim(regexp_replace(review_text, '[ \t\r\n]+', ' ', 'g'), ' '), '([.!?]) ', '\1' || chr(10), 'g'), chr(10)
        ) AS parts FROM (SELECT DISTINCT review_text FROM bronze_reviews WHERE review_text IS NOT NULL)),
    parts AS (SELECT id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM texts),
    weights AS (
        SELECT id, place, token, sum(rarity) AS weight
        FROM (SELECT id, place, unnest({tokens("part")}) AS token FROM parts) JOIN rarity USING (token) GROUP BY ALL),
    wholes AS (
        SELECT id, token, sum(weight) AS total, sum(sum(weight) ^ 2) OVER (PARTITION BY id) AS square
        FROM weights GROUP BY id, token),
    cosines AS (
        SELECT id, place, sum(weight * total) / nullif(sqrt(sum(weight ^ 2) * max(square)), 0) AS cosine
        FROM weights JOIN wholes USING (id, token) GROUP BY ALL),
    best AS (
        SELECT id, place, part, coalesce(cosine, 0) AS score FROM parts LEFT JOIN cosines USING (id, place)
        QUALIFY score >= max(score) OVER (PARTITION BY id) - 1e-9),
    chosen AS (SELECT * FROM best JOIN texts USING (id) QUALIFY place = min(place) OVER (PARTITION BY id))
    SELECT order_id, review_text, CAST(place AS INTEGER) AS sentence_no, score AS centrality,
           CASE WHEN part IS NOT NULL THEN array_to_string(string_split(part, ' ')[1:20], ' ') END AS review_summary
    FROM bronze_reviews LEFT JOIN chosen USING (review_text)"""

COMPLAINTS_BY_SUMMARY = f"""
    SELECT category, review_summary, count(*) AS review_count
    FROM {ENRICHED} WHERE sentiment = 'negative' GROUP BY ALL"""

ENRICHMENT_BY_TEXT = f"""
    SELECT review_text, count(*) AS review_count, sentiment, category, review_summary
    FROM {ENRICHED} WHERE review_text IS NOT NULL GROUP BY ALL"""
