"""Straightforward reference implementations of the corpus queries in DuckDB SQL."""

from shopvoice.llm.boilerplate import BOILERPLATE_RATIO, MIN_PAGES, NEAR_DUPLICATE_RATIO
from shopvoice.llm.postings import TERM_PATTERN

TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, coalesce(text, '') AS page, line, place, trim(line, E' \\t\\r') AS key
    FROM documents, unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY AS parts(line, place)
), sites AS (
    SELECT source, count(DISTINCT page) AS pages FROM lines GROUP BY source
), counted AS (
    SELECT own.*, pages, count(*) OVER (PARTITION BY own.source, key) AS containing
    FROM (SELECT DISTINCT source, page, key FROM lines WHERE key <> '') own
    JOIN sites ON own.source IS NOT DISTINCT FROM sites.source
), marked AS (
    SELECT *, containing >= {MIN_PAGES} AND containing / pages > {BOILERPLATE_RATIO}::DOUBLE AS repeated,
        repeated AND 2 * containing > pages AS template
    FROM counted
), measured AS (
    SELECT *, NOT template AND count(*) FILTER (repeated AND NOT template) OVER whole
        / count(*) FILTER (NOT template) OVER whole >= {NEAR_DUPLICATE_RATIO}::DOUBLE AS in_near_copy
    FROM marked WINDOW whole AS (PARTITION BY source, page)
), boilerplate AS (
    SELECT source, key, count(*) FILTER (NOT in_near_copy) + max(in_near_copy::INTEGER) AS different
    FROM measured GROUP BY source, key, pages
    HAVING different >= {MIN_PAGES} AND different / pages > {BOILERPLATE_RATIO}::DOUBLE
), cleaned AS (
    SELECT doc_id, count(boilerplate.key) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (boilerplate.key IS NULL), '') AS kept
    FROM lines LEFT JOIN boilerplate
        ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.key = boilerplate.key
    GROUP BY doc_id
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN kept END AS text, removed::INTEGER AS lines_removed
FROM documents JOIN cleaned USING (doc_id)
"""

_VECTORS_SQL = """
    SELECT *, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
"""

TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS ({_VECTORS_SQL}), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

HARD_NEGATIVES_SQL = f"""
WITH vectors AS ({_VECTORS_SQL}), scores AS (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS same,
        list_inner_product(a.vector, r.vector)::BIGINT AS score
    FROM vectors a JOIN vectors r ON a.vec_id <> r.vec_id WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scores WHERE same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INTEGER AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score QUALIFY rank <= 10
"""

_TERMS_SQL = f"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{TERM_PATTERN}'))"""

TOP_DOCUMENTS_PER_ITEM_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf)::BIGINT AS terms FROM counts
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus GROUP BY term, docs
), norms AS (
    SELECT doc_id, 50 + (50 * sum(tf) * docs) // terms AS norm FROM counts, corpus GROUP BY doc_id, docs, terms
), scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * norm::BIGINT)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
