"""Test ranked search against a brute-force scorer, using synthetic texts."""

import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from shopvoice.llm import queries, queries_sql
from shopvoice.llm.maxscore import Bm25, SegmentScorer, pair_key
from shopvoice.llm.postings import segments
from shopvoice.llm.search import SEGMENT_SAMPLE_INTERVAL, SearchIndex
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows
from tests.support import assert_matches_sql, to_multiset, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_idf_weights(doc_term_counts):
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    return {
        term: math.floor(
            1000 * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }


def brute_force_search(rows, items, k):
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text, *_ in rows
        if doc_id is not None and extract_terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    weights = compute_idf_weights(doc_term_counts)

    def bm25_score(terms, counts):
        length_norm = 50 + 50 * counts.total() * len(doc_term_counts) // total_terms
        return sum(
            weights[term]
            * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
            for term in terms
        )

    for item_id in {item_id for item_id, _ in items} - {None}:
        terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in extract_terms(text)
        }
        ranked = sorted(
            (-bm25_score(terms & counts.keys(), counts), doc_id)
            for doc_id, counts in doc_term_counts
        )
        yield from (
            (item_id, rank, doc, -neg_score)
            for rank, (neg_score, doc) in enumerate(ranked[:k], start=1)
            if neg_score
        )


def generate_zipf_text(rng, num_words, vocab_size=2000):
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def test_search_matches_brute_force_for_edge_cases_ties_and_unlogged_queries(
    spark, as_if_large
):
    rng = Random(1)
    rows = make_edge_case_rows() + [
        (2000 + n, generate_zipf_text(rng, 30) if n % 3 else "w1 w2 w3", "hot")
        for n in range(300)
    ]
    query_log = [
        *enumerate(EDGE_CASE_TEXTS),
        *((50 + n, generate_zipf_text(rng, 12)) for n in range(15)),
    ]
    items = [
        *query_log,
        (50, "ka lo"),
        (None, "w1"),
        (-1, "W3,w1"),
        (-2, "unknown"),
        (-3, rows[13][1][:3000]),
    ]
    index = SearchIndex.build(documents(spark, rows), segment_bytes=1500).with_pairs(
        create_df(spark, query_log, ITEMS_SCHEMA), 60
    )
    assert index.segments > 2 * SEGMENT_SAMPLE_INTERVAL
    assert to_multiset(
        index.search(create_df(spark, items, ITEMS_SCHEMA), 4, terms_per_task=200)
    ) == to_multiset(brute_force_search(rows, items, 4))


@pytest.mark.parametrize(
    "texts, asked",
    [([], ["one"]), ([None, "?!"], ["one"]), (["one"], []), (["one"], ["One"])],
)
def test_empty_and_tiny_tables(spark, texts, asked):
    rows = [(n, text, None) for n, text in enumerate(texts)]
    items_df = create_df(spark, enumerate(asked), ITEMS_SCHEMA)
    result_df = (
        SearchIndex.build(documents(spark, rows))
        .with_pairs(items_df)
        .search(items_df, 3)
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_search(rows, list(enumerate(asked)), 3)
    )


def test_union_of_saved_and_incremental_indexes_ranks_like_single_index(
    spark, tmp_path
):
    rng = Random(3)
    index_dir = str(tmp_path / "index")
    old_rows, new_rows = (
        [(first_id + n, generate_zipf_text(rng, num_words), None) for n in range(60)]
        for first_id, num_words in ((0, 10), (55, 90))
    )
    items = [(n, generate_zipf_text(rng, 8)) for n in range(10)]
    items_df = create_df(spark, items, ITEMS_SCHEMA)
    with pytest.raises(LookupError, match="no finished index"):
        SearchIndex.open(spark, index_dir)
    built_index = SearchIndex.build(documents(spark, old_rows)).with_pairs(items_df)
    built_index.save(index_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        built_index.save(index_dir)

    saved_index = SearchIndex.open(spark, index_dir)
    assert to_multiset(saved_index.pairs.select("segment", "peak")) == to_multiset(
        built_index.pairs.select("segment", "peak")
    )
    assert to_multiset(saved_index.search(items_df, 5)) == to_multiset(
        brute_force_search(old_rows, items, 5)
    )
    merged_index = saved_index.union(
        *(SearchIndex.build(documents(spark, rows)) for rows in ([], new_rows))
    )
    assert merged_index.pairs.isEmpty()
    assert to_multiset(
        merged_index.with_pairs(items_df).search(items_df, 5)
    ) == to_multiset(brute_force_search(old_rows + new_rows, items, 5))


def test_deleted_documents_are_excluded_from_postings_and_scores(spark, as_if_large):
    rng = Random(4)
    rows = [(n, generate_zipf_text(rng, 20), None) for n in range(80)]
    rows += [
        (3, "w1 again", None),
        (80, "secret " * 300, None),
        (81, "?!", None),
        (82, "w2 " * 300, None),
    ]
    deleted_ids = [*range(20), 50, 80]
    items = [(n, f"secret {generate_zipf_text(rng, 8)}") for n in range(10)]
    index = SearchIndex.build(documents(spark, rows), segment_bytes=1200)
    pruned_index = index.without(
        create_df(spark, zip([*deleted_ids, 3, None, 999]), "doc_id int")
    )
    remaining_rows = [row for row in rows if row[0] not in deleted_ids]
    assert to_multiset(
        pruned_index.search(create_df(spark, items, ITEMS_SCHEMA), 5)
    ) == to_multiset(brute_force_search(remaining_rows, items, 5))
    terms = {term for _, text, _ in remaining_rows for term in extract_terms(text)}
    assert {bytes(row.key) for row in pruned_index.lists.collect()} == {b"", *terms}
    empty_index = pruned_index.without(documents(spark, rows))
    assert (empty_index.documents, empty_index.occurrences, empty_index.segments) == (
        0,
        0,
        0,
    )


def test_explain_matches_single_term_scores(spark, as_if_large):
    rng = Random(5)
    rows = [(n, generate_zipf_text(rng, 20, 60), None) for n in range(50)]
    rows += [
        (3, "w1 w7 again", None),
        (50, "Größe größe w2", None),
        (51, None, None),
        (None, "w1", None),
    ]
    items = [
        *((n, generate_zipf_text(rng, 5, 60)) for n in range(6)),
        (6, "größe, w1 unknown"),
        (7, None),
    ]
    index = SearchIndex.build(documents(spark, rows), segment_bytes=900)
    items_df = create_df(spark, items, ITEMS_SCHEMA)
    hits = [
        (item_id, doc_id)
        for item_id, _, doc_id, _ in brute_force_search(rows, items, 4)
    ]
    hits += [hits[0], (6, 3), (6, 51), (7, 1), (0, 999), (99, 1), (None, 1), (1, None)]
    expected = [
        (item_id, doc_id, term, score)
        for item_id, text in items
        for term in {term.decode() for term in extract_terms(text)}
        for _, _, doc_id, score in brute_force_search(
            rows, [(item_id, term)], len(rows)
        )
        if (item_id, doc_id) in hits
    ]
    hits_df = create_df(spark, hits, "item_id int, doc_id bigint")
    assert to_multiset(
        index.explain(items_df, hits_df, terms_per_task=8)
    ) == to_multiset(expected)
    assert index.explain(items_df, hits_df.limit(0)).isEmpty()


def test_pair_bounds_are_valid_and_prune_more_than_single_term_bounds():
    rng = Random(2)
    rows = [(n, generate_zipf_text(rng, rng.randint(20, 200))) for n in range(3000)]
    weights = compute_idf_weights(
        [(doc_id, Counter(extract_terms(text))) for doc_id, text in rows]
    )
    batch = pa.record_batch(
        {"doc_id": [row[0] for row in rows], "text": [row[1].encode() for row in rows]}
    )
    (postings,) = segments(batch, 1 << 30)
    keys = postings["key"].to_pylist()
    table = pa.table(
        {
            **postings,
            "weight": [weights.get(key) for key in keys],
            "peak": [None] * len(keys),
        }
    )
    plain_scorer, paired_scorer = (
        SegmentScorer(table, Bm25(), len(rows), postings["occurrences"][0].as_py())
        for _ in range(2)
    )

    items = [(n, generate_zipf_text(rng, 10)) for n in range(30)]
    postings_read = Counter()
    actual = []
    for item_id, text in items:
        terms = sorted(set(extract_terms(text)), key=lambda term: (weights[term], term))
        paired_scorer.pairs |= {
            pair_key(*pair): paired_scorer.intersect(*pair)
            for pair in combinations(terms, 2)
        }
        max_prefix_scores = np.cumsum(
            [
                plain_scorer.terms[term].scores_of(np.arange(len(rows)))
                for term in terms
            ],
            axis=0,
        ).max(axis=1)
        assert all(max_prefix_scores <= paired_scorer.bounds(terms)[1:])
        assert all(
            np.less_equal(paired_scorer.bounds(terms), plain_scorer.bounds(terms))
        )
        hits, plain_hits = paired_scorer.search(terms, 10), plain_scorer.search(
            terms, 10
        )
        assert hits.doc_ids.tolist() == plain_hits.doc_ids.tolist()
        actual += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(zip(hits.doc_ids, hits.scores), start=1)
        ]
        for name, scorer in (("plain", plain_scorer), ("paired", paired_scorer)):
            postings_read[name] += scorer.search(
                terms, 10, floor=hits.scores[-1]
            ).postings_read
        postings_read["all"] += sum(
            len(plain_scorer.terms[term].docs) for term in terms
        )
    assert to_multiset(actual) == to_multiset(brute_force_search(rows, items, 10))
    assert (
        postings_read["paired"] < 0.9 * postings_read["plain"]
        and postings_read["plain"] < 0.5 * postings_read["all"]
    ), postings_read


def test_length_norms_do_not_overflow_on_a_very_large_corpus():
    assert Bm25().dampings(
        np.array([10**8]), documents=10**11, occurrences=10**14
    ).tolist() == [20 * (50 + 5 * 10**6)]


def test_search_matches_sql_on_sample_data(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    assert_matches_sql(
        queries.benchmark_matches(spark, data_dir),
        queries_sql.TOP_DOCUMENTS_PER_ITEM_SQL,
        data_dir,
    )
