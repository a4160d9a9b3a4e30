"""Ranked lexical search over a document-partitioned inverted index.

Each task indexes the documents it reads, so building the index needs no shuffle, and the postings of a term that
occurs in every document are spread across all segments. A search sends each segment the queries in bounded-size
partitions, with only the posting lists they need; see :mod:`shopvoice.llm.maxscore` for per-segment scoring.
"""

import json
import math
import string
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    inline,
    lead,
    lit,
    log,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from shopvoice.llm.maxscore import MAX_PAIR_DISTANCE, Bm25, SegmentScorer
from shopvoice.llm.postings import (
    DIRECTORY_KEY,
    POSTINGS_SCHEMA,
    TERM_PATTERN,
    ids_in,
    segments,
    without_documents,
)
from shopvoice.llm.texts import null_to_empty, utf8_bytes
from shopvoice.operators.joins import union_by_name
from shopvoice.operators.ranks import top_n_per_group
from shopvoice.sources.files import Location
from shopvoice.sources.scratch import materialize, write_intermediate

SEGMENT_BYTES = 32 << 20
TERMS_PER_TASK = 20_000
SEGMENT_SAMPLE_INTERVAL = 16

_PAIR_POSTINGS_SCHEMA = "segment long, key binary, docs binary, peak long"
_HITS_SCHEMA = "item_id long, doc_id long, score long"
_TERM_SCORES_SCHEMA = "item_id long, doc_id long, key binary, score long"
_TOTALS_FILE = "totals.json"
_TOTALS_FIELDS = ("documents", "occurrences", "segments")


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index of materialized term postings (``lists``), term-pair postings (``pairs``) and corpus totals."""

    lists: DataFrame
    pairs: DataFrame
    documents: int
    occurrences: int
    segments: int
    bm25: Bm25

    @classmethod
    def build(
        cls, docs: DataFrame, bm25: Bm25 = Bm25(), segment_bytes: int = SEGMENT_BYTES
    ) -> "SearchIndex":
        """Index all terms in each row's full ``text`` by ``doc_id``. Other columns are ignored.

        Text is split on ASCII punctuation, spaces and control characters, and A-Z are lower-cased. Rows with a null
        id, null text or no terms are skipped. Duplicate rows are indexed as separate documents. Memory use per task
        is about four times ``segment_bytes``, or twelve times the longest text.
        """

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_postings = (
                postings
                for batch in batches
                for postings in segments(batch, segment_bytes)
            )
            for segment_id, postings in enumerate(
                segment_postings, TaskContext.get().partitionId() << 32
            ):
                yield pa.record_batch(
                    {"segment": np.full(len(postings["key"]), segment_id), **postings}
                )

        texts = docs.select(
            col("doc_id").cast("long"), utf8_bytes("text").alias("text")
        ).dropna()
        stored = write_intermediate(
            texts.mapInArrow(build_postings, POSTINGS_SCHEMA), **_totals_aggregates()
        )
        empty_pairs = docs.sparkSession.createDataFrame(
            [], _PAIR_POSTINGS_SCHEMA
        ).limit(0)
        return cls(
            stored.read(docs.sparkSession), empty_pairs, **stored.metrics, bm25=bm25
        )

    @classmethod
    def open(cls, spark: SparkSession, directory: str) -> "SearchIndex":
        """Open an index written by :meth:`save`, without copying its data."""
        location = Location(spark, directory)
        if not (location / _TOTALS_FILE).exists():
            raise LookupError(f"{directory} holds no finished index")
        totals = json.loads((location / _TOTALS_FILE).read_text())
        postings = spark.read.schema(POSTINGS_SCHEMA).parquet((location / "lists").path)
        pairs = spark.read.schema(_PAIR_POSTINGS_SCHEMA).parquet(
            (location / "pairs").path
        )
        return cls(postings, pairs, **totals | {"bm25": Bm25(**totals["bm25"])})

    def save(self, directory: str) -> None:
        """Save the index to a directory with no existing index. The totals file is written last as the commit marker."""
        location = Location(self.lists.sparkSession, directory)
        totals = {name: getattr(self, name) for name in _TOTALS_FIELDS}
        self.lists.write.parquet((location / "lists").path)
        self.pairs.write.parquet((location / "pairs").path)
        (location / _TOTALS_FILE).create_text(
            json.dumps(totals | {"bm25": asdict(self.bm25)})
        )

    def union(self, *others: "SearchIndex") -> "SearchIndex":
        """Merge this index with ``others``, so that a growing corpus can be indexed incrementally.

        Posting lists store raw counts, so none is rewritten, and scores exactly match a full rebuild with this index's
        ``bm25``. An id present in several indexes counts as a separate document in each. Pair score bounds depend on
        the corpus totals and become invalid, so pairs are dropped; use :meth:`with_pairs` to recompute them.
        """
        indexes = (self, *others)
        renumbered = []
        segment_offset = 0
        for index in indexes:
            renumbered.append(
                index.lists.withColumn("segment", col("segment") + segment_offset)
            )
            segment_offset += (index.lists.agg(F.max("segment")).first()[0] or 0) + 1
        totals = {
            name: sum(getattr(index, name) for index in indexes)
            for name in _TOTALS_FIELDS
        }
        return replace(
            self, lists=union_by_name(*renumbered), pairs=self.pairs.limit(0), **totals
        )

    def without(self, deleted_docs: DataFrame) -> "SearchIndex":
        """Return the index with every ``doc_id`` in ``deleted_docs`` removed, e.g. after a takedown. No text is read.

        Only affected segments are rewritten, and scores exactly match an index built from the remaining documents.
        Null, duplicate and unknown ids have no effect. Pairs are dropped, as in :meth:`union`, which can then be used
        to add new versions of edited documents. Saved copies of the index are not modified.
        """
        deleted_ids = deleted_docs.select(col("doc_id").cast("long")).distinct()
        matched_docs = materialize(
            self._held_documents().join(deleted_ids, "doc_id", "semi")
        )
        affected_segments = materialize(matched_docs.select("segment").distinct())
        cogrouped = (
            self.lists.join(affected_segments, "segment", "semi")
            .groupBy("segment")
            .cogroup(matched_docs.groupBy("segment"))
        )
        rewritten = materialize(
            cogrouped.applyInArrow(without_documents, POSTINGS_SCHEMA)
        )
        postings = union_by_name(
            self.lists.join(affected_segments, "segment", "anti"), rewritten
        )
        totals = postings.agg(
            *(total.alias(name) for name, total in _totals_aggregates().items())
        ).first()
        return replace(
            self, lists=postings, pairs=self.pairs.limit(0), **totals.asDict()
        )

    def with_pairs(
        self, query_log: DataFrame, terms_per_task: int = TERMS_PER_TASK
    ) -> "SearchIndex":
        """Return the index with posting list intersections for term pairs in ``query_log``, replacing existing pairs.

        Each term is paired only with its nearest neighbours by weight, so the pair count grows linearly with the query
        log rather than quadratically. Pairs improve pruning for any search on those terms and never change results.
        """
        terms, num_partitions = self._weighted_terms(query_log, terms_per_task)
        pairs = (
            _build_term_pairs(terms)
            .select("key", "ends")
            .distinct()
            .withColumn("part", _hash_partition_id("key", num_partitions))
        )
        required_keys = pairs.select("part", inline("ends")).distinct()

        def intersect_pairs(
            segment_id: int, scorer: SegmentScorer, keys: list[bytes]
        ) -> pa.Table:
            present_keys = [
                key
                for key in keys
                if all(term in scorer.terms for term in key.split(b" "))
            ]
            intersections = [scorer.intersect(*key.split(b" ")) for key in present_keys]
            docs = pa.array([docs.tobytes() for docs, _ in intersections], pa.binary())
            max_scores = np.array(
                [max_score for _, max_score in intersections], np.int64
            )
            segment_ids = np.full(len(intersections), segment_id)
            return pa.table(
                {
                    "segment": segment_ids,
                    "key": pa.array(present_keys, pa.binary()),
                    "docs": docs,
                    "peak": max_scores,
                }
            )

        pair_postings = self._per_segment(
            self._all_lists(),
            required_keys,
            pairs.select("part", "key"),
            intersect_pairs,
            _PAIR_POSTINGS_SCHEMA,
        )
        return replace(self, pairs=materialize(pair_postings))

    def search(
        self, queries: DataFrame, k: int, terms_per_task: int = TERMS_PER_TASK
    ) -> DataFrame:
        """Return each query's top ``k`` documents with a positive score: ``item_id``, ``rank``, ``doc_id``, ``score``.

        Results are exact, with ties broken by ascending id. A query consists of the distinct terms in the ``text`` of
        all rows sharing an ``item_id``; rows with a null id are ignored. Queries with no indexed terms return no rows.

        A sample of one in ``SEGMENT_SAMPLE_INTERVAL`` segments is searched first. A query's k-th best score in the
        sample is a lower bound on its final scores, so it is the initial threshold for the remaining segments.
        """
        if k < 1:
            raise ValueError("k is at least 1")
        terms, num_partitions = self._weighted_terms(queries, terms_per_task)
        partition_id = _hash_partition_id("item_id", num_partitions).alias("part")
        required_keys = union_by_name(
            terms.select(partition_id, "key", "weight"),
            _build_term_pairs(terms).select(partition_id, "key"),
        ).distinct()
        terms_by_weight = sort_array(
            collect_list(when(col("weight") > 0, struct("weight", "key")))
        )["key"]

        def search_segment(
            _: int, scorer: SegmentScorer, query_batch: list[dict]
        ) -> pa.Table:
            hits = [
                scorer.search(query["terms"], k, query["floor"] or 1)
                for query in query_batch
            ]
            item_ids = np.repeat(
                [query["item_id"] for query in query_batch],
                [len(result.scores) for result in hits],
            )
            doc_ids, scores, _ = zip(*hits, strict=True)
            return pa.table(
                {
                    "item_id": item_ids,
                    "doc_id": np.concatenate(doc_ids),
                    "score": np.concatenate(scores),
                }
            )

        def compute_top_k(postings: DataFrame, prior_hits: DataFrame) -> DataFrame:
            by_query = union_by_name(
                terms, prior_hits.filter(col("rank") == k)
            ).groupBy("item_id")
            jobs = by_query.agg(
                terms_by_weight.alias("terms"), F.max("score").alias("floor")
            ).select(partition_id, struct("*"))
            hits = union_by_name(
                self._per_segment(
                    postings, required_keys, jobs, search_segment, _HITS_SCHEMA
                ),
                prior_hits.drop("rank"),
            )
            return top_n_per_group(hits, ["item_id"], [desc("score"), "doc_id"], k)

        postings, sample_hits = self._all_lists(), queries.sparkSession.createDataFrame(
            [], f"{_HITS_SCHEMA}, rank int"
        ).limit(0)
        if self.segments >= SEGMENT_SAMPLE_INTERVAL:
            is_sampled = _hash_partition_id("segment", SEGMENT_SAMPLE_INTERVAL) == 0
            postings, sample_hits = postings.filter(~is_sampled), materialize(
                compute_top_k(postings.filter(is_sampled), sample_hits)
            )
        return compute_top_k(postings, sample_hits).select(
            "item_id", "rank", "doc_id", "score"
        )

    def explain(
        self, queries: DataFrame, hits: DataFrame, terms_per_task: int = TERMS_PER_TASK
    ) -> DataFrame:
        """Return a per-term score breakdown of each hit: ``item_id``, ``doc_id``, ``term`` and ``score``.

        ``hits`` holds (``item_id``, ``doc_id``) pairs, such as the output of :meth:`search`. A pair's term scores sum
        to its search score, which helps distinguish a match on one rare word from a copied passage. Null, duplicate
        and unknown pairs add no rows, and documents that share an id each get their own rows.

        No text is read, and only the posting lists of segments with a hit are shuffled. The work for a document that
        matches every query is spread across the query partitions.
        """
        terms, num_partitions = self._weighted_terms(queries, terms_per_task)
        pairs = hits.select(*(col(name).cast("long") for name in ("item_id", "doc_id")))
        segment_hits = (
            self._held_documents().join(pairs.distinct(), "doc_id").distinct()
        )
        hit_terms = materialize(
            segment_hits.join(terms, "item_id").withColumn(
                "part", _hash_partition_id("item_id", num_partitions)
            )
        )
        group_cols = ["segment", "part"]
        scorer_args = (self.bm25, self.documents, self.occurrences)
        directory_keys = hit_terms.select(*group_cols, lit(DIRECTORY_KEY).alias("key"))
        required_keys = materialize(
            union_by_name(
                hit_terms.select(*group_cols, "key", "weight"), directory_keys
            ).distinct()
        )
        cogrouped = (
            self._all_lists()
            .join(required_keys, ["segment", "key"])
            .groupBy(group_cols)
            .cogroup(hit_terms.groupBy(group_cols))
        )
        term_scores = cogrouped.applyInArrow(
            lambda postings, rows: _score_terms(
                SegmentScorer(postings, *scorer_args), rows
            ),
            _TERM_SCORES_SCHEMA,
        )
        return term_scores.select(
            "item_id", "doc_id", col("key").cast("string").alias("term"), "score"
        )

    def _held_documents(self) -> DataFrame:
        """Return the ``segment`` and ``doc_id`` of every indexed document."""
        directory_rows = self.lists.filter(col("key") == lit(DIRECTORY_KEY))
        return directory_rows.select(
            "segment", explode(arrow_udf(ids_in, "array<long>")("docs")).alias("doc_id")
        )

    def _all_lists(self) -> DataFrame:
        return union_by_name(self.lists.drop("documents", "occurrences"), self.pairs)

    def _weighted_terms(
        self, queries: DataFrame, terms_per_task: int
    ) -> tuple[DataFrame, int]:
        """Return each ``item_id``'s terms (``key``) with a positive IDF ``weight``, and the query partition count."""
        lowercased = translate(
            null_to_empty("text"), string.ascii_uppercase, string.ascii_lowercase
        )
        keys = array_distinct(
            regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)
        ).cast("array<binary>")
        terms = (
            queries.select(col("item_id").cast("long"), explode(keys).alias("key"))
            .dropna()
            .distinct()
        )
        idf = floor(
            1000 * log((2 * self.documents + 2) / (2 * F.sum("documents") + 1))
        ).alias("weight")
        weights = (
            self.lists.join(terms, "key", "semi")
            .groupBy("key")
            .agg(idf)
            .filter(col("weight") > 0)
        )
        stored = write_intermediate(terms.join(weights, "key"))
        min_partitions = queries.sparkSession.sparkContext.defaultParallelism // max(
            1, self.segments
        )
        return stored.read(queries.sparkSession), max(
            1, min_partitions, math.ceil(stored.rows / terms_per_task)
        )

    def _per_segment(
        self,
        postings: DataFrame,
        required_keys: DataFrame,
        jobs: DataFrame,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` per segment and ``part``, with the postings for ``required_keys`` and that partition's ``jobs``.

        Jobs are joined to the directory row, which occurs exactly once per segment.
        """
        scorer_args = self.bm25, self.documents, self.occurrences

        def process_group(rows: pa.Table) -> pa.Table:
            return func(
                rows["segment"][0].as_py(),
                SegmentScorer(rows, *scorer_args),
                pc.drop_null(rows["jobs"])[0].as_py(),
            )

        job_batches = (
            jobs.toDF("part", "job")
            .groupBy("part")
            .agg(collect_list("job").alias("jobs"))
        )
        keys_and_jobs = materialize(
            union_by_name(
                required_keys, job_batches.withColumn("key", lit(DIRECTORY_KEY))
            )
        )
        return (
            postings.join(keys_and_jobs, "key")
            .groupBy("segment", "part")
            .applyInArrow(process_group, schema)
        )


def _totals_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that compute the index totals from its posting lists."""
    total_inputs = zip(
        _TOTALS_FIELDS, (col("documents"), col("occurrences"), lit(1)), strict=True
    )
    is_directory = col("key") == lit(DIRECTORY_KEY)
    return {
        name: coalesce(F.sum(when(is_directory, value)), lit(0))
        for name, value in total_inputs
    }


def _score_terms(scorer: SegmentScorer, hit_terms: pa.Table) -> pa.Table:
    """Score each document and term in ``hit_terms``, and return the rows with a positive score."""
    doc_positions = pa.table(
        {"doc_id": scorer.doc_ids, "place": np.arange(len(scorer.doc_ids))}
    )
    joined = (
        hit_terms.select(["item_id", "doc_id", "key"])
        .join(doc_positions, "doc_id")
        .sort_by("key")
    )
    runs = pc.run_end_encode(joined["key"].combine_chunks())
    positions = joined["place"].to_numpy()
    scores = np.zeros(len(joined), np.int64)
    ends = runs.run_ends.to_pylist()
    for key, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
        if key in scorer.terms:
            scores[start:end] = scorer.terms[key].scores_of(positions[start:end])
    return (
        joined.drop_columns("place")
        .append_column("score", pa.array(scores))
        .filter(scores > 0)
    )


def _build_term_pairs(terms: DataFrame) -> DataFrame:
    """Return each ``item_id``'s term pairs: the pair ``key``, and both terms' keys and weights in ``ends``."""
    term = struct("key", "weight")
    weight_window = Window.partitionBy("item_id").orderBy("weight", "key")
    next_terms = array(
        *(
            lead(term, offset).over(weight_window)
            for offset in range(1, MAX_PAIR_DISTANCE + 1)
        )
    )
    paired = terms.withColumn("following", next_terms).withColumn(
        "other", explode(array_compact("following"))
    )
    pair_key = concat("key", lit(b" "), "other.key")
    return paired.select(
        "item_id", pair_key.alias("key"), array(term, "other").alias("ends")
    )


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return pmod(xxhash64(column), lit(num_partitions))
