"""Hard negative mining for contrastive training, using a secondary sort.

A hard negative has a different label from its anchor but scores within a window below one of the anchor's positives:
close enough to be informative, but not so close that it is likely mislabelled. Scored pairs are packed into binary
keys that sort by anchor, descending score and id. The shuffle delivers each anchor's keys in that order, and a single
pass opens a window at each positive and fills the open windows with the negatives that follow.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from shopvoice.functions.expressions import quote_identifier
from shopvoice.llm.frames import get_shuffle_partitions
from shopvoice.llm.vectors import (
    MIN_SCORE_SENTINEL,
    as_matrix,
    check_overflow,
    inner_products,
    steps,
    get_valid_vectors,
)
from shopvoice.operators.joins import match
from shopvoice.operators.ranks import top_n_per_group
from shopvoice.sources.scratch import materialize, write_intermediate

VECTORS_PER_TASK = 32_768

_SCORES_PER_BATCH = 1 << 21
_MIN_ROWS_PER_TASK = 4096
_POSITIVE, _NEGATIVE = 0, 1
_SIGN_BIT = 1 << 63
_SORT_KEY_FORMAT = ">QQBQ"
_ANCHOR_PREFIX_BYTES = 8
_PAIRS_SCHEMA = "anchor_id long, score long, vec_id long"
_TRIPLES_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class MiningConfig:
    """Number of ``positives`` per anchor and ``negatives`` per positive, and the score window for negatives.

    The window bounds are percentages of the positive's score.
    """

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest_percent < self.highest_percent <= 100
        ):
            raise ValueError(
                "mine at least one positive and one negative, in a window between 0 and 100 percent"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score range for negatives, which is empty if ``positive_score`` is below 0."""
        return (
            -(-self.lowest_percent * positive_score // 100),
            self.highest_percent * positive_score // 100,
        )


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    mining: MiningConfig = MiningConfig(),
    vectors_per_task: int = VECTORS_PER_TASK,
    *,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return training triples: ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id`` and both scores.

    Both inputs need a ``vec_id``, an integer ``vector`` and a ``label``; other columns are ignored. Scores are exact
    inner products with the anchor, with ties broken by the smaller id. An anchor is never its own positive or
    negative. Anchors without positives, positives with an empty window and empty inputs produce no rows.

    Rows with a null id, label, vector or component are dropped. Rows are deduplicated by id, keeping the smallest
    vector. Missing components are treated as zeros. A positive whose score overflows a long raises an error.

    ``excluded`` lists ``anchor_id`` and ``vec_id`` pairs known to match despite their labels, such as near-duplicates.
    An excluded candidate is skipped as a negative for that anchor, and the next in the window takes its rank. Null,
    duplicate and unknown pairs have no effect, and each pair is sent only to the task that would score it.

    Every anchor is scored against every candidate, in tasks of about ``vectors_per_task`` vectors per side. Tasks are
    hash-partitioned by id, so frequent labels or vectors cause no skew. Each task emits only its local top pairs per
    window, a superset of its pairs in the final result. Nothing is broadcast or collected.
    """
    spark = candidates.sparkSession
    intermediates = [
        write_intermediate(get_valid_vectors(side, "label"))
        for side in (anchors, candidates)
    ]
    anchors, candidates = (side.read(spark) for side in intermediates)
    anchor_partitions, candidate_partitions = (
        max(1, math.ceil(side.rows / vectors_per_task)) for side in intermediates
    )
    candidate_partitions = max(
        candidate_partitions,
        min(
            get_shuffle_partitions(candidates) // anchor_partitions,
            intermediates[1].rows // _MIN_ROWS_PER_TASK,
        ),
    )

    def score_pairs(anchors_df: DataFrame, kind: int) -> DataFrame:
        left_df = anchors_df.withColumns(
            {
                "anchor_part": _own(anchor_partitions),
                "row_part": _explode_partition_ids(candidate_partitions),
            }
        )
        if kind == _NEGATIVE and excluded is not None:
            left_df = left_df.join(
                _group_exclusions(excluded, candidates, candidate_partitions),
                ["vec_id", "row_part"],
                "left",
            )
        right_df = candidates.withColumns(
            {
                "anchor_part": _explode_partition_ids(anchor_partitions),
                "row_part": _own(candidate_partitions),
            }
        )
        cogrouped = left_df.groupBy("anchor_part", "row_part").cogroup(
            right_df.groupBy("anchor_part", "row_part")
        )
        return cogrouped.applyInArrow(
            lambda left, right: _select_top_pairs(left, right, kind, mining),
            _PAIRS_SCHEMA,
        )

    top_pairs_df = top_n_per_group(
        score_pairs(anchors, _POSITIVE),
        ["anchor_id"],
        [desc("score"), "vec_id"],
        mining.positives,
    )
    positives_df = materialize(
        top_pairs_df.select("anchor_id", check_overflow("score"), "vec_id")
    )
    positive_scores_df = positives_df.groupBy(col("anchor_id").alias("vec_id")).agg(
        collect_list("score").alias("positive_scores")
    )
    negatives_df = score_pairs(anchors.join(positive_scores_df, "vec_id"), _NEGATIVE)

    pairs_df = positives_df.withColumn("kind", lit(_POSITIVE)).unionByName(
        negatives_df.withColumn("kind", lit(_NEGATIVE))
    )
    keyed_rdd = pairs_df.rdd.map(lambda pair: (pack_sort_key(*pair), None))
    sorted_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
        get_shuffle_partitions(candidates), _partition_by_anchor
    )
    return spark.createDataFrame(
        sorted_rdd.keys().mapPartitions(partial(fill_windows, mining=mining)),
        _TRIPLES_SCHEMA,
    )


def build_training_examples(
    triples: DataFrame, corpus: DataFrame, content: str = "text"
) -> DataFrame:
    """Join mined triples to their ``content``, returning one example per ``anchor_id`` and ``positive_id``.

    ``anchor``, ``positive`` and ``negatives`` are looked up in ``corpus`` by ``vec_id``. ``negatives`` and
    ``negative_ids`` are in rank order. Unknown ids give null content, duplicate ids resolve to the smallest content,
    duplicate triples count once, and empty input gives no rows. A row that is a negative for many anchors skews the
    join, which adaptive query execution handles.
    """
    group_keys = ["anchor_id", "positive_id"]
    positions = {"anchor_id": -1, "positive_id": 0, "negative_id": col("rank")}
    members = (
        F.struct(lit(position).alias("place"), col(id_column).alias("vec_id"))
        for id_column, position in positions.items()
    )
    members_df = materialize(
        triples.select(*group_keys, inline(array(*members))).distinct()
    )
    content_df = corpus.select(
        "vec_id", col(quote_identifier(content)).alias("content")
    )
    content_df = content_df.join(
        members_df.select("vec_id").distinct(), "vec_id", "semi"
    )
    joined_df = match(
        members_df,
        content_df.groupBy("vec_id").agg(F.min("content").alias("content")),
        ["vec_id"],
    )
    sorted_members = sort_array(collect_list(F.struct("place", "vec_id", "content")))
    examples_df = joined_df.groupBy(group_keys).agg(sorted_members.alias("all"))
    contents = col("all.content")
    negatives = F.slice("all", 3, array_size("all"))
    content_columns = {
        "anchor": contents[0],
        "positive": contents[1],
        "negatives": negatives["content"],
    }
    return examples_df.withColumns(
        {**content_columns, "negative_ids": negatives["vec_id"]}
    ).drop("all")


def pack_sort_key(anchor_id: int, score: int, vec_id: int, kind: int) -> bytes:
    """Pack a binary key that sorts by anchor, descending score and id, with positives before tied negatives."""
    return struct.pack(
        _SORT_KEY_FORMAT,
        anchor_id + _SIGN_BIT,
        _SIGN_BIT - 1 - score,
        kind,
        vec_id + _SIGN_BIT,
    )


@dataclass
class _ScoreWindow:
    positive_id: int
    positive_score: int
    lowest: int
    highest: int
    filled: int = 0


def fill_windows(
    keys: Iterable[bytes], mining: MiningConfig
) -> Iterator[tuple[int, ...]]:
    """Stream triples from sorted keys, keeping only the current anchor's open windows in memory."""
    current_anchor_id, windows = None, []
    for encoded_anchor_id, encoded_score, kind, encoded_vec_id in map(
        partial(struct.unpack, _SORT_KEY_FORMAT), keys
    ):
        anchor_id, score, vec_id = (
            encoded_anchor_id - _SIGN_BIT,
            _SIGN_BIT - 1 - encoded_score,
            encoded_vec_id - _SIGN_BIT,
        )
        if anchor_id != current_anchor_id:
            current_anchor_id, windows = anchor_id, []
        if kind == _POSITIVE:
            windows.append(_ScoreWindow(vec_id, score, *mining.window(score)))
            continue
        windows = [
            window
            for window in windows
            if score >= window.lowest and window.filled < mining.negatives
        ]
        for window in windows:
            if score <= window.highest:
                window.filled += 1
                yield anchor_id, window.positive_id, window.filled, vec_id, window.positive_score, score


def _partition_by_anchor(key: bytes) -> int:
    return zlib.crc32(key[:_ANCHOR_PREFIX_BYTES])


def _own(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _group_exclusions(
    pairs: DataFrame, candidates: DataFrame, num_partitions: int
) -> DataFrame:
    """Collect the ``excluded`` ids per anchor ``vec_id`` and ``row_part``. No list exceeds its partition's size."""
    typed_df = pairs.select(
        *(col(name).cast("long") for name in ("anchor_id", "vec_id"))
    ).dropna()
    matched_df = typed_df.join(candidates.select("vec_id"), "vec_id", "semi")
    grouped_df = matched_df.groupBy(
        "anchor_id", _own(num_partitions).alias("row_part")
    ).agg(collect_set("vec_id").alias("excluded"))
    return grouped_df.withColumnRenamed("anchor_id", "vec_id")


def _select_top_pairs(
    anchors: pa.Table, candidates: pa.Table, kind: int, mining: MiningConfig
) -> pa.Table:
    """Score anchors in small batches against all of a task's candidates, and keep the top pairs of one ``kind``."""
    results = [np.empty((3, 0), np.int64)]
    if len(anchors) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        vectors = as_matrix(candidates["vector"].combine_chunks())
        labels = candidates["label"].combine_chunks().dictionary_encode()
        for chunk in (
            chunk
            for batch in anchors.to_batches()
            for chunk in steps(batch, _SCORES_PER_BATCH // len(ids) + 1)
        ):
            anchor_labels = (
                pc.index_in(chunk["label"], labels.dictionary).fill_null(-1).to_numpy()
            )
            is_other_kind = (anchor_labels[:, None] == labels.indices.to_numpy()) == (
                kind == _NEGATIVE
            )
            score_matrix = inner_products(
                as_matrix(chunk["vector"], vectors.shape[1]), vectors
            )
            score_matrix[
                is_other_kind | (chunk["vec_id"].to_numpy()[:, None] == ids)
            ] = MIN_SCORE_SENTINEL
            for anchor, scores in zip(
                chunk.drop_columns("vector").to_pylist(), score_matrix, strict=True
            ):
                if kind == _POSITIVE:
                    top_indices = _top_k_in_windows(
                        scores,
                        [(MIN_SCORE_SENTINEL + 1, -(MIN_SCORE_SENTINEL + 1))],
                        mining.positives,
                    )
                else:
                    if excluded := anchor.get("excluded"):
                        scores[ids.searchsorted(excluded)] = MIN_SCORE_SENTINEL
                    top_indices = _top_k_in_windows(
                        scores,
                        map(mining.window, anchor["positive_scores"]),
                        mining.negatives,
                    )
                results.append(
                    np.stack(
                        [
                            np.full(len(top_indices), anchor["vec_id"]),
                            scores[top_indices],
                            ids[top_indices],
                        ]
                    )
                )
    return pa.table(list(np.hstack(results)), ["anchor_id", "score", "vec_id"])


def _top_k_in_windows(
    scores: np.ndarray, windows: Iterable[tuple[int, int]], k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` scores in each window, breaking ties by the lower index."""
    sorted_scores, indices = np.sort(scores), []
    for min_score, max_score in windows:
        kth_score = sorted_scores[
            max(0, sorted_scores.searchsorted(max_score, "right") - k)
        ]
        in_range = np.flatnonzero(
            (max(min_score, kth_score) <= scores) & (scores <= max_score)
        )
        indices.append(in_range[np.argsort(-scores[in_range], kind="stable")[:k]])
    return np.unique(np.concatenate(indices))
