"""A quality classifier that learns from document labels which passages decide a document."""

import json
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, length, xxhash64

from shopvoice.functions.expressions import ColumnOrName
from shopvoice.llm.attention import ForwardPass, TrainingConfig, Weights, train
from shopvoice.llm.passages import (
    NUM_FEATURES,
    compute_passage_bounds,
    extract_passage_features,
)
from shopvoice.llm.texts import (
    build_binary_array,
    flatten_binary_array,
    iter_text_batches,
    utf8_bytes,
)
from shopvoice.operators.joins import match

QUALITY_THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 4000
MAX_TRAINING_BYTES = 16 << 20
_PORTION_BYTES = 256 << 10
_ASSESSMENT_TYPE = pa.struct(
    {"score": pa.float64(), "passage_start": pa.int64(), "passage_bytes": pa.int64()}
)


@dataclass(frozen=True)
class QualityModel:
    """Encodes every passage of a text, weighs them by gated attention, and scores the weighted sum.

    A model without ``weights`` has seen no label, knows nothing against any text, and scores all 1.
    """

    weights: Weights | None

    def assess(self, text: ColumnOrName) -> Column:
        """A struct of the ``score`` from 0 to 1 and the passage that got most attention, in bytes of UTF-8.

        The text is the only input. A null text is scored as the empty one.
        """
        weights = self.weights

        def assess_all(texts: pa.Array) -> pa.Array:
            parts = [
                _score_texts(weights, data, offsets)
                for _, data, offsets in iter_text_batches(texts, _PORTION_BYTES)
            ]
            return pa.concat_arrays([pa.array([], _ASSESSMENT_TYPE), *parts])

        udf = arrow_udf(
            assess_all,
            "struct<score: double, passage_start: long, passage_bytes: long>",
        )
        # Marked as nondeterministic, the call is not repeated for a filter on its result.
        return udf.asNondeterministic()(utf8_bytes(text))

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """The rows whose ``text`` scores ``threshold`` or more, unchanged. Each row is judged on its own."""
        return docs.filter(self.assess("text")["score"] >= threshold)

    def to_json(self) -> str:
        return json.dumps(self.weights, default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, saved: str) -> "QualityModel":
        weights = json.loads(saved)
        return cls(
            weights and {name: np.array(value) for name, value in weights.items()}
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model to the texts of ``docs`` and a 0/1 column of ``labels``, matched by ``doc_id``.

    It is fitted on a sample of whole labelled documents, drawn by a hash of the text: at most
    ``max_documents`` and ``max_bytes``, and none over a tenth of those bytes. Executors encode the passages,
    and vectors of about ``max_bytes`` are collected. Row order and partitioning do not matter.

    Null labels and null ids are ignored. Equal texts are one example, labelled with the mean of their labels.
    """
    texts = docs.select("doc_id", utf8_bytes("text").alias("text")).withColumn(
        "content", xxhash64("text")
    )
    marks = labels.select("doc_id", col(label).cast("double").alias("label")).dropna()
    drawn = (
        texts.select("doc_id", "content", length("text").alias("size"))
        .filter(col("size") <= max_bytes // 10)
        .join(marks.groupBy("doc_id").agg(avg("label").alias("label")), "doc_id")
        .groupBy("content")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
            avg("label").alias("label"),
        )
        .orderBy("content")
        .take(max_documents)
    )
    sample = drawn[
        : bisect_right(list(accumulate(row.size for row in drawn)), max_bytes)
    ]
    if not sample:
        return QualityModel(None)

    wanted = pa.table(
        {name: [row[name] for row in sample] for name in ("doc_id", "content")}
    )
    chosen = match(
        texts,
        broadcast(docs.sparkSession.createDataFrame(wanted)),
        ["doc_id", "content"],
        "semi",
    )
    bags = (
        chosen.select("content", "text")
        .distinct()
        .mapInArrow(_encode_bags, "content long, vectors binary")
    )
    vectors, offsets = flatten_binary_array(
        bags.toArrow().sort_by("content")["vectors"].combine_chunks()
    )
    instances = vectors.view(np.float16).reshape(-1, NUM_FEATURES)
    sizes = np.diff(offsets) // (NUM_FEATURES * instances.itemsize)
    return QualityModel(
        train(instances, sizes, np.array([row.label for row in sample]), training)
    )


def _encode_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in iter_text_batches(batch["text"], _PORTION_BYTES):
            counts, features = extract_passage_features(data, offsets)
            vectors = build_binary_array(
                features.astype(np.float16).ravel(),
                np.append(0, np.cumsum(counts)) * NUM_FEATURES,
            )
            yield pa.record_batch(
                {"content": batch["content"][rows], "vectors": vectors}
            )


def _score_texts(
    weights: Weights | None, data: np.ndarray, offsets: np.ndarray
) -> pa.StructArray:
    counts, bounds = compute_passage_bounds(offsets)
    scores = np.ones(len(counts))
    decisive = np.cumsum(counts) - counts
    if weights is not None:
        scored = ForwardPass(
            weights, extract_passage_features(data, offsets)[1], counts
        )
        by_attention = np.lexsort(
            [-scored.attention, np.repeat(np.arange(len(counts)), counts)]
        )
        scores = scored.score
        decisive = by_attention[decisive]
    columns = [scores, bounds[decisive] - offsets[:-1], np.diff(bounds)[decisive]]
    return pa.StructArray.from_arrays(columns, fields=list(_ASSESSMENT_TYPE))
