"""Selective classification: predict only when a target error rate can be met, and abstain otherwise.

The threshold is calibrated as in risk-controlling prediction (Bates et al., 2021). Each training row gets a
leave-one-out prediction, computed by subtracting its own term votes so that no retraining is needed. The threshold
is the lowest confidence at which an upper bound on the error rate of those predictions still meets the target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    raise_error,
    when,
)

from shopvoice.functions.expressions import ColumnOrName, as_column, let, select_option
from shopvoice.learning.evidence import TermVotes, term_slots
from shopvoice.sources.scratch import staging

TARGET_ERROR_RATE = 0.08
WILSON_CONFIDENCE = 0.9
CONFIDENCE_SCALE = 10_000

_NO_LABEL = -1


@dataclass(frozen=True)
class SelectiveClassifier:
    """Predicts a label only when the confidence, from 0 to ``CONFIDENCE_SCALE``, is at least ``threshold``."""

    labels: Sequence[str]
    terms: TermVotes
    threshold: int

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        label_col: str,
        labels: Sequence[str],
        target_error_rate: float = TARGET_ERROR_RATE,
        confidence_level: float = WILSON_CONFIDENCE,
    ) -> SelectiveClassifier:
        """Train on all rows with non-null ``label_col`` and ``review_text``. Values not in ``labels`` raise an error.

        Errors are measured against the training labels, so label noise counts towards ``target_error_rate``. The
        target holds with a probability of about ``confidence_level`` for texts from the same distribution. If there
        are no rows, or too few to establish the bound, the classifier always abstains.
        """
        if (
            not (0 <= target_error_rate <= 1 and 0.5 <= confidence_level < 1)
            or len(labels) < 2
        ):
            raise ValueError(
                "give an error target from 0 to 1, an assurance from 0.5 to under 1, and two labels"
            )
        position = array_position(lit(list(labels)), col(label_col))
        unknown_label_error = raise_error(
            concat(lit(f"{label_col} has the unknown label "), label_col)
        )
        label = (
            when(position > 0, position - 1)
            .otherwise(unknown_label_error)
            .alias("label")
        )
        with staging(labelled_df.sparkSession) as stage:
            valid_df = labelled_df.dropna(subset=["review_text", label_col])
            examples = stage.keep(
                valid_df.select(
                    term_slots("review_text", len(labels)).alias("slots"), label
                )
            )
            terms = TermVotes.count(
                examples, [col("label") == index for index in range(len(labels))]
            )
            predictions = examples.withColumn(
                "guess", _predict_leave_one_out(terms, col("slots"), col("label"))
            )
            error_count = count_if(col("guess.label") != col("label"))
            confidence_stats = (
                predictions.groupBy("guess.confidence")
                .agg(count("*"), error_count)
                .collect()
            )
        return cls(
            labels,
            terms,
            find_confidence_threshold(
                confidence_stats, target_error_rate, confidence_level
            ),
        )

    def label(self, text: ColumnOrName) -> Column:
        """Return the predicted label, or null if the confidence is below the threshold or the text is null."""

        def apply_threshold(prediction: Column) -> Column:
            return when(
                prediction["confidence"] >= self.threshold,
                select_option(self.labels, prediction["label"] + 1),
            )

        slots = term_slots(coalesce(text, lit("")), len(self.labels))
        return when(
            as_column(text).isNotNull(),
            let(
                _predict_leave_one_out(self.terms, slots, lit(_NO_LABEL)),
                apply_threshold,
            ),
        )


def find_confidence_threshold(
    confidence_stats: Sequence[Sequence[int]],
    target_error_rate: float,
    confidence_level: float,
) -> int:
    """Return the lowest confidence at which the Wilson upper bound on the error rate meets the target.

    ``confidence_stats`` holds (confidence, prediction count, error count) rows.
    """
    thresholds, counts, errors = (
        np.array(sorted(confidence_stats, reverse=True), np.int64).reshape(-1, 3).T
    )
    counts = np.cumsum(counts)
    errors = np.cumsum(errors)
    z = NormalDist().inv_cdf(confidence_level)
    upper_bound = (
        errors + z * z / 2 + z * np.sqrt(errors * (1 - errors / counts) + z * z / 4)
    ) / (counts + z * z)
    return int(
        thresholds[upper_bound <= target_error_rate].min(initial=CONFIDENCE_SCALE + 1)
    )


def _predict_leave_one_out(
    terms: TermVotes, slots: Column, held_out_label: Column
) -> Column:
    """Return the top ``label`` and a margin-based ``confidence``, excluding the row's vote for ``held_out_label``."""

    def predict(slot_batch: pa.Array, label_batch: pa.Array) -> pa.Array:
        held_out_votes = label_batch.to_numpy()[:, None] == np.arange(
            len(terms.overall)
        )
        scores = (
            terms.evidence(slot_batch, held_out_votes if held_out_votes.any() else None)
            + terms.leaning
        )
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        confidence = (
            CONFIDENCE_SCALE * (best - second_best) / (best - second_best + 1)
        ).astype(np.int64)
        return pa.StructArray.from_arrays(
            [scores.argmax(axis=1), confidence], ["label", "confidence"]
        )

    return arrow_udf(predict, "struct<label: long, confidence: long>")(
        slots, held_out_label
    )
