"""Sentiment and category classifiers trained on hand-labelled reviews.

The model is naive Bayes over hashed unigrams and bigrams. Training is deterministic and takes two passes
over the labelled data. Scoring runs inside the JVM without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    pmod,
    raise_error,
    transform,
    when,
)

from shopvoice.functions.expressions import let, select_option, safe_divide
from shopvoice.functions.text import MAX_SUMMARY_WORDS, summarize, tokens
from shopvoice.learning.vocabulary import fit_bucket_vectorizer, hash_terms
from shopvoice.schemas import CATEGORIES, SENTIMENTS
from shopvoice.sources.files import Location

HOLDOUT_MODULUS = 5

_SMOOTHING = 0.5
_LABELS_FILE = "_labels.json"


def is_held_out() -> Column:
    """Return a predicate that selects the labelled rows in the holdout set."""
    return pmod("label_id", lit(HOLDOUT_MODULUS)) == 0


def with_hashed_terms(df: DataFrame) -> DataFrame:
    """Add ``_terms``, the hashed unigrams and bigrams of ``review_text``."""

    def hash_ngrams(words: Column) -> Column:
        def build_bigram(word: Column, position: Column) -> Column:
            return concat_ws(" ", coalesce(get(words, position - 1), lit("^")), word)

        return hash_terms(concat(words, transform(words, build_bigram)))

    return df.withColumn(
        "_terms", let(tokens(coalesce("review_text", lit(""))), hash_ngrams)
    )


@dataclass(frozen=True)
class TextClassifier:
    model: PipelineModel
    labels: tuple[str, ...]

    @classmethod
    def train(
        cls, labelled: DataFrame, label_col: str, labels: Sequence[str]
    ) -> TextClassifier:
        """Train on the rows with non-null text and ``label_col``. A value outside ``labels`` raises an error."""
        position = array_position(lit(list(labels)), col(label_col))
        unknown_label_error = raise_error(
            concat(lit(f"{label_col} has the unknown label "), label_col)
        )
        examples = with_hashed_terms(
            labelled.dropna(subset=["review_text", label_col])
        ).select(
            "_terms",
            when(position > 0, position - 1)
            .otherwise(unknown_label_error)
            .alias("_label"),
        )
        # Add one placeholder example per label so that unseen labels stay in the model, with a low prior.
        priors = labelled.sparkSession.range(len(labels), numPartitions=1).select(
            array(lit("^")), "id"
        )
        examples = examples.union(priors)
        stages = [
            fit_bucket_vectorizer(examples, "_terms", "_features"),
            NaiveBayes(
                featuresCol="_features",
                labelCol="_label",
                probabilityCol="_probability",
                predictionCol="",
                rawPredictionCol="",
                smoothing=_SMOOTHING,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(examples), tuple(labels))

    def save(self, directory: Location) -> None:
        """Save the model to a new directory. The labels file is written last and serves as the completion marker."""
        self.model.save(directory.path)
        (directory / _LABELS_FILE).create_text(json.dumps(self.labels))

    @staticmethod
    def is_saved(directory: Location) -> bool:
        return (directory / _LABELS_FILE).exists()

    @classmethod
    def load(cls, directory: Location) -> TextClassifier:
        labels = json.loads((directory / _LABELS_FILE).read_text())
        return cls(PipelineModel.load(directory.path), tuple(labels))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and its ``confidence``; both are null for null text."""
        return self.predict_terms(with_hashed_terms(df)).drop("_terms")

    def predict_terms(self, df: DataFrame) -> DataFrame:
        probabilities = when(
            col("review_text").isNotNull(), vector_to_array(col("_probability"))
        )
        max_probability = array_max("_chances")
        return (
            self.model.transform(df)
            .withColumn("_chances", probabilities)
            .withColumns(
                {
                    "predicted": select_option(
                        self.labels, array_position("_chances", max_probability)
                    ),
                    "confidence": max_probability,
                }
            )
            .drop("_features", "_probability", "_chances")
        )


def accuracy_by_label(predictions: DataFrame) -> DataFrame:
    """Return the row count, correct prediction count and accuracy for each ``actual`` label."""
    correct_count = count_if(col("predicted") == col("actual"))
    return predictions.groupBy("actual").agg(
        count("*").alias("row_count"),
        correct_count.alias("correct_count"),
        safe_divide(correct_count, count("*")).alias("accuracy"),
    )


@dataclass(frozen=True)
class ModelEnricher:
    """An enricher that uses trained classifiers instead of lexicons."""

    sentiment: TextClassifier
    category: TextClassifier
    categories: Sequence[str] = CATEGORIES
    summary_words: int = MAX_SUMMARY_WORDS

    def __post_init__(self) -> None:
        for classifier, allowed in (
            (self.sentiment, SENTIMENTS),
            (self.category, self.categories),
        ):
            if unknown := sorted(set(classifier.labels) - set(allowed)):
                raise ValueError(
                    f"the model can answer {unknown}, which is not among {list(allowed)}"
                )

    def __call__(self, reviews: DataFrame) -> DataFrame:
        df = with_hashed_terms(reviews)
        for name, classifier in (
            ("sentiment", self.sentiment),
            ("category", self.category),
        ):
            df = (
                classifier.predict_terms(df)
                .withColumnRenamed("predicted", name)
                .drop("confidence")
            )
        return df.drop("_terms").withColumn(
            "review_summary", summarize("review_text", self.summary_words)
        )
