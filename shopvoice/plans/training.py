"""Train and evaluate the text classifiers, and store their versions in a namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopvoice.learning.text_classifier import (
    ModelEnricher,
    TextClassifier,
    accuracy_by_label,
    is_held_out,
)
from shopvoice.schemas import CATEGORIES, SENTIMENTS
from shopvoice.sources.files import Location
from shopvoice.sources.namespace import Namespace

TASKS = {"sentiment": SENTIMENTS, "category": CATEGORIES}


def train_classifier(
    namespace: Namespace, labelled_reviews: DataFrame, task: str
) -> TextClassifier:
    """Train a ``sentiment`` or ``category`` classifier, excluding held-out rows, and save it as a new version."""
    classifier = TextClassifier.train(
        labelled_reviews.filter(~is_held_out()), task, TASKS[task]
    )
    versions_dir = _model_versions_dir(namespace, task)
    classifier.save(
        versions_dir / f"{max(map(int, versions_dir.names()), default=0) + 1:06d}"
    )
    return classifier


def load_classifier(namespace: Namespace, task: str) -> TextClassifier:
    """Load the latest version of the classifier, skipping incomplete saves."""
    versions_dir = _model_versions_dir(namespace, task)
    for version in reversed(versions_dir.names()):
        if TextClassifier.is_saved(versions_dir / version):
            return TextClassifier.load(versions_dir / version)
    raise LookupError(f"no {task} model has been trained in {namespace.name}")


def load_learned_enricher(namespace: Namespace) -> ModelEnricher:
    """Load the saved classifiers as an enricher, for use in any job that accepts one."""
    return ModelEnricher(
        load_classifier(namespace, "sentiment"), load_classifier(namespace, "category")
    )


def evaluate_classifier(
    namespace: Namespace,
    labelled_reviews: DataFrame,
    task: str,
    classifier: TextClassifier,
) -> DataFrame:
    """Score the held-out rows, write the predictions and per-label accuracy, and return the predictions."""
    held_out = labelled_reviews.filter(is_held_out()).dropna(
        subset=["review_text", task]
    )
    predictions_table = namespace.table(f"{task}_model_predictions")
    predictions_table.replace(
        classifier.predict(held_out).select(
            "label_id", col(task).alias("actual"), "predicted", "confidence"
        )
    )
    namespace.table(accuracy_table_name(task)).replace(
        accuracy_by_label(predictions_table.read())
    )
    return predictions_table.read()


def accuracy_table_name(task: str) -> str:
    return f"{task}_model_accuracy"


def _model_versions_dir(namespace: Namespace, task: str) -> Location:
    return namespace.folder / "_models" / task
