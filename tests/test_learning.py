"""Check trained models against held-out labels and reference solutions. Reviews built here are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from shopvoice.learning import segments, topics
from shopvoice.learning.product_effects import compute_adjusted_product_scores
from shopvoice.learning.text_classifier import (
    ModelEnricher,
    TextClassifier,
    is_held_out,
)
from shopvoice.plans import training
from shopvoice.schemas import ORDERS, REVIEW_LABELS, REVIEWS, SENTIMENTS
from tests.by_hand import LEXICON
from tests.odd_tables import make_edge_case_tables
from tests.support import to_multiset, column, day, create_df, reopen_namespace

EDGE_CASE_TABLES = make_edge_case_tables()
GOLD_SCHEMA = "customer_id string, total_orders int, total_spend double, review_count int, negative_review_count int"


@pytest.fixture(scope="module")
def sample_dir(sample_dirs):
    return str(sample_dirs / "sf0.01")


def test_held_out_labels_do_not_leak_into_saved_model(spark, namespace):
    labeled_df = create_df(spark, EDGE_CASE_TABLES["review_labels"], REVIEW_LABELS)
    baseline_model = training.train_classifier(namespace, labeled_df, "sentiment")
    relabeled_df = labeled_df.withColumn(
        "sentiment", when(is_held_out(), "neutral").otherwise(col("sentiment"))
    )
    training.train_classifier(namespace, relabeled_df.repartition(3), "sentiment")
    loaded_model = training.load_classifier(reopen_namespace(namespace), "sentiment")
    assert to_multiset(loaded_model.predict(labeled_df)) == to_multiset(
        baseline_model.predict(labeled_df)
    )

    training.evaluate_classifier(namespace, labeled_df, "sentiment", loaded_model)
    held_out_counts = Counter(
        row[3]
        for row in EDGE_CASE_TABLES["review_labels"]
        if row[0] % 5 == 0 and None not in row[2:4]
    )
    report_df = namespace.read(training.accuracy_table_name("sentiment"))
    assert to_multiset(report_df.select("actual", "row_count")) == to_multiset(
        held_out_counts.items()
    )
    with pytest.raises(ValueError, match="not among"):
        ModelEnricher(sentiment=loaded_model, category=loaded_model)
    with pytest.raises(LookupError, match="no category model"):
        training.load_learned_enricher(namespace)


def test_training_fails_on_unknown_label(spark):
    labeled_df = create_df(spark, [(1, None, "meh", "lukewarm", None)], REVIEW_LABELS)
    with pytest.raises(PySparkException, match="unknown label lukewarm"):
        TextClassifier.train(labeled_df, "sentiment", SENTIMENTS)


def test_rare_term_determines_prediction_in_large_vocabulary(spark):
    filler_texts = [
        " ".join(f"w{row}x{position}" for position in range(1000)) for row in range(70)
    ]
    rows = [
        *((text, label) for text in filler_texts for label in SENTIMENTS),
        ("zzz", "negative"),
        ("aaa", "positive"),
    ]
    labeled_df = create_df(spark, rows, "review_text string, sentiment string")
    classifier = TextClassifier.train(labeled_df, "sentiment", SENTIMENTS)
    unlabeled_df = create_df(spark, [("aaa",), ("zzz",)], "review_text string")
    assert column(classifier.predict(unlabeled_df), "predicted") == [
        "positive",
        "negative",
    ]


@pytest.mark.parametrize(
    ("spends", "used"),
    [([], 0), ([None, -3.0], 1), ([1.0, 1.01, 1.02, 1.03, 1e9, 1e9], 5)],
)
def test_segmentation_handles_few_or_tightly_clustered_points(spark, spends, used):
    customers = create_df(
        spark, [(str(i), 1, spend, 0, 0) for i, spend in enumerate(spends)], GOLD_SCHEMA
    )
    segment_ids = column(segments.segment_customers(customers), "segment")
    assert len(segment_ids) == len(spends) and set(segment_ids) == set(range(used))


def test_product_scores_without_negative_reviews(spark):
    reviews = create_df(spark, [("O1", "A", "Lamp", "good", None)], REVIEWS).withColumn(
        "sentiment", lit("positive")
    )
    assert to_multiset(compute_adjusted_product_scores(reviews)) == to_multiset(
        [("Lamp", 1, 0, 0.0)]
    )


def test_topic_model_recovers_ground_truth_topics(spark):
    rng = Random(4)
    topic_words = {
        "power": "battery charge drains overnight",
        "post": "courier parcel depot tracking",
    }
    true_topics = [*["power"] * 60, *["post"] * 40]
    texts = [
        f"Great lamp. Bad, bad {' '.join(rng.sample(topic_words[topic].split(), 3))}."
        for topic in true_topics
    ]
    rows = [
        *zip(true_topics, texts),
        ("none", "Not good."),
        ("happy", "good"),
        ("blank", None),
    ]
    reviews = create_df(
        spark, [(topic, "A", "Good Lamp", text, None) for topic, text in rows], REVIEWS
    )
    assignments = topics.assign_complaint_topics(reviews, LEXICON, topics=2).collect()
    assert to_multiset((row.order_id, row.topic) for row in assignments) == {
        ("power", 0): 60,
        ("post", 1): 40,
        ("none", None): 1,
    }
    terms_by_topic = {
        row.order_id: set(row.topic_terms.split(", "))
        for row in assignments
        if row.topic_terms
    }
    assert terms_by_topic == {
        topic: set(words.split()) for topic, words in topic_words.items()
    }
