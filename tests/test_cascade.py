"""Tests for local labelling at a target error rate with a model fallback. Model responses are synthetic."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from shopvoice.learning.certainty import CONFIDENCE_SCALE, find_confidence_threshold
from shopvoice.plans.cascade import LABELLED_REVIEWS, CASCADE_SAVINGS, label_in_cascade
from shopvoice.schemas import BRONZE_REVIEWS, REVIEWS
from shopvoice.sources.dataset import Dataset
from tests import by_hand
from tests.odd_tables import make_edge_case_tables
from tests.support import ENRICHER, to_multiset

TASKS = ("sentiment", "category")


@pytest.fixture
def sample(spark, sample_dirs, namespace):
    dataset = Dataset(spark, str(sample_dirs / "sf0.01"))
    namespace.table(BRONZE_REVIEWS).replace(dataset.files(BRONZE_REVIEWS))
    return dataset


def test_threshold_meets_target_error_rate_without_being_too_conservative():
    rng = np.random.default_rng(5)
    error_rates = np.linspace(0.3, 0.01, 100)
    accepted_error_rates = []
    for _ in range(400):
        outcomes = list(
            zip(range(100), [30] * 100, rng.binomial(30, error_rates).tolist())
        )
        accepted_error_rates.append(
            error_rates[find_confidence_threshold(outcomes, 0.08, 0.975) :].mean()
        )
    assert (
        np.mean(np.greater(accepted_error_rates, 0.08)) < 0.05
        and np.mean(accepted_error_rates) > 0.055
    )


@pytest.mark.parametrize("outcomes", [[], [(9000, 20, 0)], [(9000, 1000, 100)]])
def test_threshold_is_unreachable_with_too_few_rows_or_too_many_errors(outcomes):
    assert find_confidence_threshold(outcomes, 0.08, 0.975) > CONFIDENCE_SCALE


def test_all_texts_fall_back_without_labels_and_invalid_response_writes_nothing(
    spark, namespace, odd_dir
):
    dataset = Dataset(spark, odd_dir)
    namespace.table(BRONZE_REVIEWS).replace(dataset.files(BRONZE_REVIEWS))
    empty_labels_df = dataset.review_labels().limit(0)
    with pytest.raises(PySparkException, match="no usable sentiment: splendid"):
        label_in_cascade(
            namespace,
            empty_labels_df,
            lambda texts_df, task: texts_df.withColumn(task, lit("splendid")),
        )
    assert not namespace.table(LABELLED_REVIEWS).exists()
    expected = (
        by_hand.enriched(row)[:7] + (row[3] is not None or None,) * 2
        for row in make_edge_case_tables()["bronze_reviews"]
    )
    assert to_multiset(
        label_in_cascade(namespace, empty_labels_df, ENRICHER.label)
    ) == to_multiset(expected)
