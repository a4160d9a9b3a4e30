"""Customer churn prediction.

Outcomes are not yet known at the cutoff, so the model trains on features from one horizon earlier,
labelled by whether the customer ordered again before the cutoff. No later data can leak into a prediction.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    exp,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from shopvoice.functions.dates import truncate_to_day, timestamp_literal
from shopvoice.operators.enrichment import has_text, is_negative
from shopvoice.operators.joins import union_by_name
from shopvoice.sources.scratch import materialize

HORIZON_DAYS = 60
RECENT_DAYS = 30

_L2_PENALTY = 1e-3
# A weak prior that keeps the coefficients finite when the training data has one class or is empty: the features of
# a baseline customer with a 50% churn probability, and the probability when each feature in turn is increased by one.
_BASELINE_FEATURES = (3.0, 1.5, 0.5, 0.5, 0.2)
_PROBABILITY_ABOVE_BASELINE = (0.7, 0.4, 0.4, 0.6, 0.6)
# Floating-point sums vary in their last digits between runs; rounding keeps the ranking reproducible.
_DECIMALS = 5


def predict_churn(
    orders: DataFrame,
    enriched: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict the probability of no order within the horizon for each customer who ordered before ``cutoff``.

    ``lapsed`` holds the observed outcome for that period, for evaluating the prediction.
    """
    horizon = timedelta(days=horizon_days)
    reviews = enriched.filter(has_text() & (col("review_date") < _start_of_day(cutoff)))
    events = union_by_name(
        orders.select("customer_id", "order_date"),
        reviews.select("customer_id", "review_date", "sentiment"),
    )
    snapshots = (
        events.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            _customer_features_as_of(cutoff - horizon, horizon).alias("then"),
            _customer_features_as_of(cutoff, horizon).alias("now"),
        )
        .dropna(subset="now")
    )
    snapshots = materialize(snapshots)
    probability = _fit_churn_probability(
        snapshots.dropna(subset="then").select("then.*"), col("now.features")
    )
    return snapshots.select(
        "customer_id", probability.alias("lapse_probability"), "now.lapsed"
    )


def _customer_features_as_of(day: date, horizon: timedelta) -> Column:
    """Build an aggregate of a customer's features and churn label as of ``day``. Null before their first order."""

    def count_orders_between(start: date, end: date) -> Column:
        return count_if(
            (col("order_date") >= _start_of_day(start))
            & (col("order_date") < _start_of_day(end))
        )

    is_past_order, is_past_review = (
        col(name) < _start_of_day(day) for name in ("order_date", "review_date")
    )
    recency_days = datediff(
        lit(day), truncate_to_day(F.max(when(is_past_order, col("order_date"))))
    )
    negative_count = count_if(is_past_review & is_negative())
    recent_order_count = count_orders_between(day - timedelta(days=RECENT_DAYS), day)
    counts = (recency_days, count_if(is_past_order), recent_order_count, negative_count)
    features = array(
        *map(log1p, counts), negative_count / (count_if(is_past_review) + 2)
    )
    churned = count_orders_between(day, day + horizon) == 0
    snapshot = struct(features.alias("features"), churned.alias("lapsed"))
    return when(recency_days.isNotNull(), snapshot)


def _fit_churn_probability(examples: DataFrame, features: Column) -> Column:
    """Fit a logistic regression on ``examples`` and return a column expression that scores ``features``."""
    prior = [(list(_BASELINE_FEATURES), 0.5)]
    for feature_index, probability in enumerate(_PROBABILITY_ABOVE_BASELINE):
        prior.append(
            (
                [
                    value + (i == feature_index)
                    for i, value in enumerate(_BASELINE_FEATURES)
                ],
                probability,
            )
        )
    prior_rows = inline(
        array(*(struct(lit(values), lit(probability)) for values, probability in prior))
    )
    labelled = examples.select("features", col("lapsed").cast("double").alias("label"))
    training = labelled.union(
        examples.sparkSession.range(1, numPartitions=1).select(prior_rows)
    )
    training = training.withColumn("features", array_to_vector("features"))
    model = GeneralizedLinearRegression(family="binomial", regParam=_L2_PENALTY).fit(
        training
    )
    terms = (
        features[i] * round(float(weight), _DECIMALS)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, _DECIMALS)))))


def _start_of_day(day: date) -> Column:
    return timestamp_literal(day.isoformat())
