"""Negative review rate per product, adjusted for reviewer bias and small samples.

The probability that a review is negative is modelled as ``mean + customer effect + product effect``, with
a ridge penalty on all effects. Given the product effects, each customer effect has a closed form, which
leaves a linear system in the product effects alone. It is solved by matrix-free conjugate gradient, since
building the matrix would require every pair of products that a customer reviewed. Each iteration is one
pass over the customer-product counts, and the vectors stay in DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from shopvoice.operators.complaints import review_count_aggregates
from shopvoice.operators.joins import match
from shopvoice.sources.scratch import IntermediateScope, materialize, staging

L2_PENALTY = 10.0
MAX_ITERATIONS = 100


def compute_adjusted_product_scores(
    enriched: DataFrame, penalty: float = L2_PENALTY, tolerance: float = 1e-4
) -> DataFrame:
    """Return each product's review counts and ``adjusted_share``, its expected negative rate for an average customer.

    The solver stops once the error in every rate is at most ``tolerance`` times the overall negative rate.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    spark = enriched.sparkSession
    customer_window = Window.partitionBy("customer_id")
    counts = (
        enriched.dropna(subset=["customer_id", "product", "review_text"])
        .groupBy("customer_id", "product")
        .agg(*review_count_aggregates())
        .withColumn("own_reviews", F.sum("review_count").over(customer_window))
        .withColumn("own_negatives", F.sum("negative_count").over(customer_window))
    )
    with staging(spark) as stage:
        written = stage.write(
            counts, mean=try_divide(F.sum("negative_count"), F.sum("review_count"))
        )
        mean = written.metrics["mean"] or 0.0
        # Cache the counts partitioned by customer to avoid further shuffles, provided Spark can broadcast the products.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        cached_counts = (
            written.read(spark).repartition(num_partitions, "customer_id").persist()
        )
        try:
            effects = _solve_conjugate_gradient(
                stage, cached_counts, mean, penalty, tolerance * mean
            )
        finally:
            cached_counts.unpersist()
        adjusted_share = (col("effect") + mean).alias("adjusted_share")
        return materialize(
            effects.select("product", "review_count", "negative_count", adjusted_share)
        )


def _solve_conjugate_gradient(
    stage: IntermediateScope,
    counts: DataFrame,
    mean: float,
    penalty: float,
    max_error: float,
) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradient, writing one per-product table in each iteration."""
    review_count = col("review_count")
    weight = review_count / (col("own_reviews") + penalty)
    rhs = (col("negative_count") - mean * review_count) - weight * (
        col("own_negatives") - mean * col("own_reviews")
    )
    residual, direction, diagonal, matvec = map(
        col, ("residual", "direction", "diagonal", "image")
    )
    state = counts.groupBy("product").agg(
        F.sum("review_count").alias("review_count"),
        F.sum("negative_count").alias("negative_count"),
        (F.sum(review_count * (1 - weight)) + penalty).alias("diagonal"),
        F.sum(rhs).alias("residual"),
    )
    state = stage.keep(
        state.withColumns({"effect": lit(0.0), "direction": residual / diagonal})
    )
    for _ in range(MAX_ITERATIONS):
        with_matvec = state.join(
            _compute_customer_correction(counts, state, weight), "product"
        ).withColumn("image", (review_count + penalty) * direction - col("shared"))
        written = stage.write(
            with_matvec.drop("shared"),
            curvature=F.sum(direction * matvec),
            progress=F.sum(residual * residual / diagonal),
            cross=F.sum(residual * matvec / diagonal),
            image_size=F.sum(matvec * matvec / diagonal),
            largest=F.max(F.abs(residual)),
        )
        metrics = written.metrics
        state = written.read(counts.sparkSession)
        # The matrix is diagonally dominant by at least the penalty, which bounds the error.
        if not metrics["progress"] or metrics["largest"] / penalty <= max_error:
            return state
        alpha = metrics["progress"] / metrics["curvature"]
        next_sq_norm = max(
            metrics["progress"]
            - 2 * alpha * metrics["cross"]
            + alpha**2 * metrics["image_size"],
            0.0,
        )
        state = (
            state.withColumns(
                {
                    "effect": col("effect") + alpha * direction,
                    "residual": residual - alpha * matvec,
                }
            )
            .withColumn(
                "direction",
                residual / diagonal + next_sq_norm / metrics["progress"] * direction,
            )
            .drop("image")
        )
    raise RuntimeError(f"the product effects did not settle in {MAX_ITERATIONS} steps")


def _compute_customer_correction(
    counts: DataFrame, state: DataFrame, weight: Column
) -> DataFrame:
    """Compute, per product, how much of a step along the search direction the customer effects would absorb."""
    joined = match(counts, state.select("product", "direction"), ["product"], "inner")
    customer_total = F.sum(col("review_count") * col("direction")).over(
        Window.partitionBy("customer_id")
    )
    contributions = joined.select("product", (weight * customer_total).alias("part"))
    return contributions.groupBy("product").agg(F.sum("part").alias("shared"))
