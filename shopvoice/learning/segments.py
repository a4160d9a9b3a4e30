"""Customer segmentation by k-means on orders, spend and dissatisfaction.

A single k-means run often converges to a poor local optimum, and restarts on the full dataset take many
passes. Customers are therefore first aggregated into a fixed-size grid, the restarts run on that grid,
and only the best result is refined on the full dataset.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from shopvoice.sources.scratch import materialize

NUM_SEGMENTS = 5
GRID_RESOLUTION = 32
NUM_RESTARTS = 30
MAX_ITERATIONS = 50

_FEATURE_COLUMNS = ("orders", "spend", "dissatisfaction")
# Floating-point sums vary in their last digits between runs; rounding keeps the result reproducible.
_DECIMALS = 9


def segment_customers(
    gold: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 42,
    tolerance: float = 0.005,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign each customer a zero-based ``segment``, with segments ordered by mean order count.

    Refinement converges when the fraction of customers reassigned in an iteration is at most ``tolerance``.
    Raises ``RuntimeError`` if that takes more than ``max_iterations``.
    """
    points, ranges = _standardise_features(materialize(_build_features(gold)))
    if ranges is None:
        return points.select("customer_id", lit(0).alias("segment"))
    centroids = _init_centroids_on_grid(
        points, ranges, num_segments, np.random.default_rng(seed)
    )
    prev_centroids = None
    for _ in range(max_iterations):
        means, reassigned_ratio = _update_centroids(points, centroids, prev_centroids)
        if (
            len(means) < num_segments
            and (outlier := _find_furthest_point(points, means)) is not None
        ):
            centroids = np.vstack([means, outlier])
            prev_centroids = None
        elif reassigned_ratio <= tolerance and len(means) == len(centroids):
            break
        else:
            centroids, prev_centroids = means, (
                centroids if len(means) == len(centroids) else None
            )
    else:
        raise RuntimeError(f"the segments did not settle in {max_iterations} passes")
    return points.select(
        "customer_id",
        _nearest_centroid(np.array(sorted(centroids.tolist()))).alias("segment"),
    )


def _build_features(gold: DataFrame) -> DataFrame:
    negative_count = col("negative_review_count")
    return gold.dropna(subset="customer_id").select(
        "customer_id",
        log1p("total_orders").alias("orders"),
        log1p(greatest("total_spend", lit(0.0))).alias("spend"),
        (negative_count / greatest(lit(1), "review_count", negative_count)).alias(
            "dissatisfaction"
        ),
    )


def _standardise_features(
    features: DataFrame,
) -> tuple[DataFrame, dict[str, tuple[float, float]] | None]:
    """Return the features scaled to zero mean and unit variance, and their ranges (``None`` for empty input)."""
    stats = features.agg(
        *(
            array(avg(name), stddev_pop(name), F.min(name), F.max(name)).alias(name)
            for name in _FEATURE_COLUMNS
        )
    ).first()
    columns, ranges = {}, {}
    for name, (mean, stddev, low, high) in stats.asDict().items():
        if mean is None:
            return features, None
        mean = round(mean, _DECIMALS)
        scale = float(f"{1 / stddev:.{_DECIMALS}g}") if high > low else 0.0
        columns[name] = (col(name) - mean) * scale
        ranges[name] = ((low - mean) * scale, (high - mean) * scale)
    return features.withColumns(columns), ranges


def _init_centroids_on_grid(
    points: DataFrame,
    ranges: dict[str, tuple[float, float]],
    num_segments: int,
    rng: np.random.Generator,
) -> np.ndarray:
    cell_index = [
        floor((col(name) - low) * GRID_RESOLUTION / (high - low or 1.0))
        for name, (low, high) in ranges.items()
    ]
    grid = (
        points.groupBy(array(*cell_index))
        .agg(*_centroid_aggregates(), count("*").alias("weight"))
        .select(*_FEATURE_COLUMNS, "weight")
    )
    grid_rows = np.array(sorted(grid.collect()))
    cells = grid_rows[:, :-1]
    weights = grid_rows[:, -1]
    candidates = (
        _weighted_k_means(cells, weights, num_segments, rng)
        for _ in range(NUM_RESTARTS)
    )
    return min(
        candidates,
        key=lambda centroids: weights
        @ _pairwise_squared_distances(cells, centroids).min(axis=1),
    )


def _weighted_k_means(
    cells: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm once with k-means++ initialisation."""
    centroids = np.empty((0, cells.shape[1]))
    sampling_weights = weights
    while len(centroids) < num_segments and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [
                centroids,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * _pairwise_squared_distances(cells, centroids).min(
            axis=1
        )
    labels = None
    for _ in range(MAX_ITERATIONS):
        labels, prev_labels = (
            _pairwise_squared_distances(cells, centroids).argmin(axis=1),
            labels,
        )
        if np.array_equal(labels, prev_labels):
            break
        centroids = np.array(
            [
                np.average(cells[labels == k], 0, weights[labels == k])
                for k in np.unique(labels)
            ]
        )
    return centroids


def _pairwise_squared_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _update_centroids(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> tuple[np.ndarray, float]:
    """Return the mean of each non-empty cluster and the fraction of customers reassigned since ``prev_centroids``."""
    is_reassigned = (
        lit(True)
        if prev_centroids is None
        else _nearest_centroid(prev_centroids) != col("segment")
    )
    clusters = sorted(
        points.withColumn("segment", _nearest_centroid(centroids))
        .groupBy("segment")
        .agg(
            *_centroid_aggregates(),
            count_if(is_reassigned).alias("moved"),
            count("*").alias("size"),
        )
        .collect()
    )
    means = np.array(
        [[cluster[name] for name in _FEATURE_COLUMNS] for cluster in clusters]
    )
    return means, sum(cluster.moved for cluster in clusters) / sum(
        cluster["size"] for cluster in clusters
    )


def _find_furthest_point(
    points: DataFrame, centroids: np.ndarray
) -> list[float] | None:
    """Return the point furthest from its nearest centroid, to reseed an empty cluster.

    Returns ``None`` if every point already coincides with a centroid.
    """
    sq_distance, *point = points.agg(
        F.max(array(array_min(_squared_distances(centroids)), *_FEATURE_COLUMNS))
    ).first()[0]
    return point if sq_distance > 10.0 ** (2 - 2 * _DECIMALS) else None


def _centroid_aggregates() -> list[Column]:
    return [F.round(avg(name), _DECIMALS).alias(name) for name in _FEATURE_COLUMNS]


def _squared_distances(centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"({name} - {value!r}D) * ({name} - {value!r}D)"
            for name, value in zip(_FEATURE_COLUMNS, centroid)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centroids.tolist()))})")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
