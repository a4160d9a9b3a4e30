"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Adding one coordinate maps all vectors onto the unit sphere, where maximum inner product search becomes nearest
neighbour search. Each vector is assigned to the cell of its nearest pivot. Per-cell statistics bound the distance
from a pivot to its queries' results, so a candidate is replicated only to the cell groups where it could match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from shopvoice.llm.frames import long_array_literal, get_shuffle_partitions
from shopvoice.llm.vectors import (
    MIN_SCORE_SENTINEL,
    as_matrix,
    check_overflow,
    inner_products,
    steps,
    get_valid_vectors,
)
from shopvoice.operators.ranks import top_n_per_group
from shopvoice.sources.scratch import materialize

MAX_PIVOTS = 1024
_ROUNDING_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 512
_RESULTS_SCHEMA = "query_id long, vec_id long, score long"


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, vectors_per_task: int = 8192
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id. A query never matches the
    candidate with its own id, and gets fewer results if there are too few candidates. Each task compares about
    ``vectors_per_task`` queries with as many candidates, regardless of cell skew. Pruning works well on clustered
    vectors; where the bounds prune nothing, as with uniformly random vectors, this degrades to a blocked cross join.

    Rows with a null id, vector or component are dropped; all others are used, whatever their length. A result whose
    score overflows a long raises an error. Rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors are zero-padded, other columns are ignored, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    queries = materialize(get_valid_vectors(queries))
    candidates = materialize(get_valid_vectors(candidates))
    tasks = plan_candidate_tasks(queries, candidates, k, vectors_per_task)
    if tasks is None:
        results = candidates.sparkSession.createDataFrame([], _RESULTS_SCHEMA)
    else:
        query_groups, candidate_groups = (
            side.groupBy("group", "query_part", "row_part") for side in tasks
        )
        results = query_groups.cogroup(candidate_groups).applyInArrow(
            lambda left, right: _top_k_per_query(left, right, k), _RESULTS_SCHEMA
        )
    ranked = top_n_per_group(results, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", check_overflow("score"))


def plan_candidate_tasks(
    queries: DataFrame, candidates: DataFrame, k: int, vectors_per_task: int
) -> tuple[DataFrame, DataFrame] | None:
    """Return the queries and candidates keyed by task, or ``None`` if either input is empty.

    The driver collects at most ``MAX_PIVOTS`` vectors, plus ``k + 3`` values per cell.
    """
    count, max_squared_norm, width = candidates.agg(
        F.count("*"), F.max(_squared_norm()), F.max(size("vector"))
    ).first()
    if not count or queries.isEmpty():
        return None
    pivot_sample = (
        candidates.orderBy(xxhash64("vec_id"))
        .limit(min(MAX_PIVOTS, math.isqrt(count)))
        .toArrow()
    )
    sphere = _Sphere.around(
        pivot_sample["vector"].combine_chunks(),
        width,
        math.sqrt(max_squared_norm) or 1.0,
    )
    query_cells = materialize(_assign_cells(queries, sphere, as_queries=True))
    candidate_cells = materialize(
        _assign_cells(candidates, sphere, as_queries=False).drop("vector")
    )
    groups = _Groups.plan(sphere, query_cells, candidate_cells, k, vectors_per_task)

    def route_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in steps(batch, _ROWS_PER_BATCH)
        ):
            row_indices, group_ids = np.nonzero(
                groups.needing(sphere.distances(chunk["vector"], as_queries=False))
            )
            yield chunk.take(row_indices).append_column(
                "group", pa.array(group_ids, pa.int32())
            )

    def hash_partition(partition_counts: np.ndarray) -> Column:
        return pmod(
            xxhash64("vec_id"), get(long_array_literal(partition_counts), col("group"))
        )

    def explode_partitions(partition_counts: np.ndarray) -> Column:
        return explode(
            sequence(
                lit(0).cast("long"),
                get(long_array_literal(partition_counts - 1), col("group")),
            )
        )

    group = get(long_array_literal(groups.of_cell), col("cell")).cast("int")
    routed_queries = query_cells.select("vec_id", "vector", group.alias("group"))
    routed_candidates = candidates.mapInArrow(
        route_to_groups, "vec_id long, vector array<long>, group int"
    )
    return (
        routed_queries.withColumn(
            "query_part", hash_partition(groups.query_parts)
        ).withColumn("row_part", explode_partitions(groups.row_parts)),
        routed_candidates.withColumn(
            "query_part", explode_partitions(groups.query_parts)
        ).withColumn("row_part", hash_partition(groups.row_parts)),
    )


@dataclass(frozen=True)
class _Sphere:
    """Pivots on the unit sphere. Candidates are mapped onto it by adding a coordinate, queries by normalising."""

    width: int
    radius: float
    pivots: np.ndarray

    @classmethod
    def around(cls, vectors: pa.Array, width: int, radius: float) -> "_Sphere":
        return cls(
            width,
            radius,
            np.unique(_lift_to_unit_sphere(as_matrix(vectors, width) / radius), axis=0),
        )

    def distances(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        points = as_matrix(vectors, self.width) / self.radius
        if as_queries:
            norms = np.linalg.norm(points, axis=1, keepdims=True)
            return _pairwise_distances(
                np.pad(points / np.where(norms, norms, 1), ((0, 0), (0, 1))),
                self.pivots,
            )
        return _pairwise_distances(_lift_to_unit_sphere(points), self.pivots)


@dataclass(frozen=True)
class _Groups:
    """Groups of neighbouring query cells, with the number of query and candidate partitions for each group."""

    cells: np.ndarray
    starts: np.ndarray
    reach: np.ndarray
    of_cell: np.ndarray
    query_parts: np.ndarray
    row_parts: np.ndarray

    @classmethod
    def plan(
        cls,
        sphere: _Sphere,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        vectors_per_task: int,
    ) -> "_Groups":
        pivot_distances = _pairwise_distances(sphere.pivots, sphere.pivots)
        query_counts, query_radii = _collect_cell_stats(queries, len(pivot_distances))
        candidate_counts, candidate_radii = _collect_cell_stats(
            candidates, len(pivot_distances)
        )
        # Take k + 1 because one of them may be the query itself.
        nearest = top_n_per_group(candidates, ["cell"], ["distance"], k + 1).toArrow()
        upper_bounds = np.sort(
            pivot_distances[:, nearest["cell"].to_numpy()]
            + nearest["distance"].to_numpy(),
            axis=1,
        )
        knn_bound = upper_bounds[:, k] if upper_bounds.shape[1] > k else np.inf
        # Triangle inequality: a query has k results within radius + knn_bound, and is within radius of its pivot.
        search_radii = 2 * query_radii + knn_bound + _ROUNDING_TOLERANCE

        cells = _order_cells_by_proximity(pivot_distances, np.flatnonzero(query_counts))
        query_offsets = np.cumsum(query_counts[cells]) - query_counts[cells]
        _, starts, group_ids = np.unique(
            query_offsets // vectors_per_task, return_index=True, return_inverse=True
        )
        cell_to_group = np.zeros(len(pivot_distances), np.int64)
        cell_to_group[cells] = group_ids
        query_parts = -(
            -np.add.reduceat(query_counts[cells], starts) // vectors_per_task
        )
        max_candidates = (
            np.logical_or.reduceat(
                (pivot_distances - candidate_radii <= search_radii[:, None])[cells],
                starts,
            )
            @ candidate_counts
        )
        min_row_parts = min(
            get_shuffle_partitions(candidates) // query_parts.sum(),
            candidate_counts.sum() // (8 * k),
        )
        row_parts = np.maximum(max_candidates // vectors_per_task + 1, min_row_parts)
        return cls(
            cells, starts, search_radii[cells], cell_to_group, query_parts, row_parts
        )

    def needing(self, distances: np.ndarray) -> np.ndarray:
        """Return a mask of the groups each candidate could match in, given its distances to all pivots."""
        return np.logical_or.reduceat(
            distances[:, self.cells] <= self.reach, self.starts, axis=1
        )


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _assign_cells(df: DataFrame, sphere: _Sphere, as_queries: bool) -> DataFrame:
    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in steps(batch, _ROWS_PER_BATCH)
        ):
            distances = sphere.distances(chunk["vector"], as_queries)
            assigned = chunk.append_column(
                "cell", pa.array(distances.argmin(axis=1), pa.int32())
            )
            yield assigned.append_column("distance", pa.array(distances.min(axis=1)))

    return df.mapInArrow(
        assign_nearest_pivot,
        "vec_id long, vector array<long>, cell int, distance double",
    )


def _collect_cell_stats(
    assignments: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's vector count and radius (the maximum distance from its pivot)."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    for cell, count, radius in (
        assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _order_cells_by_proximity(
    pivot_distances: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Order the cells by a greedy nearest-neighbour traversal."""
    ordered, remaining = [cells[0]], cells[1:]
    while len(remaining):
        ordered.append(remaining[pivot_distances[ordered[-1], remaining].argmin()])
        remaining = remaining[remaining != ordered[-1]]
    return np.array(ordered)


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [points, np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1)))]
    )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(0, squared))


def _top_k_per_query(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates per query within a single task."""
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        candidate_ids = candidates["vec_id"].to_numpy()
        vectors = candidates["vector"].combine_chunks()
        candidate_matrix = as_matrix(vectors)
        for chunk in (
            chunk
            for batch in queries.to_batches()
            for chunk in steps(batch, _ROWS_PER_BATCH)
        ):
            query_ids = chunk["vec_id"].to_numpy()
            scores = inner_products(
                as_matrix(chunk["vector"], candidate_matrix.shape[1]), candidate_matrix
            )
            scores[query_ids[:, None] == candidate_ids] = MIN_SCORE_SENTINEL
            for _ in range(min(k, len(candidate_ids))):
                best = np.arange(len(query_ids)), scores.argmax(axis=1)
                results.append(
                    np.stack([query_ids, candidate_ids[best[1]], scores[best]])[
                        :, scores[best] != MIN_SCORE_SENTINEL
                    ]
                )
                scores[best] = MIN_SCORE_SENTINEL
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
