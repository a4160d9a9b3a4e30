"""Integer vectors as columns, and their exact inner products inside tasks."""

from collections.abc import Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    forall,
    raise_error,
    struct,
    transform,
    when,
)

from shopvoice.functions.expressions import ColumnOrName
from shopvoice.llm.texts import ragged_arange

# Scores that a long cannot hold become plus or minus ``_OVERFLOW``, and ``NEVER`` is below even those.
_OVERFLOW_SENTINEL = np.iinfo(np.int64).max
MIN_SCORE_SENTINEL = np.iinfo(np.int64).min


def quantize(vector: ColumnOrName, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if one is null or not finite, and an error if one fits no long."""

    def floored(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(
            raise_error("a component overflows a long")
        )

    return when(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")),
        transform(vector, floored),
    )


def get_valid_vectors(rows: DataFrame, *others: str) -> DataFrame:
    """Each ``vec_id`` with its smallest ``vector`` and ``others``, of the rows that have no null in any of them."""
    typed = rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>"), *others
    )
    whole = typed.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    return (
        whole.groupBy("vec_id")
        .agg(F.min(struct("vector", *others)).alias("first"))
        .select("vec_id", "first.*")
    )


def check_overflow(score: str) -> Column:
    """A score of :func:`inner_products` that is about to be used; an error if it overflowed."""
    overflow = raise_error("a score overflows a long")
    return (
        when(F.abs(score) < int(_OVERFLOW_SENTINEL), col(score))
        .otherwise(overflow)
        .alias(score)
    )


def steps(rows: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors as rows of ``width`` integers, by default as many as the longest has. Missing ones are zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width or 0, lengths.max())), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), lengths), ragged_arange(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of each left row with each right one.

    Doubles are much the fastest, and exact while no sum can pass 2**53. Longs come next, and Python's own
    integers take over for the single pairs that could pass those.
    """
    rough_left = left.astype(float)
    rough_right = right.T.astype(float)
    if (
        np.abs(rough_left).sum(axis=1).max() * np.abs(rough_right).max(initial=0)
        < 2**53
    ):
        return (rough_left @ rough_right).astype(np.int64)
    products = left @ right.T
    for row, column in np.argwhere(np.abs(rough_left) @ np.abs(rough_right) >= 2**62):
        exact = sum(map(mul, left[row].tolist(), right[column].tolist()))
        products[row, column] = min(max(exact, -_OVERFLOW_SENTINEL), _OVERFLOW_SENTINEL)
    return products
