"""Joins and row operations that tolerate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
)

ROWS_PER_TASK = 100_000

_REPEATS_PER_CHUNK = 10_000


def match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join on ``keys``, keeping one copy of the join key columns.

    Use this when ``rows`` may have a hot key and ``lookup`` was just grouped by that key. A plain
    join would reuse the aggregation's shuffle, but adaptive query execution (AQE) can only split a
    skewed partition when the join shuffles both sides itself, as this one does.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined = rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join using :func:`match`. Rows with a null in any join key stay unmatched and bypass the shuffle."""
    return union_by_name(
        match(rows.filter(all_not_null(keys)), lookup, keys),
        rows.filter(~all_not_null(keys)),
    )


def all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in columns))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined = dfs[0]
    for df in dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return enough partitions to use every core, with at most about ``ROWS_PER_TASK`` rows each. Triggers a count."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / ROWS_PER_TASK),
    )


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times. Only rows with large counts are shuffled, to spread them across tasks."""
    columns = [name for name in rows.columns if name != count_column]
    is_large = col(count_column) > _REPEATS_PER_CHUNK
    chunk_offsets = sequence(
        lit(0).cast("long"), col(count_column) - 1, lit(_REPEATS_PER_CHUNK).cast("long")
    )
    chunks = (
        rows.filter(is_large)
        .withColumn("_start", explode(chunk_offsets))
        .repartition(*columns, "_start")
    )
    sized_chunks = chunks.withColumn(
        count_column, least(col(count_column) - col("_start"), lit(_REPEATS_PER_CHUNK))
    ).drop("_start")
    copies = explode(array_repeat(lit(True), col(count_column).cast("int")))
    return (
        union_by_name(rows.filter(~is_large), sized_chunks)
        .withColumn("_copy", copies)
        .select(*columns)
    )
