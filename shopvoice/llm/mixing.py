"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target token count, those closest in relative entropy to
sampling every document once are ``min(max_copies, exp(multiplier * size ** tilt))``, with one Lagrange
multiplier per source. The multipliers are found by Newton's method on the convex dual.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    count,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from shopvoice.functions.expressions import ColumnOrName, as_column
from shopvoice.llm.frames import alias_passthrough_columns, restore_passthrough_columns
from shopvoice.operators.joins import match
from shopvoice.sources.scratch import staging

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]
"""Weights by source (0 if missing), or a function computing them from the sources sorted by code point, null last."""

MAX_SOURCES = 100_000
_MAX_NEWTON_STEPS = 100
_RATE_RESOLUTION = 1 << 14


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: ColumnOrName,
    *,
    budget: float | None = None,
    max_copies: int = 3,
    tilt: float = 0.5,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, sampling ``rate`` and ``copies``, and its source's ``source_size`` and ``target``.

    ``budget`` tokens, by default the input total, are split across the sources; see :func:`allocate_budget`. With
    ``tilt`` 1, documents are weighted equally in the entropy, and long ones absorb most of the adjustment. With 0,
    tokens are weighted equally, and each source has a uniform rate. Rates meet the targets within ``tolerance``.

    ``copies`` is the rate rounded up or down by a hash of ``seed``, ``doc_id`` and size, so it is deterministic
    under any partitioning. Each size class in a source offsets the rounding to compensate for the error of the
    larger classes, leaving a residual of about half a short document. The documents themselves are never shuffled.

    A null ``source`` is treated as its own source. A null or negative size counts as 0 and gets no copies.
    Duplicate rows are all counted and get the same number of copies. Empty input gives empty output. One row per
    source is collected and broadcast, and more than ``MAX_SOURCES`` sources raises ``ValueError``.
    """
    sized_df = alias_passthrough_columns(
        docs,
        source=col("source").cast("string"),
        size=greatest(as_column(size).cast("long"), lit(0)),
        doc_id=col("doc_id"),
    ).withColumn(
        "draw", pmod(xxhash64(lit(seed), "doc_id", "size"), lit(_RATE_RESOLUTION))
    )
    with staging(docs.sparkSession) as stage:
        projected_df = stage.keep(sized_df.select("source", "size", "draw"))
        size_counts_df = stage.keep(
            projected_df.groupBy("source", "size").agg(count("*").alias("rows"))
        )
        source_stats = _collect_source_stats(size_counts_df, tilt)
        names = [stats.source for stats in source_stats]
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        sizes = [stats.tokens for stats in source_stats]
        targets = allocate_budget(
            sizes, source_weights, sum(sizes) if budget is None else budget, max_copies
        )
        duals = {
            row.source: _Dual.start(row, target, max_copies)
            for row, target in zip(source_stats, targets, strict=True)
        }
        _solve_duals(size_counts_df, duals, max_copies, tilt, tolerance)
        source_values = {
            "multiplier": pa.array(
                [duals[name].multiplier for name in names], pa.float64()
            )
        }
        offsets = _compute_rounding_offsets(
            _with_sampling_rates(
                _join_source_values(projected_df, names, **source_values),
                max_copies,
                tilt,
            ),
            max_copies,
        )

    source_values["shifts"] = pa.array(
        [offsets.get(name) for name in names], pa.list_(pa.int64())
    )
    source_values |= {
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(targets, pa.float64()),
    }
    rates_df = _with_sampling_rates(
        _join_source_values(sized_df, names, **source_values), max_copies, tilt
    )
    rounded_rate = floor(
        (col("level") + get("shifts", "size_class")) / _RATE_RESOLUTION
    )
    copies = least(greatest(rounded_rate, lit(0)), lit(max_copies)).cast("int")
    return restore_passthrough_columns(
        rates_df,
        **{name: col(name) for name in ("size", "source_size", "target", "rate")},
        copies=copies,
    )


def repeat_documents(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row of the :func:`mix_sources` output ``copies`` times."""
    return mixed_df.select(inline(array_repeat(struct("*"), "copies")))


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_copies: int
) -> list[float]:
    """Return each source's token target, capped at ``max_copies`` times its size.

    Any excess is redistributed to the other sources by weight.
    """
    if len(weights) != len(sizes) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("each source needs a finite weight of 0 or more")
    targets = [0.0] * len(sizes)
    remaining_weight = math.fsum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[i] = float(
            min(
                max_copies * sizes[i],
                budget * weights[i] / max(remaining_weight, weights[i]),
            )
        )
        budget -= targets[i]
        remaining_weight -= weights[i]
    return targets


@dataclass
class _Dual:
    """One source's multiplier and a bracket around its optimum. Sources are disjoint, so the Hessian is diagonal."""

    target: float
    multiplier: float
    low: float
    high: float

    @classmethod
    def start(cls, source: Row, target: float, max_copies: int) -> "_Dual":
        if not target:
            return cls(target, -math.inf, -math.inf, -math.inf)
        log_ratio = math.log(target / source.tokens)
        low, high = sorted((log_ratio / source.smallest, log_ratio / source.largest))
        is_capped = target >= max_copies * source.tokens
        return cls(
            target,
            high if is_capped else log_ratio * source.tokens / source.tilted,
            low,
            high,
        )

    def step(self, tokens: float, slope: float) -> None:
        """Take a Newton step on the log of the constraint, falling back to bisection if it leaves the bracket."""
        self.low, self.high = (
            (self.multiplier, self.high)
            if tokens < self.target
            else (self.low, self.multiplier)
        )
        candidate = (
            self.multiplier + math.log(self.target / tokens) * tokens / slope
            if slope
            else math.nan
        )
        self.multiplier = (
            candidate
            if self.low < candidate < self.high
            else (self.low + self.high) / 2
        )


def _collect_source_stats(size_counts_df: DataFrame, tilt: float) -> list[Row]:
    feature = when(col("size") > 0, F.pow("size", lit(tilt)))
    tokens = col("size") * col("rows")
    stats_df = size_counts_df.groupBy("source").agg(
        F.sum("rows").alias("rows"),
        F.sum(tokens).alias("tokens"),
        _deterministic_sum(tokens * feature).alias("tilted"),
        F.min(feature).alias("smallest"),
        F.max(feature).alias("largest"),
    )
    source_stats = stats_df.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them into the domains that have weights"
        )
    return source_stats


def _solve_duals(
    size_counts_df: DataFrame,
    duals: dict[Source, _Dual],
    max_copies: int,
    tilt: float,
    tolerance: float,
) -> None:
    """Solve ``duals`` in place, with one Spark aggregation per step for every source's gradient and curvature."""
    rate = _sampling_rate(max_copies, tilt)
    tokens = col("size") * col("rows") * rate
    slope = when(rate < max_copies, tokens * F.pow("size", lit(tilt))).otherwise(0)
    for _ in range(_MAX_NEWTON_STEPS):
        multipliers = pa.array(
            [dual.multiplier for dual in duals.values()], pa.float64()
        )
        totals = (
            _join_source_values(size_counts_df, list(duals), multiplier=multipliers)
            .groupBy("source")
            .agg(
                _deterministic_sum(tokens).alias("tokens"),
                _deterministic_sum(slope).alias("slope"),
            )
            .collect()
        )
        unconverged = [
            row
            for row in totals
            if abs(row.tokens - duals[row.source].target)
            > tolerance * max(row.tokens, 1)
        ]
        if not unconverged:
            return
        for row in unconverged:
            duals[row.source].step(row.tokens, row.slope)
    raise RuntimeError(
        f"the rates did not meet their targets in {_MAX_NEWTON_STEPS} steps"
    )


def _sampling_rate(max_copies: int, tilt: float) -> Column:
    uncapped_rate = exp(col("multiplier") * F.pow("size", lit(tilt)))
    return when(
        col("size") > 0, least(uncapped_rate, lit(float(max_copies)))
    ).otherwise(0.0)


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")


def _join_source_values(
    rows: DataFrame, names: list[Source], **values: pa.Array
) -> DataFrame:
    lookup_df = rows.sparkSession.createDataFrame(
        pa.table({"source": pa.array(names, pa.string()), **values})
    )
    return match(rows, broadcast(lookup_df), ["source"], "inner")


def _with_sampling_rates(docs: DataFrame, max_copies: int, tilt: float) -> DataFrame:
    """Add ``rate``, ``level`` (the quantized rate plus ``draw``) and ``size_class`` (null if the size is 0)."""
    level = floor(col("rate") * _RATE_RESOLUTION) + col("draw")
    rates_df = docs.withColumn("rate", _sampling_rate(max_copies, tilt))
    return rates_df.withColumns(
        {"level": level, "size_class": floor(log2("size")).cast("int")}
    )


def _compute_rounding_offsets(
    rates_df: DataFrame, max_copies: int
) -> dict[Source, list[int]]:
    """Return the offset to add to ``level`` for each source and size class.

    Each task receives only a source's histogram of levels, not its documents.
    """
    copy_thresholds = _RATE_RESOLUTION * np.arange(1, max_copies + 1)
    candidate_offsets = range(
        -(max_copies + 1) * _RATE_RESOLUTION, max_copies * _RATE_RESOLUTION + 1
    )

    def find_best_offset(
        levels: np.ndarray, tokens: np.ndarray, target_tokens: float
    ) -> tuple[int, int]:
        suffix_sums = np.append(np.cumsum(tokens[::-1])[::-1], 0)

        def count_sampled_tokens(offset: int) -> int:
            return suffix_sums[np.searchsorted(levels, copy_thresholds - offset)].sum()

        upper_offset = candidate_offsets.start + bisect_left(
            candidate_offsets, target_tokens, key=count_sampled_tokens
        )
        offset = min(
            (upper_offset - 1, upper_offset),
            key=lambda candidate: abs(count_sampled_tokens(candidate) - target_tokens),
        )
        return offset, count_sampled_tokens(offset)

    def compute_source_offsets(histogram: pa.Table) -> pa.Table:
        sorted_histogram = histogram.sort_by("level")
        size_classes, levels, tokens, expected_tokens = (
            sorted_histogram[name].to_numpy()
            for name in ("size_class", "level", "tokens", "due")
        )
        offsets = [0] * (size_classes.max() + 1)
        residual = 0.0
        for size_class in np.unique(size_classes)[::-1]:
            mask = size_classes == size_class
            residual += expected_tokens[mask].sum()
            offsets[size_class], sampled_tokens = find_best_offset(
                levels[mask], tokens[mask], residual
            )
            residual -= sampled_tokens
        return pa.table({"source": histogram["source"][:1], "shifts": [offsets]})

    aggregates = F.sum("size").alias("tokens"), _deterministic_sum(
        col("size") * col("rate")
    ).alias("due")
    histograms_df = (
        rates_df.filter(col("size") > 0)
        .groupBy("source", "size_class", "level")
        .agg(*aggregates)
    )
    return dict(
        histograms_df.groupBy("source")
        .applyInArrow(compute_source_offsets, "source string, shifts array<long>")
        .collect()
    )
