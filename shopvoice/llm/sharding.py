"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using only DataFrame functions."""

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    greatest,
    lit,
    row_number,
    when,
    xxhash64,
)

from shopvoice.functions.expressions import ColumnOrName, as_column
from shopvoice.llm.frames import (
    alias_passthrough_columns,
    long_array_literal,
    restore_passthrough_columns,
    get_shuffle_partitions,
)
from shopvoice.sources.scratch import staging

_MIN_KEY = -(1 << 63)
_PROBES_PER_SPLITTER = 64
_RANGES_PER_PARTITION = 2


@dataclass(frozen=True)
class KeyRange:
    """A histogram bin between two adjacent probes, with its min and max key, row count and size in bytes."""

    low: int
    high: int
    rows: int
    size: int

    def probes(self, num_subranges: int) -> set[int]:
        """Split this range into at most ``num_subranges`` equal-width ranges and return their lower bounds."""
        return {
            self.low + (self.high - self.low + 1) * i // num_subranges
            for i in range(num_subranges)
        }


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: ColumnOrName,
    size: ColumnOrName,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add each row's ``shard`` and its position in that shard (``slot``), both zero-based and ordered by integer ``key``.

    Use a hash as the key for shuffled shards, or an id for sorted ones. Each splitter is refined until the
    cumulative ``size`` below it is within ``tolerance`` (a fraction of one shard) of its target, or until its
    range holds a single key. The rows are then shuffled once. The same probes split each shard into task-sized
    ranges, so slots are numbered in parallel even when there are few shards.

    Null keys sort first, and null or negative sizes count as 0. Rows with equal keys, such as duplicates, share
    a shard and get adjacent slots, ordered by size and then by a hash of all columns. A single task numbers
    them, so choose a high-cardinality key to avoid skew. Small inputs may leave shards empty, and empty input
    returns no rows. Other columns pass through, except that existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there is at least one shard")
    keyed = alias_passthrough_columns(
        df,
        key=coalesce(as_column(key).cast("long"), lit(_MIN_KEY)),
        size=greatest(as_column(size).cast("long"), lit(0)),
    )
    with staging(df.sparkSession) as stage:
        ranges = compute_key_ranges(
            stage.keep(keyed.select("key", "size")), num_shards, tolerance
        )

    splitters = [
        boundary for boundary, _, _ in _find_nearest_splitters(ranges, num_shards)
    ]
    shard_by_range = [bisect_right(splitters, i) for i in range(len(ranges))]
    cumulative_rows = [0, *accumulate(key_range.rows for key_range in ranges)]
    shard_starts = [0, *splitters]
    slot_offsets = [
        cumulative_rows[i] - cumulative_rows[shard_starts[shard]]
        for i, shard in enumerate(shard_by_range)
    ]

    binned = keyed.withColumn(
        "range", find_range_index([key_range.low for key_range in ranges])
    )
    row_hash = xxhash64(*(col(name).cast("string") for name in keyed.columns))
    position_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key", "size", row_hash))
        - 1
    )
    return restore_passthrough_columns(
        binned,
        shard=get(long_array_literal(shard_by_range), col("range")).cast("int"),
        slot=get(long_array_literal(slot_offsets), col("range")) + position_in_range,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_key_ranges(
    sizes: DataFrame, num_shards: int = 1, tolerance: float = 0.0
) -> list[KeyRange]:
    """Compute ranges covering every ``key``: fine-grained near the splitters and task-sized elsewhere.

    Each pass computes the exact row count and total ``size`` between adjacent probes. Only these aggregates are
    collected to the driver, a few per shuffle partition and per shard. Each refinement at least halves a range,
    which guarantees termination.
    """
    num_tasks = _RANGES_PER_PARTITION * get_shuffle_partitions(sizes)
    ranges = _compute_histogram(sizes, [_MIN_KEY])
    total_rows = sum(key_range.rows for key_range in ranges)
    total_size = max(1, sum(key_range.size for key_range in ranges))
    while True:
        loads = [
            num_tasks * max(key_range.rows / total_rows, key_range.size / total_size)
            for key_range in ranges
        ]
        split_counts = [math.ceil(2 * load) if load > 1 else 1 for load in loads]
        for _, range_index, error in _find_nearest_splitters(ranges, num_shards):
            if error > tolerance * total_size / num_shards:
                split_counts[range_index] += _PROBES_PER_SPLITTER
        probes = sorted(
            probe
            for key_range, count in zip(ranges, split_counts, strict=True)
            for probe in key_range.probes(count)
        )
        if len(probes) == len(ranges):
            return ranges
        ranges = _compute_histogram(sizes, probes)


def find_range_index(lower_bounds: list[int]) -> Column:
    """Binary-search the ascending ``lower_bounds`` for the index of the last bound that is at most ``key``."""
    bounds = long_array_literal(lower_bounds)
    steps = lit(
        [
            1 << power
            for power in reversed(range(max(1, len(lower_bounds)).bit_length()))
        ]
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= col("key"), index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def _compute_histogram(sizes: DataFrame, probes: list[int]) -> list[KeyRange]:
    histogram = sizes.groupBy(find_range_index(probes)).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    return sorted(
        (KeyRange(*row[1:]) for row in histogram.collect()),
        key=lambda key_range: key_range.low,
    )


def _find_nearest_splitters(
    ranges: list[KeyRange], num_shards: int
) -> list[tuple[int, int, float]]:
    """Return each splitter's nearest boundary index, the index of the range containing its target, and its error in bytes."""
    cumulative_sizes = [0, *accumulate(key_range.size for key_range in ranges)]
    splitters = []
    for shard in range(1, num_shards if ranges else 1):
        target = cumulative_sizes[-1] * shard / num_shards
        range_index = min(bisect_right(cumulative_sizes, target), len(ranges)) - 1
        error, boundary = min(
            (abs(cumulative_sizes[boundary] - target), boundary)
            for boundary in (range_index, range_index + 1)
        )
        splitters.append((boundary, range_index, error))
    return splitters
