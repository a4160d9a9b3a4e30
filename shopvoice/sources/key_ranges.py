"""Range-partition a table by key, so that a change rewrites only the affected partitions.

Range partitioning is used instead of hash partitioning because changes to recent orders have adjacent IDs,
so they fall into a few partitions regardless of volume.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    crc32,
    get,
    least,
    lit,
    lpad,
    substring,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from shopvoice.functions.expressions import (
    with_pushdown_barrier,
    sql_string_list,
    quote_identifier,
)

RANGE_COLUMN = "key_range"
RANGES_PER_TABLE = 32
MIN_ROWS_PER_RANGE = 500
MAX_ROWS_PER_RANGE = 8_000_000

_FIRST_RANGE_START = "k"
_POSITION_COLUMN = "_key_position"
_KEY_PREFIX_BYTES = 24
_SPLIT_FACTOR = 1.5
_SAMPLES_PER_RANGE = 400
_MAX_SAMPLES = 2_000_000
# Equal values of these types have the same string representation in every session.
_KEY_TYPES = (StringType, IntegralType, DateType, TimestampNTZType)


@dataclass(frozen=True)
class KeyRanges:
    """A table's key ranges, each identified by its start position, with their estimated row counts.

    The target is ``RANGES_PER_TABLE`` ranges of ``MIN_ROWS_PER_RANGE`` to ``MAX_ROWS_PER_RANGE`` rows; larger tables
    have more ranges. Sizes are only used to choose split points. All rows with the same key belong to one range,
    but may span any number of files.
    """

    keys: Sequence[str]
    sizes: Mapping[str, int]

    @classmethod
    def single(cls, schema: StructType, keys: Sequence[str], rows: int) -> KeyRanges:
        """Create a single range covering all keys."""
        if unsupported_keys := [
            key for key in keys if not isinstance(schema[key].dataType, _KEY_TYPES)
        ]:
            raise TypeError(
                f"keys are strings, integers, dates or zone-free timestamps, unlike {', '.join(unsupported_keys)}"
            )
        return cls(list(keys), {_FIRST_RANGE_START: rows})

    def position(self) -> Column:
        """Return a short hex sort key that orders by the first key column (shorter values first), then by a hash."""
        return concat(
            _spelt(self.keys[0]), F.hex(crc32(concat(*map(_key_to_binary, self.keys))))
        )

    def are_named_after(self, rows: DataFrame) -> bool:
        """Return whether any range name encodes a value from the first key column of ``rows``."""
        starts = self.sizes.keys() - {_FIRST_RANGE_START}
        if not starts or self.keys[0] not in rows.columns:
            return False
        key_prefixes = {
            start[: 3 + 2 * min(int(start[1:3], 16), _KEY_PREFIX_BYTES)]
            for start in starts
        }
        return not filter_by_ranges(
            rows.select(_spelt(self.keys[0]).alias(RANGE_COLUMN)), key_prefixes
        ).isEmpty()

    def place(self, rows: DataFrame) -> DataFrame:
        """Add ``RANGE_COLUMN``, assigning each row to the last range that starts at or before its position.

        The binary search uses one projection per step, because Spark compiles projections but interprets lambdas.
        """
        starts = F.split(lit(" ".join(sorted(self.sizes))), " ")
        index = col(RANGE_COLUMN)
        rows = rows.withColumns(
            {_POSITION_COLUMN: self.position(), RANGE_COLUMN: lit(0)}
        )
        for power in reversed(range((len(self.sizes) - 1).bit_length())):
            next_index = index + (1 << power)
            rows = rows.withColumn(
                RANGE_COLUMN,
                when(
                    get(starts, next_index) <= col(_POSITION_COLUMN), next_index
                ).otherwise(index),
            )
        return rows.withColumn(
            RANGE_COLUMN, with_pushdown_barrier(get(starts, index))
        ).drop(_POSITION_COLUMN)

    def rows_per_range(
        self, rows: DataFrame, count_column: Column | str = "*"
    ) -> dict[str, int]:
        """Count the non-null ``count_column`` values in each range that ``rows`` fall into."""
        return dict(
            self.place(rows).groupBy(RANGE_COLUMN).agg(count(count_column)).collect()
        )

    def grown(self, added_counts: Mapping[str, int]) -> KeyRanges:
        return replace(
            self,
            sizes={
                start: size + added_counts.get(start, 0)
                for start, size in self.sizes.items()
            },
        )

    def rescaled(self, starts: Collection[str], rows: int) -> KeyRanges:
        """Scale the size estimates of the given ranges to match their known total row count, ``rows``."""
        factor = rows / max(1, sum(self.sizes[start] for start in starts))
        return replace(
            self,
            sizes={
                **self.sizes,
                **{start: round(self.sizes[start] * factor) for start in starts},
            },
        )

    def split(self, affected_ranges: Collection[str], rows: DataFrame) -> KeyRanges:
        """Split any oversized ranges in ``affected_ranges``. ``rows`` must contain all rows of those ranges.

        Split points are chosen from a sample of at most roughly ``_MAX_SAMPLES`` positions.
        """
        target_size = self._rows_aimed_at()
        oversized_ranges = [
            start
            for start in affected_ranges
            if self.sizes[start] > _SPLIT_FACTOR * target_size
        ]
        if not oversized_ranges:
            return self
        sample_rate = min(
            1.0,
            _SAMPLES_PER_RANGE / target_size,
            _MAX_SAMPLES / sum(self.sizes[start] for start in oversized_ranges),
        )
        sample_df = self.place(rows.sample(sample_rate, seed=0)).select(
            RANGE_COLUMN, self.position()
        )
        samples: dict[str, list[str]] = {start: [] for start in oversized_ranges}
        for start, position in filter_by_ranges(sample_df, oversized_ranges).collect():
            samples[start].append(position)

        sizes = {
            **self.sizes,
            **{
                start: round(len(positions) / sample_rate)
                for start, positions in samples.items()
            },
        }
        target_size = replace(self, sizes=sizes)._rows_aimed_at()
        for start, positions in samples.items():
            positions.sort()
            num_parts = round(sizes[start] / target_size)
            split_points = sorted(
                {
                    positions[len(positions) * part // num_parts]
                    for part in range(1, num_parts)
                }
                - set(positions[:1])
            )
            bounds = [
                0,
                *(bisect_left(positions, split_point) for split_point in split_points),
                len(positions),
            ]
            sizes |= {
                name: round((high - low) / sample_rate)
                for name, low, high in zip([start, *split_points], bounds, bounds[1:])
            }
        return replace(self, sizes=sizes)

    def are_fragmented(self) -> bool:
        """Return whether deletes or growth have left more than twice the target number of ranges."""
        return len(self.sizes) > 2 * max(
            1, sum(self.sizes.values()) / self._rows_aimed_at()
        )

    def _rows_aimed_at(self) -> float:
        return min(
            max(sum(self.sizes.values()) / RANGES_PER_TABLE, MIN_ROWS_PER_RANGE),
            MAX_ROWS_PER_RANGE,
        )


def filter_by_ranges(rows: DataFrame, starts: Collection[str]) -> DataFrame:
    """Filter rows to the given ranges. On a table scan, all other partitions are pruned."""
    return rows.filter(
        f"{RANGE_COLUMN} IN ({sql_string_list(sorted(starts))})" if starts else "false"
    )


def _key_to_binary(key: str) -> Column:
    return coalesce(col(quote_identifier(key)).cast("string"), lit("")).cast("binary")


def _spelt(key: str) -> Column:
    """Encode a key as a position prefix: a letter, its length as two hex digits, and its leading bytes in hex."""
    length = lpad(F.hex(least(F.length(_key_to_binary(key)), lit(255))), 2, "0")
    return concat(
        lit(_FIRST_RANGE_START),
        length,
        F.hex(substring(_key_to_binary(key), 1, _KEY_PREFIX_BYTES)),
    )
