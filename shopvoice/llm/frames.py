"""DataFrame helpers for passing input columns through an operator and salting skewed joins."""

from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
)

from shopvoice.functions.expressions import quote_identifier
from shopvoice.operators.joins import match

_PASSTHROUGH_PREFIX = "carried_"


def alias_passthrough_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Alias the input columns so they cannot collide or need quoting, and add ``working_columns``."""
    passthrough_columns = (
        col(quote_identifier(name)).alias(
            _PASSTHROUGH_PREFIX + quote(name).replace(".", "%2E")
        )
        for name in df.columns
    )
    return df.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in working_columns.items())
    )


def restore_passthrough_columns(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Undo :func:`alias_passthrough_columns` and add ``result_columns``, replacing input columns of the same name."""
    aliases = (name for name in df.columns if name.startswith(_PASSTHROUGH_PREFIX))
    input_columns = [
        (unquote(name.removeprefix(_PASSTHROUGH_PREFIX)), col(name)) for name in aliases
    ]
    columns = {
        name.lower(): column.alias(name)
        for name, column in [*input_columns, *result_columns.items()]
    }
    return df.select(*columns.values())


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<long>`` literal, sent to the JVM as one string rather than element by element."""
    return from_json(lit(str([int(value) for value in values])), "array<long>")


class SkewSalter:
    """Salts join keys that have more rows than half an average shuffle partition.

    ``counts`` is a materialized table with each ``key`` and its row count in ``rows``. The number of hot keys is
    less than twice the shuffle partition count, so they are safe to broadcast. Null is treated as a regular key.
    """

    def __init__(self, counts: DataFrame, key: str):
        total_rows = counts.agg(F.sum("rows")).first()[0] or 1
        num_salts = ceil(
            col("rows") * (2 * get_shuffle_partitions(counts) / total_rows)
        )
        self._key = key
        self._hot = counts.filter(num_salts > 1).select(
            col(key).alias("hot_key"), num_salts.alias("parts")
        )

    def spread(self, df: DataFrame, row_hash: Column) -> DataFrame:
        """Assign each row one of its key's ``salt`` values, based on ``row_hash``."""
        return self._salted(df, pmod(row_hash, col("parts")))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` value of its key."""
        return self._salted(
            lookup, explode(sequence(lit(0).cast("long"), col("parts") - 1))
        )

    def attach(self, df: DataFrame, lookup: DataFrame, row_hash: Column) -> DataFrame:
        """Perform a salted left join with a lookup table that has one row per key."""
        return match(
            self.spread(df, row_hash), self.replicate(lookup), [self._key, "salt"]
        ).drop("salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            broadcast(self._hot), col(self._key).eqNullSafe(col("hot_key")), "left"
        )
        salted_df = joined_df.withColumn("parts", coalesce("parts", lit(1))).withColumn(
            "salt", salt
        )
        return salted_df.drop("hot_key", "parts")
