"""Deterministic, hash-based random sampling that depends only on a seed and the row's key values.

Unlike ``rand(seed)``, the results are stable across repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from shopvoice.functions.expressions import ColumnOrName, select_option

_FRACTION_BITS = 52


class RandomSampler:
    """Generates random values for the row identified by ``keys``. Different salts give independent values."""

    def __init__(self, seed: int, *keys: ColumnOrName):
        self._seed = lit(seed).cast("long")
        self._keys = keys

    def _hash(self, salt: str) -> Column:
        return xxhash64(self._seed, lit(salt), *self._keys)

    def fraction(self, salt: str) -> Column:
        """Return a uniform random value in the open interval (0, 1)."""
        return (
            shiftrightunsigned(self._hash(salt), 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform random integer from ``low`` to ``high``, inclusive."""
        if high < low:
            raise ValueError(f"the range for {salt} is empty: {low} to {high}")
        return pmod(self._hash(salt), lit(high - low + 1)) + low

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        return select_option(options, self.integer(salt, 1, len(options)))
