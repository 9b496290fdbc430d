"""Deterministic pseudorandom values derived from a seed and a row id.

Unlike `rand`, the results are stable across row ordering, partitioning and retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, xxhash64

DEFAULT_SEED = 42

_PROBABILITY_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class SeededRandom:
    """Random value generator keyed on `id_column`. Each `salt` gives independent values."""

    id_column: str
    seed: int = DEFAULT_SEED

    def bits(self, salt: str) -> Column:
        """Return a uniform random 64-bit integer. Distinct bigint ids never collide."""
        return xxhash64(lit(self.seed), lit(salt), self.id_column)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniform random integer between `low` and `high`, inclusive."""
        return pmod(self.bits(salt), lit(high - low + 1)) + low

    def one_of(self, salt: str, values: Sequence[str]) -> Column:
        return get(
            lit(list(values)), self.integer(salt, 0, len(values) - 1).cast("int")
        )

    def chance(self, salt: str, probability: float) -> Column:
        return self.integer(salt, 1, _PROBABILITY_RESOLUTION) <= round(
            probability * _PROBABILITY_RESOLUTION
        )
