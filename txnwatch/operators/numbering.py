"""Consecutive ids and exact-size samples, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, shiftright

from txnwatch.functions.draws import DEFAULT_SEED, SeededRandom
from txnwatch.operators.cuts import SLICE
from txnwatch.operators.slices import SlicedWindows

# Number of bits of the 64-bit sampling threshold resolved by each radix selection pass.
_BITS_PER_PASS = 10


def assign_ids(
    df: DataFrame, id_column: str, order: Sequence[str], start: int = 1
) -> DataFrame:
    """Assign consecutive ids from `start`, sorted by `order`, which must have no ties."""
    # Use a constant partition key. A plain literal would trigger the unpartitioned window warning.
    df = df.withColumn("_all", explode(lit([0])))
    numbered = SlicedWindows(df, "_all", order).with_running_sums(df, _number=lit(1))
    return numbered.withColumn(id_column, col("_number") + (start - 1)).drop(
        "_all", "_number", SLICE
    )


def mark_exact_sample(
    df: DataFrame, id_column: str, rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `picked`, true for a uniform sample of exactly floor(rate * n) of the n rows.

    Each row gets a pseudorandom value derived from its unique bigint id, and the smallest values
    are selected. Only counts are shuffled, never the rows.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must lie between 0 and 1, not {rate}")
    size = int(Fraction(str(rate)) * df.count())
    if size == 0:
        return df.withColumn("picked", lit(False))
    draw = SeededRandom(id_column, seed).bits("sample")
    return df.withColumn(
        "picked", draw <= _nth_smallest(df.select(draw.alias("draw")), size)
    )


def _nth_smallest(candidates: DataFrame, n: int) -> int:
    """Return the n-th smallest of distinct 64-bit values using radix selection.

    Each pass collects a histogram of at most 1,024 bins.
    """
    remaining_bits = 64
    while True:
        remaining_bits = max(remaining_bits - _BITS_PER_PASS, 0)
        prefix = shiftright("draw", remaining_bits)
        bins = candidates.groupBy(prefix).agg(count("*"), F.max("draw")).collect()
        for bin_prefix, bin_count, bin_max in sorted(bins):
            if n <= bin_count:
                break
            n -= bin_count
        if n == bin_count or remaining_bits == 0:
            return bin_max
        candidates = candidates.filter(prefix == bin_prefix)
