"""Exact medians and percentiles per key.

Spark's built-in `median` and `percentile` collect all of a key's values in one task. This module
computes value counts first and then ranks them using sliced windows:

    group_with_ranks(value_counts(df, key, value), key).agg(median(), percentile(95))
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from txnwatch.operators.slices import SlicedWindows
from txnwatch.sources.scratch import materialize


def value_counts(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Materialize per-key value counts as a scratch table of (key, `value`, `copies`)."""
    return materialize(
        df.groupBy(key, value.alias("value")).agg(F.count("*").alias("copies"))
    )


def group_with_ranks(counts: DataFrame, key: str) -> GroupedData:
    """Rank `counts` and group by key, for use with `median`, `percentile` or other aggregates."""
    return (
        SlicedWindows(counts, key, ["value"])
        .with_rank(counts, col("copies"))
        .groupBy(key)
    )


def median() -> Column:
    """Return the exact median, averaging the two middle values for an even count."""
    count = col("last_rank")
    return (_value_at_quantile(count, 2) + _value_at_quantile(count + 1, 2)) / 2


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile: position ceil(percent * n / 100) in ascending order."""
    return _value_at_quantile(col("last_rank") * percent, 100)


def _value_at_quantile(numerator: Column, denominator: int) -> Column:
    """Return the smallest value whose rank is at least numerator / denominator."""
    return F.min(when(col("rank") * denominator >= numerator, col("value")))
