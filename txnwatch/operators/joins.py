"""Join helpers optimized for skewed or very large tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from txnwatch.operators.cuts import SLICE
from txnwatch.operators.slices import SlicedWindows
from txnwatch.session import estimated_bytes, shuffle_partitions


def lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, row_id: str, how: str
) -> DataFrame:
    """Join `rows`, which should be cheap to rescan, with a lookup table of one row per `key`.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise, hot keys
    are split into slices by `row_id`, so the join is balanced regardless of adaptive execution.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return SlicedWindows(rows, key, [row_id]).lookup(rows, lookup_df, how).drop(SLICE)


@contextmanager
def laid_out(
    rows: DataFrame, key: str, row_id: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `rows` with a lookup table without reshuffling `rows`.

    The lookup table must have one row per `key`. `rows` is partitioned once, with hot keys split
    into slices, and cached. It should be a stored table, from which cached partitions can be
    recomputed if an executor is lost.
    """
    slices = SlicedWindows(rows, key, [row_id])
    cached_df = slices.assign(rows).repartition(
        shuffle_partitions(rows.sparkSession), key, SLICE
    )
    cached_df = cached_df.sortWithinPartitions(key, SLICE).persist()
    try:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached_df.count()
        yield lambda lookup_df: slices.lookup(cached_df, lookup_df, "inner")
    finally:
        cached_df.unpersist()


def with_account(
    rows: DataFrame, account_df: DataFrame, how: str = "inner", row_id: str = "txn_id"
) -> DataFrame:
    """Join transactions with account-level data on `account_id`, using `lookup`."""
    return lookup(rows, account_df, "account_id", row_id, how)


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` with a table that was just grouped by the join key.

    Adaptive execution handles skew only if the join itself shuffles both sides, and a plain join
    would reuse the aggregate's partitioning. The aggregate, the smaller side, is therefore first
    repartitioned by a different hash. Round-robin partitioning is avoided as it may vary on retry.
    """
    return rows.join(aggregate_df.repartition(xxhash64(*key)), list(key), how)


def semi_join(rows: DataFrame, right_df: DataFrame, *key: str) -> DataFrame:
    """Return the `rows` whose unique key occurs in `right_df`, which may have duplicate keys.

    Adaptive execution cannot split the right side of a semi-join, so it is deduplicated first.
    """
    return rows.join(right_df.select(*key).distinct(), list(key), "left_semi")


def anti_join(rows: DataFrame, right_df: DataFrame, *key: str) -> DataFrame:
    """Return the `rows` whose unique key does not occur in `right_df`."""
    return rows.join(right_df.select(*key).distinct(), list(key), "left_anti")


def filter_new_rows(batch: DataFrame, stored: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of a batch whose id is not in a large stored table."""
    return batch.join(
        stored.filter(batch_range_filter(batch, id_column)), id_column, "left_anti"
    )


def batch_range_filter(batch: DataFrame, column: str, margin: int = 0) -> Column:
    """Build a filter on the batch's range of `column`, with literal bounds for file skipping."""
    low, high = batch.agg(F.min(column) - margin, F.max(column) + margin).first()
    return col(column).between(low, high)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `rows` is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold
