"""Ordered window functions that distribute hot keys across tasks.

`Window.partitionBy(key)` sorts all of a key's rows in a single task. This module range-partitions
oversized keys into slices, evaluates windows per slice, and applies exact corrections across slice
boundaries. The sample used to choose the boundaries affects only load balancing, never results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lit,
    when,
)

from txnwatch.operators.cuts import SLICE, RangeBoundaries

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class SlicedWindows:
    """Windows partitioned by `key`, sorted by `order` and sliced to fit the distribution of `rows`.

    The constructor samples `rows`. Methods accept any DataFrame with these columns and keep the
    slice id in the result, so chained calls share a single shuffle and sort.
    """

    def __init__(self, rows: DataFrame, key: str, order: Sequence[str]):
        self.key = key
        self.order = tuple(order)
        self.cuts = RangeBoundaries(rows.select(key, *order))
        self.window = Window.partitionBy(key, SLICE).orderBy(*order)
        self._across = Window.partitionBy(key).orderBy(SLICE)

    def assign(self, rows: DataFrame) -> DataFrame:
        return rows if SLICE in rows.columns else self.cuts.assign(rows)

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a table with one row per key, replicating that row to each of the key's slices."""
        replicated = lookup_df.withColumn(SLICE, explode(self.cuts.slices_of_key()))
        return self.assign(rows).join(replicated, [self.key, SLICE], how)

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add `prev_<column>` from the key's previous row, or null for its first row.

        `rows` must be the rows that were sampled, and the order must have no ties: each boundary
        row is copied into the next slice to supply the lag values for that slice's first row.
        """
        lagged = {f"prev_{column}": lag(column).over(self.window) for column in columns}
        rows = self.assign(rows)
        if not self.cuts:
            return rows.withColumns(lagged)
        is_boundary = self.cuts.agrees_with(col(SLICE), *self.order)
        slice_offsets = when(is_boundary, lit([0, 1])).otherwise(lit([0]))
        return (
            rows.withColumn("_lent", explode(slice_offsets))
            .withColumn(SLICE, col(SLICE) + col("_lent"))
            .withColumns(lagged)
            .filter("_lent = 0")
            .drop("_lent")
        )

    def with_running_sums(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Add each metric's sum over the key's rows up to and including the current row."""
        rows = self.assign(rows)
        sums = {name: F.sum(metric) for name, metric in metrics.items()}
        partial_df = rows.withColumns(
            _apply_window(sums, self.window.rowsBetween(_START, 0))
        )
        offsets = _apply_window(
            {name: F.sum(name) for name in sums}, self._across.rowsBetween(_START, -1)
        )
        return self._add_carried(partial_df, rows, sums, offsets)

    def with_sums_by_value(
        self, rows: DataFrame, ties: bool, **metrics: Column
    ) -> DataFrame:
        """Add each metric's sum over the key's rows with a lower value in the first order column.

        That column must be integral. If `ties` is true, rows with an equal value are included.
        """
        rows = self._split_at_ties(rows)
        column = self.order[0]
        sums = {name: F.sum(metric) for name, metric in metrics.items()}
        slice_window = Window.partitionBy(self.key, SLICE).orderBy(column)
        partial_df = rows.withColumns(
            _apply_window(sums, slice_window.rangeBetween(_START, 0 if ties else -1))
        )
        key_window = (
            Window.partitionBy(self.key)
            .orderBy(column)
            .rangeBetween(_START, 0 if ties else -1)
        )
        offsets = {
            name: F.sum(name).over(key_window) - (col(name) if ties else 0)
            for name in sums
        }
        return self._add_carried(
            partial_df, rows, {**sums, column: F.min(column)}, offsets
        )

    def with_rank(self, rows: DataFrame, weight: Column) -> DataFrame:
        """Add `rank`, the running sum of `weight`, and `last_rank`, its sum over the whole key."""
        rows, total = self.assign(rows), F.sum(weight)
        local_ranks = {
            "rank": total.over(self.window.rowsBetween(_START, 0)),
            "last_rank": total.over(self.window.rowsBetween(_START, _END)),
        }
        offsets = {
            "rank": F.sum("own").over(self._across.rowsBetween(_START, -1)),
            "last_rank": F.sum("own").over(self._across.rowsBetween(_START, _END))
            - col("own"),
        }
        return self._add_carried(
            rows.withColumns(local_ranks), rows, {"own": total}, offsets
        )

    def with_running_max(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace `column` with its running maximum per key, including the current row."""
        rows, max_expr = self.assign(rows), F.max(column)
        partial_df = rows.withColumn(
            column, max_expr.over(self.window.rowsBetween(_START, 0))
        )
        if not self.cuts:
            return partial_df
        preceding_max = {
            "_earlier": max_expr.over(self._across.rowsBetween(_START, -1))
        }
        joined = self._join_carried(partial_df, rows, {column: max_expr}, preceding_max)
        return joined.withColumn(column, greatest(column, "_earlier")).drop("_earlier")

    def _add_carried(
        self,
        partial_df: DataFrame,
        rows: DataFrame,
        slice_aggs: Mapping[str, Column],
        offsets: Mapping[str, Column],
    ) -> DataFrame:
        """Add the offset from the key's other slices to each named partial sum."""
        if not self.cuts:
            return partial_df
        renamed = {f"_carried_{name}": expr for name, expr in offsets.items()}
        dtypes = dict(partial_df.dtypes)
        totals = {
            name: coalesce(col(name) + col(offset_name), name, offset_name).cast(
                dtypes[name]
            )
            for name, offset_name in zip(offsets, renamed)
        }
        joined = self._join_carried(partial_df, rows, slice_aggs, renamed)
        return joined.withColumns(totals).drop(*renamed)

    def _join_carried(
        self,
        partial_df: DataFrame,
        rows: DataFrame,
        slice_aggs: Mapping[str, Column],
        cross_slice_aggs: Mapping[str, Column],
    ) -> DataFrame:
        # Only slices of split keys are summarized, so the broadcast has at most 2 * MAX_CUTS rows.
        summaries = (
            rows.filter(self.cuts.is_cut)
            .groupBy(self.key, SLICE)
            .agg(*(expr.alias(name) for name, expr in slice_aggs.items()))
            .select(
                self.key,
                SLICE,
                *(expr.alias(name) for name, expr in cross_slice_aggs.items()),
            )
        )
        return partial_df.join(broadcast(summaries), [self.key, SLICE], "left")

    def _split_at_ties(self, rows: DataFrame) -> DataFrame:
        """Isolate rows that tie with a boundary in their own slices; only those share a value."""
        rows = self.cuts.assign(rows)
        slice_id = col(SLICE)
        column = self.order[0]
        if not self.cuts:
            return rows
        subslice = (
            when(self.cuts.agrees_with(slice_id - 1, column), 0)
            .when(self.cuts.agrees_with(slice_id, column), 2)
            .otherwise(1)
        )
        return rows.withColumn(SLICE, slice_id * 3 + subslice)


def _apply_window(
    aggregates: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    return {name: aggregate.over(window) for name, aggregate in aggregates.items()}
