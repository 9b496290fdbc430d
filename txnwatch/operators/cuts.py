"""Range boundaries that split a table's hot keys into ordered slices of roughly equal size."""

from __future__ import annotations

import json
import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    rand,
    row_number,
    when,
)

from txnwatch.session import shuffle_partitions

SLICE = "_slice"

# Target rows per slice, subject to MAX_CUTS. Derived from the shuffle partition count if unset.
SLICE_ROWS_SETTING = "spark.txnwatch.sliceRows"

# Limits the size of the sample, the collected boundaries and any table with one row per slice.
MAX_CUTS = 16_383

# Target maximum rows per task, even if the session has few shuffle partitions.
TASK_ROWS = 400_000

# Many slices per partition balance out under hash partitioning; a key with only a few is not split.
_MIN_SLICE_ROWS = 1_000
_SLICES_PER_PARTITION = 12
_HOT_KEY_SLICES = 3
_SAMPLES_PER_SLICE = 8


class RangeBoundaries:
    """Range boundaries sampled from `df`, which holds the key column followed by the sort columns.

    They follow the data distribution, so they also split a key whose rows share a date or timestamp.
    `partitions` is a partition count that keeps each partition within about `TASK_ROWS` rows.
    """

    def __init__(self, df: DataFrame):
        self._types = dict(df.dtypes)
        self._key = df.columns[0]
        spark, row_count = df.sparkSession, df.count()
        self.partitions = max(
            shuffle_partitions(spark), math.ceil(row_count / TASK_ROWS)
        )
        self._points = _sample_points(df, row_count)
        self._slices_by_key: dict[str, list[int]] = {}
        for index, (key, *_) in enumerate(self._points):
            self._slices_by_key.setdefault(key, [index]).append(index + 1)

    def __len__(self) -> int:
        return len(self._points)

    @cached_property
    def is_cut(self) -> Column:
        """Whether a row's key is split into multiple slices."""
        key_type = self._types[self._key]
        return col(self._key).isin(
            [lit(key).cast(key_type) for key in self._slices_by_key]
        )

    def slices_of_key(self) -> Column:
        """Return all slice ids for a row's key."""
        slice_map = from_json(
            lit(json.dumps(self._slices_by_key)), "map<string, array<int>>"
        )
        slice_ids = slice_map[col(self._key).cast("string")]
        return when(self.is_cut, slice_ids).otherwise(lit([0]))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the slice id, which increases in sort order. Boundaries are inclusive upper bounds."""
        rows = rows.withColumn(SLICE, lit(0))
        if self._points:
            rows = self._search(rows)
        # The explode is an optimizer barrier. Without it, the optimizer would trace a join key
        # back through every step of the search, at exponential cost.
        return rows.withColumn(SLICE, explode(array(SLICE)))

    def agrees_with(self, slice_id: Column, *columns: str) -> Column:
        """Return whether a row's key and `columns` equal the upper boundary of slice `slice_id`."""
        boundaries = self._literal([self._points])[0]
        matches = self.is_cut
        for name in (*columns, self._key):
            matches = matches & (col(name) == get(boundaries[name], slice_id))
        return matches

    def _search(self, rows: DataFrame) -> DataFrame:
        """Count the boundaries before each row by binary search, one bit of the result per step.

        The bits found so far select the step's midpoint from a literal array. Each step is a
        separate projection, which keeps the search in generated code.
        """
        depth = len(self._points).bit_length()
        midpoints = [
            self._points[2**level - 1 :: 2 ** (level + 1)] for level in range(depth)
        ]
        rows = rows.withColumns(
            {"_is_cut": self.is_cut, "_levels": self._literal(midpoints)}
        )
        for level in reversed(range(depth)):
            is_after = "false"
            for name in reversed(self._types):
                midpoint = f"get(_levels[{level}].`{name}`, {SLICE})"
                is_after = (
                    f"(`{name}` > {midpoint} OR `{name}` = {midpoint} AND {is_after})"
                )
            slice_expr = f"shiftleft({SLICE}, 1) | if(_is_cut AND {is_after}, 1, 0)"
            rows = rows.withColumn(SLICE, expr(slice_expr))
        return rows.drop("_is_cut", "_levels")

    def _literal(self, boundary_lists: list[list[tuple[str, ...]]]) -> Column:
        """Build an array literal with one struct per boundary list, holding an array per column."""
        json_text = json.dumps(
            [dict(zip(self._types, zip(*boundaries))) for boundaries in boundary_lists]
        )
        string_fields = ", ".join(f"`{name}` array<string>" for name in self._types)
        typed_fields = ", ".join(
            f"`{name}` array<{dtype}>" for name, dtype in self._types.items()
        )
        parsed = from_json(lit(json_text), f"array<struct<{string_fields}>>")
        return parsed.cast(f"array<struct<{typed_fields}>>")


def _sample_points(df: DataFrame, row_count: int) -> list[tuple[str, ...]]:
    """Sample evenly spaced boundaries within each hot key, sorted and then cast to strings."""
    slice_rows = _target_slice_rows(df.sparkSession, row_count)
    if slice_rows is None:
        return []
    step = min(_SAMPLES_PER_SLICE, slice_rows)
    key, *sort_cols = df.columns
    key_window = Window.partitionBy(key).orderBy(*sort_cols)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_hot_key = count("*").over(unbounded_window) >= _HOT_KEY_SLICES * step
    boundaries = (
        df.filter(rand(seed=0) < step / slice_rows)
        .dropna()
        .withColumn("_chosen", is_hot_key & (row_number().over(key_window) % step == 0))
        .filter("_chosen")
        .orderBy(key, *sort_cols)
        .selectExpr(*(f"cast(`{name}` AS string)" for name in df.columns))
    )
    return [tuple(boundary) for boundary in boundaries.collect()]


def _target_slice_rows(spark: SparkSession, row_count: int) -> int | None:
    """Return the target rows per slice, or None if the table is too small to be worth splitting."""
    max_slices = MAX_CUTS * 9 // 10
    if configured := spark.conf.get(SLICE_ROWS_SETTING, None):
        return max(int(configured), math.ceil(row_count / max_slices))
    if row_count < _HOT_KEY_SLICES * _MIN_SLICE_ROWS:
        return None
    # Use at least this many slices so that any unsplit key fits in a single task.
    min_slices = _HOT_KEY_SLICES * math.ceil(row_count / TASK_ROWS)
    num_slices = min(
        max(shuffle_partitions(spark) * _SLICES_PER_PARTITION, min_slices), max_slices
    )
    return max(math.ceil(row_count / num_slices), _MIN_SLICE_ROWS)
