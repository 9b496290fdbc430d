"""Time-window totals, as-of joins and sessionization, per key.

A window's total is a difference of running sums, so it costs one sort regardless of how many rows
the window contains. No self-join is needed, and hot keys are split by `SlicedWindows`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from txnwatch.functions.clock import epoch_microseconds, seconds_between
from txnwatch.operators.cuts import SLICE
from txnwatch.operators.slices import SlicedWindows

# Timestamp resolution: `x < t` is equivalent to `x <= t - _TICK`.
_TICK = timedelta(microseconds=1)

# Markers are event and anchor rows on one timeline. At equal timestamps, events sort first.
_MARKER_SORT_COLUMNS = ("_moment", "_reads", "_id")


@dataclass(frozen=True)
class Timeline:
    """Timestamped rows and the names of their `key`, `time` and unique bigint `id` columns."""

    rows: DataFrame
    key: str
    time: str
    id: str


@dataclass(frozen=True)
class Span:
    """The half-open time interval (`start`, `end`], relative to a row's timestamp."""

    start: timedelta
    end: timedelta

    @classmethod
    def before(cls, duration: timedelta) -> Span:
        """Return the span [t - `duration`, t) for a row at time t."""
        return cls(-duration - _TICK, -_TICK)

    @classmethod
    def after(cls, duration: timedelta) -> Span:
        """Return the span (t, t + `duration`] for a row at time t."""
        return cls(timedelta(0), duration)


def with_prior_totals(timeline: Timeline, **metrics: Column) -> DataFrame:
    """Add each metric's sum over the key's strictly earlier rows, or null if there are none."""
    df = timeline.rows.withColumn("_moment", epoch_microseconds(timeline.time))
    slices = SlicedWindows(df, timeline.key, ("_moment", timeline.id))
    summed = slices.with_sums_by_value(df, ties=False, **metrics)
    return summed.select(*timeline.rows.columns, *metrics)


def with_trailing_totals(
    timeline: Timeline, duration: timedelta, **metrics: Column
) -> DataFrame:
    """Add each metric's sum over the key's rows in (t - `duration`, t], for a row at time t.

    The window includes the row itself and all others with the same timestamp.
    """
    # Each row is added to the running sums at its timestamp and subtracted `duration` later.
    is_addition = F.col("_delay") == 0
    markers = (
        timeline.rows.withColumn("_moment", epoch_microseconds(timeline.time))
        .withColumn("_delay", explode(lit([0, duration // _TICK])))
        .withColumn("_moment", F.col("_moment") + F.col("_delay"))
    )
    deltas = {
        name: when(is_addition, expr).otherwise(-expr) for name, expr in metrics.items()
    }
    slices = SlicedWindows(markers, timeline.key, ("_moment", timeline.id))
    summed = slices.with_sums_by_value(markers, ties=True, **deltas)
    return summed.filter(is_addition).select(*timeline.rows.columns, *metrics)


def with_recent_totals(
    anchors: Timeline, events: Timeline, duration: timedelta, **metrics: Column
) -> DataFrame:
    """Add each metric's sum over the key's events in [t - `duration`, t], for an anchor at time t.

    Events are added to the running sums and subtracted on expiry, so anchors are shuffled once.
    """
    is_addition = F.col("_delay") == 0
    changes = (
        _event_markers(
            events, anchors.key, {f"_{name}": expr for name, expr in metrics.items()}
        )
        .withColumn("_delay", explode(lit([0, duration // _TICK + 1])))
        .withColumn("_moment", F.col("_moment") + F.col("_delay"))
    )
    markers = _anchor_markers(anchors).unionByName(changes, allowMissingColumns=True)
    values = {name: zeroifnull(f"_{name}") for name in metrics}
    deltas = {
        name: when(is_addition, value).otherwise(-value)
        for name, value in values.items()
    }
    summed = SlicedWindows(
        markers, anchors.key, _MARKER_SORT_COLUMNS
    ).with_running_sums(markers, **deltas)
    return summed.filter("_reads").select(*anchors.rows.columns, *metrics)


def with_span_totals(
    anchors: Timeline, events: Timeline, spans: Mapping[str, Span], **metrics: Column
) -> DataFrame:
    """Add `<metric>_<span>` to each anchor: the metric's sum over its key's events in the span.

    Both inputs are read more than once, so materialize any that is expensive to compute.
    """
    offsets = sorted(
        {bound // _TICK for span in spans.values() for bound in (span.start, span.end)}
    )
    probes = (
        _anchor_markers(anchors)
        .withColumn("_offset", explode(lit(offsets)))
        .withColumn("_moment", F.col("_moment") + F.col("_offset"))
    )
    values = {f"_{name}": expr for name, expr in metrics.items()}
    markers = probes.unionByName(
        _event_markers(events, anchors.key, values), allowMissingColumns=True
    )
    summed = SlicedWindows(
        markers, anchors.key, _MARKER_SORT_COLUMNS
    ).with_running_sums(markers, **{name: zeroifnull(name) for name in values})

    def sum_over_span(name: str, span: Span) -> Column:
        start_sum, end_sum = (
            F.max(when(F.col("_offset") == bound // _TICK, F.col(name)))
            for bound in (span.start, span.end)
        )
        return (end_sum - start_sum).cast(summed.schema[name].dataType)

    totals = [
        sum_over_span(f"_{name}", span).alias(f"{name}_{span_name}")
        for span_name, span in spans.items()
        for name in metrics
    ]
    return summed.filter("_reads").groupBy(*anchors.rows.columns).agg(*totals)


def with_latest_change(
    timeline: Timeline, changes: Timeline, initial: DataFrame, name: str
) -> DataFrame:
    """As-of join the key's latest change at or before each row's timestamp, as the struct `name`.

    Timestamp ties are broken by the largest id. Before the first change, attributes come from the
    key's row in `initial`, with a null time and id. If there is no such row, the struct is null.
    """
    key = timeline.key
    version_columns = (changes.time, changes.id)
    attributes = [
        col
        for col in changes.rows.columns
        if col not in (changes.key, *version_columns)
    ]
    # A null timestamp sorts first, both among the markers and in the running maximum.
    versions = changes.rows.unionByName(
        initial.select(changes.key, *attributes), allowMissingColumns=True
    )
    events = _event_markers(
        replace(changes, rows=versions),
        key,
        {name: struct(*version_columns, *attributes)},
    )
    markers = _anchor_markers(timeline).unionByName(events, allowMissingColumns=True)
    latest = SlicedWindows(markers, key, _MARKER_SORT_COLUMNS).with_running_max(
        markers, name
    )
    return latest.filter("_reads").select(*timeline.rows.columns, name)


def sessionize(
    timeline: Timeline, gap: timedelta, min_rows: int, **metrics: Column
) -> DataFrame:
    """Group each key's rows into sessions in which consecutive rows are less than `gap` apart.

    Returns one row per session of at least `min_rows` rows, with the key, `first_id`, `started_at`,
    `ended_at`, `row_count` and each metric's sum. Sessions are built within each slice, and only
    those at slice boundaries are then merged across slices.
    """
    key = timeline.key
    sum_columns = ["row_count", *metrics]
    sessions = timeline.rows.select(
        key,
        F.col(timeline.id).alias("first_id"),
        F.col(timeline.time).alias("started_at"),
        F.col(timeline.time).alias("ended_at"),
        lit(1).alias("row_count"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    slices = SlicedWindows(sessions, key, ("started_at", "first_id"))
    has_min_rows = F.col("row_count") >= min_rows
    at_boundary = F.col("_at_end") & slices.cuts.is_cut
    partitioned = slices.assign(sessions).repartition(
        slices.cuts.partitions, key, SLICE
    )
    sessions = _merge_partial_sessions(
        partitioned, slices, gap, sum_columns, wanted=has_min_rows | at_boundary
    )
    sessions = sessions.withColumn(SLICE, when(at_boundary, -1).otherwise(F.col(SLICE)))
    return _merge_partial_sessions(
        sessions, slices, gap, sum_columns, wanted=has_min_rows
    ).drop(SLICE, "_at_end")


def _merge_partial_sessions(
    sessions: DataFrame,
    slices: SlicedWindows,
    gap: timedelta,
    sum_columns: list[str],
    wanted: Column,
) -> DataFrame:
    """Merge partial sessions within each slice and keep those matching the `wanted` predicate.

    Sessions with nothing to merge are filtered before the aggregation to save memory.
    """
    window = slices.window
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = {
        "_before": seconds_between(lag("ended_at").over(window), "started_at"),
        "_after": seconds_between("ended_at", lead("started_at").over(window)),
    }
    is_start, is_end = (
        isnull(name) | (F.col(name) >= gap.total_seconds()) for name in gaps
    )
    return (
        sessions.withColumns(gaps)
        .withColumn("_at_end", isnull("_before") | isnull("_after"))
        .filter(~(is_start & is_end) | wanted)
        .withColumn(
            "_run", last(when(is_start, F.col("first_id")), True).over(running_window)
        )
        .groupBy(slices.key, SLICE, F.col("_run").alias("first_id"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in sum_columns),
            bool_or("_at_end").alias("_at_end"),
        )
        .filter(wanted)
    )


def _anchor_markers(timeline: Timeline) -> DataFrame:
    return timeline.rows.select("*", *_marker_sort_keys(timeline, reads=True))


def _event_markers(
    events: Timeline, key: str, values: Mapping[str, Column]
) -> DataFrame:
    aliased = (value.alias(name) for name, value in values.items())
    return events.rows.select(
        F.col(events.key).alias(key), *_marker_sort_keys(events, reads=False), *aliased
    )


def _marker_sort_keys(timeline: Timeline, reads: bool) -> list[Column]:
    sort_keys = (epoch_microseconds(timeline.time), lit(reads), F.col(timeline.id))
    return [value.alias(name) for name, value in zip(_MARKER_SORT_COLUMNS, sort_keys)]
