"""Compare the sliced and iterative operators with row-by-row reference implementations."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import assert_matches_sql, rows_of
from txnwatch import crosscheck
from txnwatch.analytics.outliers import clipped_outliers
from txnwatch.operators import cuts, graphs, quantiles, timelines
from txnwatch.operators.cuts import SLICE, SLICE_ROWS_SETTING
from txnwatch.operators.numbering import assign_ids
from txnwatch.operators.slices import SlicedWindows
from txnwatch.schema import TRANSACTIONS
from txnwatch.sources.database import read_table

# Use low-cardinality keys and values so that ties are common and often cross a slice boundary.
TABLES = st.lists(
    st.tuples(
        st.sampled_from(["busy", "busy", "busy", "it's \\ ${odd}", ""]),
        st.integers(-3, 8),
    ),
    min_size=25,
    max_size=80,
).map(lambda rows: [(key, value, row_id) for row_id, (key, value) in enumerate(rows)])

property_test_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def make_df(spark, rows: list[tuple], *columns: str):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns))


def make_timeline(spark, rows: list[tuple]) -> timelines.Timeline:
    """Build a timeline, treating each value as a signed offset in seconds from the Unix epoch."""
    events = [
        (key, datetime(1970, 1, 1) + timedelta(seconds=value), i)
        for key, value, i in rows
    ]
    return timelines.Timeline(
        make_df(spark, events, "key", "time", "id"), "key", "time", "id"
    )


def expected_range_sums(
    rows: list[tuple], lower: float, upper: float
) -> dict[int, int]:
    """For each row, sum the IDs of same-key rows with values in [value + lower, value + upper]."""
    return {
        row_id: sum(i for k, v, i in rows if k == key and lower <= v - value <= upper)
        for key, value, row_id in rows
    }


@property_test_settings
@given(TABLES)
def test_lag_and_rank(spark, thin_slices, rows):
    df = make_df(spark, rows, "key", "value", "id")
    windows = SlicedWindows(df, "key", ("value", "id"))
    result = windows.with_rank(windows.with_previous(df, "id"), lit(1))

    expected = []
    for key in {row[0] for row in rows}:
        ids = [row_id for k, _, row_id in sorted(rows) if k == key]
        expected += zip(
            ids, [None, *ids], range(1, len(ids) + 1), [len(ids)] * len(ids)
        )
    assert sorted(rows_of(result, "id", "prev_id", "rank", "last_rank")) == sorted(
        expected
    )


@property_test_settings
@given(TABLES)
def test_prior_and_trailing_totals(spark, thin_slices, rows):
    timeline = make_timeline(spark, rows)
    prior = timelines.with_prior_totals(timeline, total=col("id")).fillna(0)
    trailing = timelines.with_trailing_totals(
        timeline, timedelta(seconds=3), total=col("id")
    )
    assert dict(rows_of(prior, "id", "total")) == expected_range_sums(
        rows, -math.inf, -1
    )
    assert dict(rows_of(trailing, "id", "total")) == expected_range_sums(rows, -2, 0)


@property_test_settings
@given(TABLES)
def test_span_totals(spark, thin_slices, rows):
    timeline = make_timeline(spark, rows)
    duration = timedelta(seconds=2)
    spans = {
        "before": timelines.Span.before(duration),
        "after": timelines.Span.after(duration),
    }
    result = timelines.with_span_totals(
        timeline, timeline, spans, ids=col("id")
    ).toArrow()
    assert dict(rows_of(result, "id", "ids_before")) == expected_range_sums(
        rows, -2, -1
    )
    assert dict(rows_of(result, "id", "ids_after")) == expected_range_sums(rows, 1, 2)


@property_test_settings
@given(TABLES)
def test_sessionize(spark, thin_slices, rows):
    sessions = timelines.sessionize(
        make_timeline(spark, rows), timedelta(seconds=2), min_rows=2
    )

    session_sizes, previous = Counter(), (None, 0)
    for key, value, row_id in sorted(rows):
        if key != previous[0] or value - previous[1] >= 2:
            first_id = row_id
        session_sizes[first_id] += 1
        previous = (key, value)
    expected = sorted(
        (first_id, size) for first_id, size in session_sizes.items() if size >= 2
    )
    assert sorted(rows_of(sessions, "first_id", "row_count")) == expected


@property_test_settings
@given(TABLES)
def test_medians_and_percentiles(spark, thin_slices, rows):
    df = make_df(spark, rows, "key", "number", "id")
    counts = quantiles.value_counts(df, "key", col("number"))
    result = quantiles.group_with_ranks(counts, "key").agg(
        quantiles.median(), quantiles.percentile(90)
    )
    for key, median, p90 in rows_of(result):
        values = sorted(value for k, value, _ in rows if k == key)
        assert median == statistics.median(values)
        assert p90 == values[math.ceil(90 * len(values) / 100) - 1]


@property_test_settings
@given(TABLES)
def test_assigns_consecutive_ids_from_start_value(spark, thin_slices, rows):
    df = make_df(spark, rows, "key", "value", "id")
    result = assign_ids(df, "new_id", ("key", "value", "id"), start=2**40)
    expected = {row[2]: new_id for new_id, row in enumerate(sorted(rows), start=2**40)}
    assert dict(rows_of(result, "id", "new_id")) == expected


def test_skewed_key_with_tied_timestamps_is_split_across_slices(spark):
    key_expr = "if(id % 3 = 0, -1, id % 1000) AS key"
    df = spark.range(90_000).selectExpr(key_expr, "7 AS time", "id")
    sizes = (
        SlicedWindows(df, "key", ("time", "id"))
        .assign(df)
        .groupBy("key", SLICE)
        .count()
    )
    assert max(rows_of(sizes, "count")) < (90_000 / 12,)


def test_planning_scales_to_max_slice_boundaries(spark, configure):
    configure(SLICE_ROWS_SETTING, 1)
    df = spark.range(20_000)
    assert assign_ids(df, "new_id", ["id"], start=0).filter("id <> new_id").count() == 0


def test_slices_stay_balanced_when_boundary_count_is_capped(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(cuts, "MAX_CUTS", 200)
    configure(cuts.SLICE_ROWS_SETTING, 10)
    df = spark.range(90_000).selectExpr("id", "id % 1 AS key")
    sizes = SlicedWindows(df, "key", ["id"]).assign(df).groupBy(cuts.SLICE).count()
    slice_count, max_size = sizes.selectExpr("count(*)", "max(count)").first()
    assert slice_count <= 200 and max_size < 2_000


def test_connected_components_handle_long_chain_and_large_group(spark):
    chain = Random(5).sample(range(1_000), 100)
    memberships = [
        (node, edge) for edge, pair in enumerate(zip(chain, chain[1:])) for node in pair
    ]
    memberships += [(node, -1) for node in range(5_000, 25_000)] + [(30_000, -2)] * 2

    components = graphs.connected_components(
        make_df(spark, memberships, "node", "group")
    )

    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(
        range(5_000, 25_000), 5_000
    )
    assert sorted(rows_of(components)) == sorted(expected.items())


def test_shortest_distances_break_ties_by_lowest_source_id(spark):
    groups = [(9, 20), (20, 21), (21, 22, 23), (22, 4), (23, 24), (50, 51)]
    memberships = [
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    ]
    sources = make_df(spark, [(9,), (4,), (4,), (70,)], "node")

    distances = graphs.shortest_distances(
        make_df(spark, memberships, "node", "group"), sources
    )

    assert {node: rest for node, *rest in rows_of(distances)} == {
        4: [0, 4],
        9: [0, 9],
        70: [0, 70],
        20: [1, 9],
        22: [1, 4],
        21: [2, 4],
        23: [2, 4],
        24: [3, 4],
    }


def test_clipping_is_independent_of_chunk_size(spark, awkward_source):
    result = clipped_outliers(
        read_table(spark, awkward_source, TRANSACTIONS), chunk_rows=4
    )
    assert_matches_sql(
        result, awkward_source, crosscheck.load_statements()["clipped_outliers"]
    )
