"""Tests that salted joins match unsalted joins and mitigate key skew with AQE disabled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import rows_of
from txnwatch.operators.graphs import connected_components_from_edges
from txnwatch.operators.salting import salted_join, with_leader
from txnwatch.sources.scratch import IntermediateTables

ROWS, PARTITIONS = 9_000, 16


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where key 0 has a third of the rows and every other key has one row."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", PARTITIONS)
    ids = spark.range(0, ROWS, numPartitions=PARTITIONS)
    return ids.selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def max_partition_rows(df) -> int:
    return (
        df.select(spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
    )


def test_with_leader_distributes_hot_key_across_partitions(skewed):
    result = with_leader(skewed, "key", "id", F.max("id"))
    expected = [
        (n, None, None) if n % 3 else (n, ROWS - 3, ROWS // 3) for n in range(ROWS)
    ]
    assert sorted(rows_of(result, "id", "leader", "group_size")) == expected
    assert max_partition_rows(result) < 2 * ROWS / PARTITIONS


def test_salted_join_matches_unsalted_join(spark, skewed):
    right = spark.range(0, ROWS, 2).selectExpr("id AS key", "-id AS value")
    joined = salted_join(skewed, right, "key", spread_by="id")
    columns = ("id", "key", "value")
    assert sorted(rows_of(joined, *columns)) == sorted(
        rows_of(skewed.join(right, "key"), *columns)
    )
    assert max_partition_rows(joined) < 2 * ROWS / PARTITIONS


def test_giant_component_stays_distributed_in_every_iteration(skewed, monkeypatch):
    max_partition_sizes = []
    materialize = IntermediateTables.materialize

    def materialize_spy(self, df, **options):
        max_partition_sizes.append(max_partition_rows(df))
        return materialize(self, df, **options)

    monkeypatch.setattr(IntermediateTables, "materialize", materialize_spy)
    two_hub_edges = skewed.selectExpr(f"stack(2, -1L, id, id, {ROWS}L) AS (low, high)")
    components = connected_components_from_edges(two_hub_edges)
    assert rows_of(components.groupBy("component").count()) == [(-1, ROWS + 2)]
    assert len(max_partition_sizes) > 1 and max(max_partition_sizes) < ROWS / 3
