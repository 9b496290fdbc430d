from __future__ import annotations

from pyspark.sql.functions import lit

from tests.support import rows_of
from txnwatch.llm import linking


def test_verifies_pairs_in_bounded_batches_without_dropping_any(spark, monkeypatch):
    monkeypatch.setattr(linking, "PASS_PAIRS", 130)
    nodes = spark.range(30).selectExpr(
        "0 AS bucket", "id node", "0 AS sketch", "id % 7 AS content"
    )
    pair_counts = []

    def verify(pairs):
        pair_counts.append(pairs.count())
        return pairs.filter("low_content = high_content")

    groups = linking.verified_groups(
        nodes.drop("content"), nodes, lambda *_: lit(True), verify
    )
    assert dict(rows_of(groups, "node", "component")) == {n: n % 7 for n in range(30)}
    # The six pairs among 7, 14, 21 and 28 are skipped because the leader already connects them.
    assert sum(pair_counts) == 30 * 29 // 2 - 6 and max(pair_counts) < 170


def test_joins_content_to_both_sides_of_pairs_with_few_shuffles(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    nodes = spark.range(9).selectExpr(
        "0 AS bucket", "id node", "0 AS sketch", "-id AS content"
    )
    shuffles = []

    def verify(pairs):
        shuffles.append(
            pairs._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        return pairs.filter("low_content = -low AND high_content = -high")

    groups = linking.verified_groups(
        nodes.drop("content"), nodes, lambda *_: lit(True), verify
    )
    assert dict(rows_of(groups, "node", "component")) == dict.fromkeys(range(9), 0)
    assert max(shuffles) <= 8
