"""Check that the physical plans scale to large, skewed tables."""

from __future__ import annotations

import os
import re
from datetime import date

import pytest

from tests.support import account, rows_of, txn, write_source
from txnwatch import presets
from txnwatch.analytics import detectors
from txnwatch.cli import get_commands
from txnwatch.jobs.setup import setup_bank_database
from txnwatch.operators.joins import join_aggregate
from txnwatch.plans import dashboard, reports, worklists
from txnwatch.schema import ACCOUNTS, TRANSACTIONS
from txnwatch.sources.database import read_table

COMMANDS = get_commands()
CORE_QUERIES = [
    name
    for name, query in COMMANDS.items()
    if query.__module__ in (reports.__name__, dashboard.__name__, worklists.__name__)
]


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables by disabling auto-broadcast and lowering the skew threshold to 2 KB."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_no_python_udfs_or_cartesian_products(spark, typical_source, plan_of, name):
    plan = plan_of(COMMANDS[name](spark, typical_source))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "high_frequency_accounts",
        "amount_outliers",
        "rapid_transactions",
        "recent_alerts",
    ],
)
def test_top_n_reports_avoid_global_sort(spark, typical_source, plan_of, name):
    plan = plan_of(COMMANDS[name](spark, typical_source))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_branch_watchlist_applies_group_limit_before_shuffle(
    spark, typical_source, plan_of
):
    plan = plan_of(COMMANDS["branch_watchlist"](spark, typical_source))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, typical_source, plan_of
):
    volume_plan = plan_of(reports.volume_by_account_type(spark, typical_source))
    assert (
        "struct<account_id:bigint,amount:decimal(15,2),is_flagged:tinyint>"
        in volume_plan
    )
    transfers_plan = plan_of(worklists.late_night_transfers(spark, typical_source))
    assert "GreaterThanOrEqual(amount,100000.00)" in transfers_plan


def test_trend_prunes_old_partitions(spark, handmade_source, tmp_path, plan_of):
    setup_bank_database(spark, handmade_source, tmp_path)
    plan = plan_of(
        dashboard.daily_trend_filtered(spark, tmp_path, "Savings", date(2024, 5, 31))
    )
    assert re.search(r"PartitionFilters: \[[^]]*txn_day#\d+ >= 2024-03-02", plan)


def test_filtered_trend_pushes_down_date_filter_and_aggregates_before_join(
    spark, typical_source, plan_of, as_if_large, monkeypatch
):
    monkeypatch.delattr("txnwatch.operators.cuts._sample_points")
    plan = plan_of(presets.daily_trend_filtered(spark, typical_source))
    (scan,) = (line for line in plan.splitlines() if "bank_transactions" in line)
    assert "GreaterThanOrEqual(txn_date,2025-10-02" in scan
    assert re.search(
        r"SortMergeJoin.*HashAggregate.*bank_transactions", plan, re.DOTALL
    )


def test_outliers_use_broadcast_join_without_shuffle_for_few_accounts(
    spark, tmp_path, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    columns = (
        "id AS txn_id",
        "id % 50 AS account_id",
        "cast(hash(id) AS decimal(15, 2)) AS amount",
    )
    spark.range(300_000).selectExpr(*columns).write.parquet(str(tmp_path / "many"))
    plan = plan_of(
        detectors.amount_outliers(spark.read.parquet(str(tmp_path / "many")))
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_monitoring_writes_full_table_once(spark, handmade_source, writes):
    COMMANDS["detect_flag_and_alert"](spark, handmade_source)
    (path,) = (
        path for path, _, columns in writes if {"txn_id", "amount"} <= set(columns)
    )
    assert path.endswith("replace=bank_transactions")


@pytest.mark.parametrize(
    ("hit", "shuffles"), [({"amount": "1000"}, 1), ({"city": "Agra"}, 2)]
)
def test_monitoring_avoids_rejoining_rule_hits(
    spark, tmp_path, configure, writes, hit, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    transactions = [
        txn(1, 1, "2025-01-01", **hit),
        txn(2, 1, "2025-02-01", is_flagged=None),
    ]
    source = write_source(
        tmp_path, {ACCOUNTS: [account(1)], TRANSACTIONS: transactions}
    )

    COMMANDS["detect_flag_and_alert"](spark, source, source)
    assert sum("lag(txn_date" in plan for _, plan, _ in writes) == shuffles
    COMMANDS["detect_flag_and_alert"](spark, source, source)

    (plan,) = (
        plan for path, plan, _ in writes if path.endswith("replace=bank_transactions")
    )
    assert "hashpartitioning(txn_id" not in plan
    stored_txns = read_table(spark, source, TRANSACTIONS)
    assert stored_txns.columns == TRANSACTIONS.columns
    assert dict(rows_of(stored_txns, "txn_id", "is_flagged")) == {1: 1, 2: None}


@pytest.mark.parametrize("name", ["risk_propagation", "hops_from_alerted_accounts"])
def test_graph_iterations_avoid_reshuffling_edges_and_delete_intermediate_output(
    spark, awkward_source, configure, thin_slices, writes, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    COMMANDS[name](spark, awkward_source)

    plans = [plan for _, plan, _ in writes if "InMemoryTableScan" in plan]
    reshuffle_pattern = r"Exchange.*\n(.*(Filter|Project).*\n)*.*InMemoryTableScan"
    assert len(plans) >= 10 and not any(
        re.search(reshuffle_pattern, plan) for plan in plans
    )
    assert [path for path, _, _ in writes if os.path.exists(path)] == [writes[-1][0]]


def test_large_top_n_avoids_single_partition_per_account(
    spark, typical_source, plan_of
):
    outliers = reports.amount_outliers(spark, typical_source, limit=5_000)
    assert re.search(
        r"Exchange hashpartitioning\(account_id#\d+L, _w", plan_of(outliers)
    )
    assert outliers.take(20) == reports.amount_outliers(spark, typical_source).collect()


def test_all_five_rules_share_one_transaction_shuffle(
    spark, typical_source, plan_of, as_if_large
):
    plan = plan_of(worklists.rule_hits(spark, typical_source))
    slice_shuffles = re.findall(
        r"Exchange hashpartitioning\(account_id#\d+L, _slice", plan
    )
    # Transactions and per-account stats each shuffle by slice; building the stats takes two more.
    assert (len(slice_shuffles), plan.count("Exchange")) == (2, 4)


@pytest.mark.parametrize(
    "name",
    [
        "amount_outliers",
        "amount_outliers_all",
        "city_mismatches_all",
        "median_outliers",
        "approx_amount_quantiles",
    ],
)
def test_accounts_too_large_to_broadcast_join_by_slice(
    spark, typical_source, plan_of, as_if_large, name
):
    plan = plan_of(COMMANDS[name](spark, typical_source))
    assert re.search(r"SortMergeJoin \[account_id#\d+L, _slice", plan)


def test_aqe_splits_skewed_partitions_in_aggregate_join(spark, plan_of, as_if_large):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined = join_aggregate(df, df.groupBy("key").count(), "key")
    assert joined.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined)
