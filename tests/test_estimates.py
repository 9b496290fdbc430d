"""Check that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import rows_of, run_duckdb
from txnwatch.analytics.estimates import amount_quantiles, heavy_hitter_merchants
from txnwatch.operators.numbering import mark_exact_sample
from txnwatch.plans import quality, trends


def test_active_account_estimates_are_within_five_percent(spark, source):
    txns_by_day = defaultdict(list)
    statement = (
        "SELECT txn_date::DATE AS day, account_id, is_flagged FROM bank_transactions"
    )
    for day, account_id, flag in rows_of(run_duckdb(source, statement)):
        txns_by_day[day].append((account_id, flag))

    estimates = rows_of(trends.approx_active_accounts(spark, source))

    assert sorted(row[0] for row in estimates) == sorted(txns_by_day)
    for day, txn_count, *approx_counts in estimates:
        window = [
            row
            for lag in range(91)
            for row in txns_by_day.get(day - timedelta(lag), [])
        ]
        groups = (txns_by_day[day], window, [row for row in window if row[1] == 1])
        assert txn_count == len(txns_by_day[day])
        for approx_count, rows in zip(approx_counts, groups, strict=True):
            exact_count = len({account_id for account_id, _ in rows})
            assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_quantiles_are_input_values_within_rank_tolerance(spark, source):
    statement = """
        SELECT account_type, txn_type, list(amount ORDER BY amount)
        FROM bank_transactions JOIN accounts USING (account_id) GROUP BY ALL
    """
    amounts_by_group = {
        row[:2]: row[2] for row in rows_of(run_duckdb(source, statement))
    }

    estimates = rows_of(trends.approx_amount_quantiles(spark, source))

    assert sorted(row[:2] for row in estimates) == sorted(amounts_by_group)
    for account_type, txn_type, txn_count, max_amount, *quantiles in estimates:
        amounts = amounts_by_group[account_type, txn_type]
        assert (txn_count, max_amount) == (len(amounts), amounts[-1])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.001 * txn_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= probability * txn_count <= max_rank + tolerance
            )


def test_quantiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    row_count = 1_000_000
    transactions = spark.range(1, row_count + 1, numPartitions=24).selectExpr(
        "id AS txn_id",
        "0L AS account_id",
        "'ATM' AS txn_type",
        "id::decimal(15,2) AS amount",
    )
    accounts = spark.range(1).selectExpr(
        "id AS account_id", "'Savings' AS account_type"
    )
    [quantiles] = rows_of(amount_quantiles(transactions, accounts), "p50", "p90", "p99")
    for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
        assert abs(float(value) - probability * row_count) <= 0.001 * row_count


def test_finds_heavy_hitters_regardless_of_partition_distribution(spark):
    expr = "CASE WHEN id < 100 THEN 'early' WHEN id % 199 = 100 THEN 'spread' ELSE string(id) END"
    transactions = spark.range(0, 20_000, numPartitions=7).selectExpr(
        f"{expr} AS merchant"
    )
    expected = [("early", 100, 20_000), ("spread", 100, 20_000)]
    assert sorted(rows_of(heavy_hitter_merchants(transactions))) == expected


def test_five_percent_sample_is_exact_overall_and_approximate_per_account(
    spark, source
):
    sample = quality.flag_exact_sample(spark, source).toArrow().to_pandas()
    transactions = run_duckdb(
        source, "SELECT txn_id, account_id FROM bank_transactions"
    )

    assert sorted(zip(sample.txn_id, sample.account_id)) == sorted(
        rows_of(transactions)
    )
    assert sample.picked.sum() == len(sample) // 20
    for _, is_sampled in sample.groupby("account_id").picked:
        assert abs(is_sampled.sum() - len(is_sampled) / 20) <= 1.5 * math.sqrt(
            len(is_sampled)
        )


@pytest.mark.parametrize(("rate", "size"), [(0, 0), (0.001, 0), (0.29, 29), (1, 100)])
def test_sample_is_exact_and_independent_of_partitioning(spark, rate, size):
    def collect_sample(df) -> list[tuple]:
        return sorted(rows_of(mark_exact_sample(df, "id", rate).where("picked")))

    ascending_sample = collect_sample(spark.range(0, 100, numPartitions=1))
    assert len(ascending_sample) == size
    assert collect_sample(spark.range(99, -1, -1, numPartitions=7)) == ascending_sample


@pytest.mark.parametrize(
    "query",
    [
        trends.approx_active_accounts,
        trends.approx_amount_quantiles,
        trends.approx_heavy_merchants,
        quality.flag_exact_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, query):
    assert rows_of(query(spark, empty_source)) == []
