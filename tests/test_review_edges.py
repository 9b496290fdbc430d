"""Hand-computed test cases for the advanced detectors, risk profiles, audits and graph analyses."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests import handmade
from tests.support import account, alert, assert_same_rows, at, rows_of, txn
from txnwatch.plans import behaviour, dashboard, investigation, quality, trends
from txnwatch.schema import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    ALERTS,
    HIGH_VALUE,
    LATE_NIGHT,
    OUT_OF_STATE,
    RAPID,
    ROUND_AMOUNT,
)

pytestmark = pytest.mark.usefixtures("thin_slices")

DAY = "2025-01-01"


def make_alerts(*txn_ids: int) -> list[dict]:
    return [
        alert(alert_id, txn_id, RAPID, DAY) for alert_id, txn_id in enumerate(txn_ids)
    ]


def make_shared_visits() -> list[dict]:
    """Build merchant visits linking accounts 4-2-3; 5 is a second too late and 6 is not flagged."""
    visits = [(4, "10:00", "A", 1), (2, "10:59:59", "a ", 1), (2, "12:00", "B", 1)]
    visits += [(3, "12:30", "B", 1), (5, "11:00", "A", 1), (6, "10:30", "A", 0)]
    return [
        txn(n, account_id, f"{DAY} {time}", merchant=merchant, is_flagged=flag)
        for n, (account_id, time, merchant, flag) in enumerate(visits)
    ]


def test_prior_history_requires_ten_strictly_earlier_rows(run):
    payments = [txn(n, 1, f"{DAY} 10:0{n}", 4 + 2 * (n % 2)) for n in range(10)]
    payments += [txn(10, 1, f"{DAY} 11:00", "8"), txn(11, 1, f"{DAY} 11:00", "8.01")]
    payments += [
        txn(20 + n, 2, f"{DAY} 10:0{n}", 1 + 999 * (n == 9)) for n in range(10)
    ]
    result = run(behaviour.prior_history_outliers, payments)
    assert rows_of(result, "txn_id", "prior_txns", "prior_mean", "threshold") == [
        (11, 10, 5, 8)
    ]


def test_median_outliers_average_middle_pair_and_require_nonzero_deviation(run):
    amounts = [(1, "1"), (1, "2"), (1, "3"), (1, "4"), (1, "12.39"), (1, "12.40")]
    amounts += [(2, "5"), (2, "5"), (2, "900")]
    payments = [
        txn(n, account_id, DAY, amount)
        for n, (account_id, amount) in enumerate(amounts)
    ]
    assert rows_of(run(behaviour.median_outliers, payments)) == [
        (5, 1, Decimal("12.40"), 3.5, 2)
    ]


def test_clipping_detects_outlier_masked_by_larger_outlier(run):
    payments = [
        txn(n, 1, DAY, amount) for n, amount in enumerate([0] * 16 + [17, 10_000])
    ]
    result = run(behaviour.clipped_outliers, payments)
    masked, larger = sorted(rows_of(result, "txn_id", "round_no", "threshold"))
    assert (masked, larger[:2]) == ((16, 2, 13), (17, 1))


def test_burst_spans_midnight_and_ends_at_six_minute_gap(run):
    times = ["01 23:59", "01 23:59", "02 00:04:59", "02 00:10:59"]
    payments = [
        txn(9 - n, 1, f"2025-01-{time}", n, is_flagged=n)
        for n, time in enumerate(times)
    ]
    assert rows_of(run(behaviour.transaction_bursts, payments)) == [
        (1, 8, at("2025-01-01 23:59"), at("2025-01-02 00:04:59"), 3, 3, 1)
    ]


def test_as_of_city_lookup_is_inclusive_and_breaks_ties_by_latest_update(run):
    updates = [
        {**account(1, city=city), "update_id": n, "changed_at": at(f"{DAY} 12:00")}
        for n, city in enumerate(["Delhi", "Agra"])
    ]
    visits = [
        ("11:59:59", "Pune"),
        ("11:59:59", "Agra"),
        ("12:00", "AGRA"),
        ("12:00", "Pune"),
    ]
    payments = [
        txn(n, 1, f"{DAY} {time}", city=city) for n, (time, city) in enumerate(visits)
    ]
    result = run(
        behaviour.city_mismatches_as_of, payments, tables={ACCOUNT_UPDATES: updates}
    )
    assert sorted(rows_of(result, "txn_id", "home_city", "home_since")) == [
        (1, "Pune", None),
        (3, "Agra", at(f"{DAY} 12:00")),
    ]


def test_detects_non_consecutive_duplicate_charges(run):
    charges = [
        ("00:00", "Tea", 5),
        ("01:00", "Tea", 6),
        ("05:59", "TEA ", 5),
        ("11:59", "Tea", 5),
    ]
    charges += [("20:00", "Tea", 0)] * 2 + [("30:00", None, 5)] * 2
    payments = [
        txn(n, 1, f"{DAY} 10:{time}", amount, merchant=merchant)
        for n, (time, merchant, amount) in enumerate(charges)
    ]
    assert rows_of(run(behaviour.duplicate_charges, payments)) == [
        (2, 0, 1, "tea", 5, 359)
    ]


def test_split_transfer_requires_three_below_limit_whose_sum_reaches_limit(run):
    transfer_amounts = {
        1: [99_998, 1, 1, 0, 100_000],
        2: [99_999, 99_999],
        3: [33_333] * 3,
    }
    payments = [
        txn(10 * account_id + n, account_id, DAY, amount, txn_type="transfer")
        for account_id, amounts in transfer_amounts.items()
        for n, amount in enumerate(amounts)
    ]
    result = run(behaviour.split_transfers, payments)
    assert rows_of(result) == [(1, date(2025, 1, 1), 3, 100_000, 99_998)]


def test_reconciliation_reports_first_matching_issue(run):
    payments = [
        txn(n, 1, DAY, is_flagged=flag) for n, flag in enumerate([1, 1, 1, None, 0])
    ]
    result = run(
        quality.flag_alert_reconciliation, payments, make_alerts(0, 2, 2, 3, 3, 9)
    )
    assert sorted(rows_of(result)) == [
        (1, 1, 0, "flag_without_alert"),
        (2, 1, 2, "several_alerts"),
        (3, None, 2, "alert_without_flag"),
        (9, None, 1, "missing_transaction"),
    ]


def test_latency_percentiles_are_not_interpolated(run):
    times = ["09:59:59", "10:00:00", "10:05:00", "10:05:01"]
    alerts = [alert(n, 1, RAPID, f"{DAY} {time}") for n, time in enumerate(times)]
    result = run(quality.alert_latency, [txn(1, 1, f"{DAY} 10:00")], alerts)
    assert rows_of(result) == [(RAPID, 4, 1, 1, 0, 301, 301, 301)]


def test_risk_profile_avoids_alert_fan_out_and_includes_inactive_accounts(
    spark, handmade_source
):
    rows = rows_of(investigation.account_risk_profile(spark, handmade_source))
    profiles = {account_id: metrics for account_id, *metrics in rows}
    assert profiles[1] == [
        11,
        12_901,
        at("2024-03-01 23:59:59"),
        1,
        11,
        0,
        1,
        2,
        1,
        2,
        HIGH_VALUE,
    ]
    assert profiles[3] == [
        5,
        252.5,
        at("2024-03-02 10:16:59"),
        1,
        5,
        0,
        1,
        2,
        0,
        1,
        RAPID,
    ]
    assert profiles[6] == [0, 0, None, 0, 0, 0, 0, 0, 0, 0, None]


def test_watchlist_keeps_top_three_per_branch_and_counts_each_payment_once(run):
    tables = {ACCOUNTS: [*map(account, range(1, 5)), account(5, branch="main")]}
    payments = [txn(n, n, DAY, amount) for n, amount in enumerate([6, 7, 7, 9, 1], 1)]
    result = run(
        investigation.branch_watchlist, payments, make_alerts(1, 1, 2, 3, 4, 5), tables
    )
    assert sorted(
        rows_of(result, "branch", "branch_rank", "account_id", "alerted_amount")
    ) == [
        ("Main", 1, 4, 9),
        ("Main", 2, 2, 7),
        ("Main", 3, 3, 7),
        ("main", 1, 5, 1),
    ]


def test_merchant_lift_ignores_payments_without_merchant(run):
    visits = [
        (1, "Tea", 1),
        (2, " TEA", None),
        (1, "Téa", 0),
        (1, "Téa", 0),
        (1, " ", 1),
    ]
    payments = [
        txn(n, account_id, DAY, merchant=merchant, is_flagged=flag)
        for n, (account_id, merchant, flag) in enumerate(visits)
    ]
    assert sorted(rows_of(run(investigation.merchant_risk, payments))) == [
        ("tea", 2, 2, 1, 2, 1, 0.5, 2),
        ("téa", 2, 2, 0, 1, 0, 0, 0),
    ]


def test_cube_counts_distinct_accounts_in_each_subtotal(run):
    payments = [txn(1, 1, "2025-01-31", 2, is_flagged=1), txn(2, 1, "2025-02-01", 3)]
    payments.append(txn(3, 9, DAY))
    months = [(date(2025, 1, 1), 1, 2, 1), (date(2025, 2, 1), 1, 3, 0), (None, 2, 5, 1)]
    expected = [
        (
            4 * (not acct_type) + 2 * (not txn_type) + (not month[0]),
            acct_type,
            txn_type,
            *month,
            1,
        )
        for acct_type in ("Savings", None)
        for txn_type in ("ATM", None)
        for month in months
    ]
    assert_same_rows(rows_of(run(trends.volume_cube, payments)), expected)


def test_backtest_counts_hits_flags_and_exclusive_hits(spark, handmade_source):
    expected = [
        (HIGH_VALUE, 1, 1, 0, 1.0, 1 / 3),
        (RAPID, 5, 0, 4, 0.0, 0.0),
        (OUT_OF_STATE, 2, 1, 0, 0.5, 1 / 3),
        (LATE_NIGHT, 2, 2, 1, 1.0, 2 / 3),
        (ROUND_AMOUNT, 2, 2, 0, 1.0, 2 / 3),
        ("Any", 8, 3, 5, 3 / 8, 1.0),
    ]
    assert_same_rows(rows_of(quality.rule_backtest(spark, handmade_source)), expected)


def test_threshold_sweep_includes_settings_without_hits(spark, handmade_source):
    rows = sorted(rows_of(quality.rule_threshold_sweep(spark, handmade_source)))
    assert [row[2:] for row in rows] == [
        *[(2, 2, 1), (1, 1, 1), (0, 0, 0), (0, 0, 0)],
        *[(2, 1, 2), (2, 1, 2), (2, 1, 2), (0, 0, 0)],
        *[(3, 3, 0), (5, 3, 0), (6, 3, 0), (6, 3, 0)],
        *[(2, 2, 2)] * 4,
    ]


def test_label_audit_returns_each_verdict(run):
    labels = [
        (304, RAPID),
        (304, HIGH_VALUE),
        (305, RAPID),
        (303, RAPID.lower()),
        (999, RAPID),
    ]
    alerts = [alert(n, txn_id, rule, DAY) for n, (txn_id, rule) in enumerate(labels)]
    result = run(
        quality.alert_label_audit, [], tables={**handmade.tables(), ALERTS: alerts}
    )
    assert rows_of(result.orderBy("alert_id"), "rules_hit", "verdict") == [
        ([OUT_OF_STATE, RAPID], "confirmed"),
        ([OUT_OF_STATE, RAPID], "other_rule"),
        ([], "no_rule"),
        ([RAPID], "not_checkable"),
    ]


def test_fraud_ring_requires_flags_at_same_merchant_in_same_clock_hour(run):
    result = run(investigation.fraud_rings, make_shared_visits())
    assert sorted(rows_of(result)) == [(2, 2, 3), (3, 2, 3), (4, 2, 3)]


def test_hops_start_only_from_recent_alerts(run):
    alerts = [
        alert(1, 0, RAPID, "2025-12-01"),
        alert(2, 3, RAPID, "2025-11-30 23:59:59"),
    ]
    result = run(investigation.hops_from_alerted_accounts, make_shared_visits(), alerts)
    assert sorted(rows_of(result)) == [(2, 1, 4), (3, 2, 4), (4, 0, 4)]


def test_risk_propagates_through_shared_merchant_weighted_by_visits(run):
    visits = [(1, "A", 1), *[(2, "a", None)] * 3, (3, "B", 0), (4, None, 1)]
    payments = [
        txn(n, account_id, DAY, merchant=merchant, is_flagged=flag)
        for n, (account_id, merchant, flag) in enumerate(visits)
    ]
    result = run(investigation.risk_propagation, payments)
    assert sorted(rows_of(result)) == [(1, 1, 0.625), (2, 0, 0.125), (3, 0, 0)]


def test_dashboard_bar_charts_and_detail_table(spark, handmade_source):
    assert rows_of(dashboard.flagged_by_account_type(spark, handmade_source)) == [
        ("Savings", 16, 1),
        ("Checking", 10, 0),
        ("Current", 4, 2),
        ("Money Market", 2, 0),
    ]
    labels = HIGH_VALUE, LATE_NIGHT, OUT_OF_STATE, RAPID
    assert rows_of(dashboard.alerts_by_rule(spark, handmade_source)) == [
        (x, 1) for x in labels
    ]
    assert rows_of(dashboard.high_frequency_detail(spark, handmade_source)) == [
        (1, "Holder 1", "Savings", date(2024, 3, 1), 11, 1)
    ]
