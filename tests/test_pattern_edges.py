"""Hand-computed edge cases for temporal patterns, alert reports and account statements."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import alert, at, rows_of, txn
from txnwatch.plans import behaviour, investigation, reports, trends, worklists
from txnwatch.schema import RAPID

pytestmark = pytest.mark.usefixtures("thin_slices")


def test_alert_summary_counts_alerts_and_rounds_away_from_zero(run):
    txns = [txn(1, 1, "2025-01-01", "10"), txn(2, 1, "2025-01-01", "-10.01")]
    orphan_txn = txn(3, 9, "2025-01-01")
    rule_hits = [(1, "b"), (1, "b"), (1, "a"), (2, "a"), (2, "B"), (3, "a"), (4, "a")]
    alerts = [
        alert(n, txn_id, rule, "2025-01-02")
        for n, (txn_id, rule) in enumerate(rule_hits)
    ]
    assert rows_of(run(reports.alert_summary, [*txns, orphan_txn], alerts)) == [
        ("a", "Savings", 2, Decimal("-0.01"), Decimal("-0.01")),
        ("b", "Savings", 2, Decimal("20.00"), Decimal("10.00")),
        ("B", "Savings", 1, Decimal("-10.01"), Decimal("-10.01")),
    ]


def test_velocity_includes_ties_and_excludes_24_hour_boundary(run):
    txns = [txn(0, 1, "2025-01-01 12:00", "100")]
    txns += [txn(n, 1, "2025-01-01 23:00") for n in range(1, 10)]
    txns += [txn(10, 1, "2025-01-02 11:59:59", "-5")]
    txns += [txn(n, 1, "2025-01-02 12:00") for n in (11, 12)] + [
        txn(13, 1, "2025-01-02 23:00")
    ]
    actual = rows_of(
        run(behaviour.rolling_velocity, txns), "txn_id", "txns_24h", "amount_24h"
    )
    assert sorted(actual) == [(10, 11, 104), (11, 12, 6), (12, 12, 6)]


def test_city_hops_are_within_one_hour_and_ignore_case_and_accents(run):
    visits = [("10:00", "Agra"), ("10:01", "ÁGRA"), ("11:01", "Agra "), ("11:01", "")]
    visits.append(("12:01:01", "Pune"))
    txns = [
        txn(n, 1, f"2025-01-01 {time}", city=city)
        for n, (time, city) in enumerate(visits)
    ]
    actual = rows_of(
        run(behaviour.city_hops, txns), "txn_id", "prev_city", "seconds_apart"
    )
    assert sorted(actual) == [(2, "ÁGRA", 3600), (3, "Agra ", 0)]


def test_pass_through_requires_ninety_percent_outflow_within_24_hours(run):
    txns = [
        txn(1, 1, "2025-01-01 10:00", "100000", txn_type="deposit"),
        txn(2, 1, "2025-01-01 10:00", "100000.02", txn_type="Deposit"),
        txn(3, 1, "2025-01-01 10:00", "99999.99", txn_type="Deposit"),
        txn(4, 1, "2025-01-01 10:00", "500"),
        txn(5, 1, "2025-01-01 11:00", "-500"),
        txn(6, 1, "2025-01-01 11:00", "500", txn_type="POS Purchase"),
        txn(7, 1, "2025-01-01 12:00", "50000", txn_type="TRANSFER"),
        txn(8, 1, "2025-01-02 10:00", "40000", txn_type="Withdrawal"),
        txn(9, 1, "2025-01-02 10:00:01", "500"),
    ]
    result = run(behaviour.pass_through_funds, txns)
    assert rows_of(result, "txn_id", "outflows", "outflow_amount") == [(1, 2, 90_000)]


def test_reactivation_requires_ninety_dormant_days_and_aggregates_first_week(run):
    txns = [
        txn(1, 1, "2025-01-01 12:00"),
        txn(2, 1, "2025-04-01 12:00", "10"),
        txn(3, 1, "2025-04-01 12:00", "20", is_flagged=1),
        txn(4, 1, "2025-04-08 11:59:59", "40", is_flagged=None),
        txn(5, 1, "2025-04-08 12:00", "80", is_flagged=1),
        txn(6, 1, "2025-07-07 11:59:59"),
    ]
    result = run(behaviour.dormant_reactivations, txns)
    assert rows_of(result) == [(2, 1, at("2025-04-01 12:00"), 90, 3, 70, 1)]


def test_unusual_merchant_requires_twenty_prior_transactions_at_other_merchants(run):
    visits = [("Tea", "1")] * 18 + [
        (" TEA", "1"),
        (None, "1"),
        ("  ", "10000"),
        ("Early", "10000"),
    ]
    visits += [
        ("Téa", "10000"),
        ("téa ", "10000"),
        ("Small", "9999.99"),
        ("Small", "10000"),
    ]
    txns = [
        txn(n, 1, "2025-01-01", amount, merchant=name)
        for n, (name, amount) in enumerate(visits)
    ]
    result = run(worklists.unusual_merchants, txns)
    assert rows_of(result) == [(22, 1, at("2025-01-01"), 10_000, "téa", 20, 2)]


def test_alert_context_covers_24_hours_each_side_and_thirty_day_alert_lookback(run):
    txn_times = [
        "01 11:59:59",
        "01 12:00",
        "02 12:00",
        "02 12:00",
        "03 12:00",
        "03 12:00:01",
    ]
    txns = [txn(n, 1, f"2025-01-{time}", 2**n) for n, time in enumerate(txn_times)]
    alert_times = ["01-02 11:59:59", "01-02 12:00", "02-01 12:00", "02-01 12:00"]
    alerts = [
        alert(n, 2, RAPID, f"2025-{flagged_at}")
        for n, flagged_at in enumerate(alert_times)
    ]
    result = run(
        investigation.alert_context, txns, [*alerts, alert(9, 99, RAPID, "2025-01-09")]
    )
    assert sorted(rows_of(result)) == [
        (n, 2, 1, 1, 2, 1, 16, prior_alerts)
        for n, prior_alerts in enumerate([0, 1, 1, 1])
    ]


def test_spike_requires_four_weeks_of_history_and_three_flags(run):
    flags_by_day = {"01-01": 1, "01-28": 6, "01-29": 4, "06-01": 2, "09-01": 3}
    days = [day for day, count in flags_by_day.items() for _ in range(count)]
    txns = [txn(n, 1, f"2025-{day}", is_flagged=1) for n, day in enumerate(days)]
    threshold = 0.25 + 3 * (37 / 28 - 0.25**2) ** 0.5
    assert sorted(rows_of(run(trends.flag_spikes, txns))) == [
        ("Savings", date(2025, 1, 29), 4, 0.25, round(threshold, 6)),
        ("Savings", date(2025, 9, 1), 3, 0, 0),
    ]


def test_alert_case_ends_after_24_hour_gap(run):
    alert_times = ["2025-01-01 12:00", "2025-01-02 11:59:59", "2025-01-03 11:59:59"]
    alerts = [
        alert(9 - n, 1, RAPID, flagged_at) for n, flagged_at in enumerate(alert_times)
    ]
    result = run(investigation.alert_cases, [txn(1, 1, "2025-01-01", "5")], alerts)
    first, second, third = map(at, alert_times)
    assert sorted(rows_of(result)) == [
        (7, 1, third, third, 1, 5),
        (9, 1, first, second, 2, 10),
    ]


def test_statement_balances_derive_from_final_balance_including_post_dated_rows(run):
    txns = [
        txn(1, 1, "2019-12-31", "7"),
        txn(3, 1, "2020-01-10", "100", txn_type="DÉPOSIT"),
        txn(2, 1, "2020-01-10", "80"),
        txn(4, 1, "2020-01-31 23:59:59", "-5", txn_type="Deposit "),
        txn(5, 1, "2030-01-01", "30"),
    ]
    month_range = {"first_month": date(2019, 11, 1), "last_month": date(2020, 2, 29)}
    assert sorted(
        rows_of(run(investigation.monthly_statements, txns, **month_range))
    ) == [
        (1, date(2020, 1, 1), 3, 100, 75, 5, -75, 30),
        (1, date(2020, 2, 1), 0, 0, 0, 30, 30, 30),
    ]
