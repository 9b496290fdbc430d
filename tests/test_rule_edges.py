"""Hand-computed test cases for rule boundary conditions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import account, at, ids_of, rows_of, txn, write_source, write_table
from txnwatch.analytics.rules import Rules
from txnwatch.plans import dashboard, reports, worklists
from txnwatch.schema import ACCOUNTS, PAYMENT_ATTEMPTS, TRANSACTIONS

pytestmark = pytest.mark.usefixtures("thin_slices")


def test_volume_rounds_half_up_and_omits_inactive_account_types(spark, handmade_source):
    assert rows_of(reports.volume_by_account_type(spark, handmade_source)) == [
        ("Savings", 16, Decimal("13153.50"), Decimal("822.09"), 1),
        ("Checking", 10, Decimal("200.00"), Decimal("20.00"), 0),
        ("Current", 4, Decimal("460001.50"), Decimal("115000.38"), 2),
        ("Money Market", 2, Decimal("2.01"), Decimal("1.01"), 0),
    ]


def test_mean_just_under_half_a_cent_is_not_double_rounded(spark, tmp_path):
    rows = [txn(i, 1, "2025-01-01", "100" if i == 0 else "0") for i in range(20_001)]
    source = write_source(tmp_path, {ACCOUNTS: [account(1)], TRANSACTIONS: rows})
    assert rows_of(reports.volume_by_account_type(spark, source), "avg_amount") == [
        (0,)
    ]


def test_high_frequency_requires_more_than_ten_daily_transactions(
    spark, handmade_source
):
    result = reports.high_frequency_accounts(spark, handmade_source)
    assert rows_of(result) == [(1, "Holder 1", date(2024, 3, 1), 11)]


def test_outliers_strictly_exceed_three_population_stddevs(spark, handmade_source):
    assert rows_of(reports.amount_outliers(spark, handmade_source)) == [
        (111, 1, "Holder 1", Decimal("10000.00"), Decimal("1172.82"), 9704.26, 1)
    ]


def test_rapid_gap_uses_whole_minutes_and_spans_midnight(spark, handmade_source):
    rapid = rows_of(
        reports.rapid_transactions(spark, handmade_source), "txn_id", "mins_since_last"
    )
    assert rapid == [(302, 0), (403, 0), (502, 0), (303, 5), (304, 5)]


def test_city_comparison_ignores_case_and_accents_but_not_whitespace(
    spark, handmade_source
):
    assert ids_of(reports.city_mismatches(spark, handmade_source)) == [111, 304]


def test_late_night_window_ends_before_4am(spark, handmade_source):
    assert ids_of(worklists.late_night_transfers(spark, handmade_source)) == [401, 402]


def test_late_night_window_can_span_midnight(spark, handmade_source):
    rules = Rules(large_amount=10_000, night_start_hour=23, night_end_hour=1)
    assert ids_of(worklists.late_night_transfers(spark, handmade_source, rules)) == [
        111,
        401,
    ]


def test_round_amounts_are_exact_multiples(spark, handmade_source):
    assert ids_of(worklists.round_amounts(spark, handmade_source)) == [111, 402]


def test_one_transaction_can_hit_several_rules(spark, handmade_source):
    hits = ids_of(worklists.rule_hits(spark, handmade_source))
    assert hits == [111, 111, 111, 302, 303, 304, 304, 401, 402, 402, 403, 502]


def test_failed_attempts_use_attempt_time_and_fifteen_minute_lookback(spark, tmp_path):
    log = [
        ("10:00", "declined"),
        ("10:14", "Timeout "),
        ("10:14", "approved"),
        ("10:14", None),
    ]
    attempts = [
        txn(
            0,
            1,
            None,
            "70",
            attempt_id=n,
            attempted_at=at(f"2025-01-01 {time}"),
            status=status,
        )
        for n, (time, status) in enumerate(log)
    ]
    times = ["10:13:59", "10:14", "10:15", "10:15:01", "10:28"]
    payments = [txn(n, 1, f"2025-01-01 {time}") for n, time in enumerate(times)]
    source = write_source(
        tmp_path, {TRANSACTIONS: payments, PAYMENT_ATTEMPTS: attempts * 2}
    )

    result = worklists.multiple_failed_attempts(spark, source)
    actual = rows_of(result, "txn_id", "failed_attempts", "failed_amount", "evidence")
    assert sorted(actual) == [(1, 2, 140, "log"), (2, 2, 140, "log")]


def test_only_exact_retries_count_as_failures_without_attempt_log(spark, tmp_path):
    purchases = [(1, "00", "40"), (1, "01", "350"), (1, "02", "75")]
    retries = [(2, "00", "90"), (2, "01", "90"), (2, "02", "90")]
    slow_retries = [(3, "00", "90"), (3, "14", "90"), (3, "28", "90")]
    payments = [
        txn(n, account_id, f"2025-01-01 10:{minute}", amount, merchant="Gems")
        for n, (account_id, minute, amount) in enumerate(
            purchases + retries + slow_retries
        )
    ]
    write_table(tmp_path / "bank_transactions.parquet", TRANSACTIONS, payments)

    result = worklists.multiple_failed_attempts(spark, tmp_path)
    actual = rows_of(result, "txn_id", "failed_attempts", "failed_amount", "evidence")
    assert actual == [(5, 2, 180, "retries")]


def test_kpi_summary_for_all_accounts_and_inactive_account_type(spark, handmade_source):
    kpis = {
        row[0]: row[1:]
        for row in rows_of(dashboard.kpi_summary(spark, handmade_source))
    }
    assert kpis["All"][:5] == (32, Decimal("0.47"), 3, Decimal("9.38"), 4)
    assert kpis["All"][5:] == ("32", "₹0.47M", "3", "9.38%", "4")
    assert kpis["Fixed Deposit"] == (0, None, None, None, 4, "0", None, None, None, "4")


def test_daily_trend_starts_at_midnight_ninety_days_ago(spark, handmade_source):
    assert rows_of(
        dashboard.daily_trend(spark, handmade_source, today=date(2024, 3, 3))
    ) == [
        (date(2023, 12, 4), 1, 0),
        (date(2024, 3, 1), 21, 1),
        (date(2024, 3, 2), 5, 0),
        (date(2024, 3, 3), 4, 2),
    ]


def test_recent_alerts_use_alerts_not_flags_and_compare_cities_exactly(
    spark, handmade_source
):
    recent = dashboard.recent_alerts(spark, handmade_source)
    assert rows_of(recent, "txn_id", "amount", "txn_date", "city_flag") == [
        (401, "₹120,000.50", at("2024-03-03 00:00:00"), "✅ Same"),
        (302, "₹50.50", at("2024-03-02 10:00:00"), "🚨 Mismatch"),
        (111, "₹10,000.00", at("2024-03-01 23:59:59"), "🚨 Mismatch"),
        (111, "₹10,000.00", at("2024-03-01 23:59:59"), "🚨 Mismatch"),
    ]


def test_null_flag_counts_as_clean(spark, handmade_source):
    assert sorted(rows_of(dashboard.flag_split(spark, handmade_source))) == [
        ("Clean", 29, Decimal("90.63")),
        ("Flagged", 3, Decimal("9.38")),
    ]
