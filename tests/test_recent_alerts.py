"""Tests that recent alerts are found at any age without joining the full transaction history."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest

from tests.support import alert, at, rows_of, txn
from txnwatch.jobs.scheduled import scheduled_load_and_publish
from txnwatch.plans import dashboard
from txnwatch.sources.store import Store

COUNT = 5_000
TIMES = [at("2025-01-01") + timedelta(hours=n) for n in range(COUNT)]


@pytest.fixture
def recent(run, configure):
    """Query recent alerts when only the oldest transactions have an alert or a known account."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def get_recent_alerts(alerted: int = COUNT, known: int = COUNT):
        times = [at("2025-01-01") + timedelta(hours=n) for n in range(COUNT)]
        transactions = [
            txn(n, 1 if n < known else 2, time) for n, time in enumerate(times)
        ]
        alerts = [alert(n, n, "Rule", times[n]) for n in range(alerted)]
        return run(dashboard.recent_alerts, transactions, alerts)

    return get_recent_alerts


def test_old_transactions_are_not_joined(recent, writes):
    result = recent()
    assert rows_of(result, "txn_id") == [(COUNT - n,) for n in range(1, 11)]
    assert not any("bank_transactions" in path for path in result.inputFiles())
    assert writes and all(" >= 2025-0" in plan for _, plan, _ in writes)


@pytest.mark.parametrize("only_oldest", ["alerted", "known"])
def test_lookback_expands_to_full_history_when_needed(recent, only_oldest):
    assert rows_of(recent(**{only_oldest: 12}), "txn_id") == [
        (n,) for n in range(11, 1, -1)
    ]


@pytest.fixture
def published(spark, run, configure, tmp_path):
    """Run the scheduled job and return its recent alerts and trend, each in stored order."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2_000)

    def publish(transactions: list[dict], alerted_ids, today: date = TIMES[-1].date()):
        alerts = [alert(n, n, "Rule", TIMES[0]) for n in alerted_ids]
        run(
            scheduled_load_and_publish,
            transactions,
            alerts,
            target=tmp_path / "out",
            today=today,
        )
        store = Store(spark, tmp_path / "out")
        recent, trend = (
            spark.read.parquet(store.folder(name)) for name in ("recent", "trend")
        )
        return [txn_id for (txn_id,) in rows_of(recent, "txn_id")], rows_of(
            trend, "day", "total"
        )

    return publish


def make_hourly_transactions() -> list[dict]:
    return [txn(n, 1, time) for n, time in enumerate(TIMES)]


def test_dashboard_scans_only_last_days_of_trend(spark, published, writes, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "sample", lambda *_, **__: pytest.fail("sampled")
    )
    recent, trend = published(make_hourly_transactions(), range(COUNT))

    assert recent == list(range(COUNT - 1, COUNT - 11, -1))
    days = [TIMES[-1].date() - timedelta(n) for n in range(90, -1, -1)]
    assert trend == list(zip(days, [24] * 90 + [COUNT % 24]))
    (search_plan,) = (
        plan for _, plan, _ in writes if "GreaterThanOrEqual(txn_id" in plan
    )
    scans = re.findall(r"PushedFilters: \[[^]]*]", search_plan)
    assert len(scans) > 1 and all(
        "GreaterThanOrEqual(txn_id,4944)" in scan for scan in scans
    )


def test_dashboard_does_not_assume_ids_are_chronological(published):
    reversed_txns = [txn(n, 1, time) for n, time in enumerate(reversed(TIMES))]
    assert published(reversed_txns, range(COUNT))[0] == list(range(10))


@pytest.mark.parametrize("today", [TIMES[-1].date(), date(2030, 1, 1)])
def test_dashboard_finds_alerts_older_than_trend_window(published, today):
    assert published(make_hourly_transactions(), range(12), today)[0] == list(
        range(11, 1, -1)
    )


def test_high_volume_last_day_is_not_joined_in_full(published, writes):
    times = [TIMES[-1] + timedelta(seconds=n) for n in range(COUNT)]
    recent, _ = published(
        [txn(n, 1, time) for n, time in enumerate(times)], range(COUNT)
    )

    assert recent == list(range(COUNT - 1, COUNT - 11, -1))
    assert not any(f" >= {TIMES[-1].date()} 00:00:00" in plan for _, plan, _ in writes)


def test_dashboard_keeps_duplicates_and_skips_null_id_timestamp_or_account(published):
    *older, third, second, newest = make_hourly_transactions()
    edge_cases = [
        {**third, "txn_date": None},
        {**second, "account_id": None},
        newest,
        newest,
    ]
    recent, _ = published(
        [*older, *edge_cases, txn(None, 1, "2026-01-01")], range(COUNT)
    )
    assert recent == [COUNT - 1, COUNT - 1, *range(COUNT - 4, COUNT - 12, -1)]
