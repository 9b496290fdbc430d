"""Tests that running the six reports together shares transaction scans without changing results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import account, alert, at, rows_of, txn, write_source
from txnwatch.jobs.publishing import run_reports
from txnwatch.plans import reports
from txnwatch.schema import ACCOUNTS, ALERTS, TRANSACTIONS
from txnwatch.sources.store import Store

ACCOUNT_IDS = range(1, 501)

STANDALONE_REPORTS = {
    "volume": reports.volume_by_account_type,
    "outliers": reports.amount_outliers,
    "city_mismatch": reports.city_mismatches,
}


def make_account_histories(
    away=ACCOUNT_IDS, peak=lambda acct_id: 1_000 + acct_id
) -> list[dict]:
    """Build eleven small home-city payments followed by one large payment for each account."""
    rows = []
    for acct_id in ACCOUNT_IDS:
        times = [at("2025-01-01") + timedelta(days) for days in range(12)]
        rows += [
            txn(100 * acct_id + n, acct_id, time) for n, time in enumerate(times[:-1])
        ]
        city = "Agra" if acct_id in away else "Pune"
        rows.append(
            txn(100 * acct_id + 99, acct_id, times[-1], peak(acct_id), city=city)
        )
    return rows


def make_edge_case_rows() -> list[dict]:
    """Build large payments that are duplicated or have one null column."""
    rows = [txn(n, 490 + n, "2025-02-01", 9_000, city="Agra") for n in range(7)]
    null_columns = ("txn_id", "account_id", "txn_date", "amount", "city", "is_flagged")
    return [
        *({**row, name: None} for row, name in zip(rows, null_columns)),
        rows[-1],
        rows[-1],
    ]


CASES = {
    "tied amounts": lambda: (
        make_account_histories(peak=lambda acct_id: 1_000 + acct_id // 60),
        ACCOUNT_IDS,
    ),
    "only small amounts away": lambda: (
        make_account_histories(away=range(490)[::10]),
        ACCOUNT_IDS,
    ),
    "largest without an account": lambda: (make_account_histories(), ACCOUNT_IDS[:485]),
    "nulls and repeats": lambda: (
        make_account_histories() + make_edge_case_rows(),
        [*ACCOUNT_IDS, 500, None],
    ),
    "no amounts": lambda: (
        [{**txn(1, 1, "2025-01-01", city="Agra"), "amount": None}],
        ACCOUNT_IDS,
    ),
    "no transactions": lambda: ([], ACCOUNT_IDS),
}


@pytest.fixture
def bank(tmp_path, configure):
    """Write a source whose accounts table is treated as too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2_000)

    def make_source(transactions: list[dict], account_ids=ACCOUNT_IDS) -> str:
        tables = {
            ACCOUNTS: [account(acct_id) for acct_id in account_ids],
            TRANSACTIONS: transactions,
            ALERTS: [alert(1, 199, "Rule", "2025-01-12")],
        }
        return write_source(tmp_path / "bank", tables)

    return make_source


def test_three_reports_share_two_scans_and_join_only_large_amounts(spark, bank, writes):
    digest = run_reports(spark, bank(make_account_histories()))

    scans = {path: plan for path, plan, _ in writes if "bank_transactions" in plan}
    reports_with_own_scan = {
        path.rpartition("replace=")[2] for path in scans if "replace=" in path
    }
    shared_scans = [plan for path, plan in scans.items() if "replace=" not in path]
    assert reports_with_own_scan == {"high_frequency", "rapid", "alerts"}
    assert len(shared_scans) == 2 and not any("Join" in plan for plan in shared_scans)
    for name in ("outliers", "city_mismatch"):
        actual = rows_of(
            digest.filter(f"report = '{name}'").orderBy("row_no"), "txn_id"
        )
        assert actual == [(100 * acct_id + 99,) for acct_id in range(500, 480, -1)]


@pytest.mark.parametrize("case", CASES)
def test_published_report_matches_standalone_report(spark, bank, tmp_path, case):
    source = bank(*CASES[case]())
    run_reports(spark, source, tmp_path / "reports")

    for name, report in STANDALONE_REPORTS.items():
        published = spark.read.parquet(Store(spark, tmp_path / "reports").folder(name))
        standalone = report(spark, source)
        assert published.dtypes == standalone.dtypes
        assert rows_of(published) == rows_of(standalone)
