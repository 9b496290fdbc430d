"""Tests that streaming output is unaffected by restarts, micro-batch boundaries and live feeds."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pytest

from tests import handmade
from tests.support import (
    alert,
    assert_matches_sql,
    assert_same_rows,
    at,
    ids_of,
    rows_of,
    txn,
    write_source,
    write_table,
)
from tests.test_messages import expected_ingest
from txnwatch import crosscheck
from txnwatch.jobs.alerting import flag_transactions
from txnwatch.jobs.loading import load_transactions
from txnwatch.jobs.setup import setup_bank_database
from txnwatch.schema import ALERTS, RAPID, TRANSACTIONS, TXN_INTAKE
from txnwatch.sources.messages import MESSAGE_QUARANTINE
from txnwatch.sources.store import Store
from txnwatch.streaming import feeds, ingest, matching, pace, scoring, sink, totals

SQL = crosscheck.load_statements()


@pytest.fixture
def with_two_stops(configure, stopped):
    """Run a stream in five micro-batches, interrupting it before a commit and just after one."""
    configure(feeds.REPLAY_BATCHES_SETTING, 5)
    configure("spark.sql.shuffle.partitions", 2)

    def run_with_restarts(stream):
        stopped(stream, commits=2)
        stopped(stream, commits=1, just_after=True)
        return stream()

    return run_with_restarts


@pytest.mark.parametrize(
    "job",
    [
        scoring.stream_rule_alerts,
        scoring.stream_outlier_scoring,
        pace.stream_high_frequency,
        pace.stream_rapid_transactions,
        totals.stream_dashboard,
        totals.stream_merchant_surges,
        matching.stream_alert_matching,
    ],
)
def test_stream_is_exactly_once_across_restarts(
    spark, awkward_source, tmp_path, with_two_stops, job
):
    stream = partial(job, spark, awkward_source, tmp_path)
    assert_matches_sql(with_two_stops(stream), awkward_source, SQL[job.__name__])
    assert_matches_sql(stream(), awkward_source, SQL[job.__name__])


def test_ingest_is_exactly_once_across_restarts(
    spark, awkward_source, tmp_path, with_two_stops
):
    result = with_two_stops(
        partial(ingest.stream_ingest_messages, spark, awkward_source, tmp_path)
    )

    accepted, rejected = expected_ingest(awkward_source)
    assert_same_rows(rows_of(result), accepted)
    quarantine = Store(spark, tmp_path).read(MESSAGE_QUARANTINE)
    assert_same_rows(rows_of(quarantine, "delivery_id", "body"), rejected)


def test_incomplete_and_very_late_rows_are_quarantined(spark, awkward_source, tmp_path):
    pace.stream_high_frequency(spark, awkward_source, tmp_path)
    timely_sql = SQL["timely_intake"]
    rejected_sql = (
        f"SELECT DISTINCT * FROM txn_intake ANTI JOIN ({timely_sql}) USING (intake_id)"
    )
    quarantine = (
        Store(spark, tmp_path)
        .read(pace.quarantine_table("high_frequency"))
        .drop("reason")
    )
    assert assert_matches_sql(quarantine, awkward_source, rejected_sql) > 0


@pytest.mark.parametrize("in_many_files", [False, True])
def test_replay_processes_each_row_once_as_source_grows(spark, tmp_path, in_many_files):
    intake = [txn(0, 1, "2024-03-01", intake_id=1, received_at=at("2026-01-01"))]
    source = write_source(tmp_path / "one", {**handmade.tables(), TXN_INTAKE: intake})
    if in_many_files:
        setup_bank_database(spark, source, source := tmp_path / "many")

    def stream_and_count() -> int:
        metrics = totals.stream_dashboard(spark, source, tmp_path / "live")
        return sum(total for (total,) in rows_of(metrics, "total"))

    assert stream_and_count() == 32
    assert len(list((tmp_path / "live").glob("commit=*"))) == 3
    load_transactions(spark, source, source, inbox=tmp_path / "one")
    assert stream_and_count() == 33
    flag_transactions(spark, source, source)
    assert stream_and_count() == 33


@pytest.mark.parametrize(
    "job",
    [
        pace.stream_high_frequency,
        pace.stream_rapid_transactions,
        totals.stream_dashboard,
        matching.stream_alert_matching,
    ],
)
def test_compaction_preserves_results(
    spark, awkward_source, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(sink, "_MOST_FOLDERS", 2)
    assert_matches_sql(
        job(spark, awkward_source, tmp_path), awkward_source, SQL[job.__name__]
    )
    assert (tmp_path / "commit=00000004").exists()


@pytest.mark.parametrize("most_folders", [2, 25])
def test_late_file_is_counted_before_and_after_compaction(
    spark, empty_source, tmp_path, monkeypatch, most_folders
):
    monkeypatch.setattr(sink, "_MOST_FOLDERS", most_folders)
    feed = tmp_path / "feed"
    for batch, (day, ids) in enumerate(
        [("01-10", [1]), ("03-20", [2]), ("01-10", [1, 3])]
    ):
        rows = [
            txn(0, 1, f"2026-{day}", intake_id=n, received_at=at(f"2026-{day}"))
            for n in ids
        ]
        write_table(feed / "txn_intake" / f"{batch}.parquet", TXN_INTAKE, rows)
        result = pace.stream_high_frequency(
            spark, empty_source, tmp_path, feed, more_than=1
        )

    assert rows_of(result, "txn_day", "txns_that_day") == [(date(2026, 1, 10), 2)]
    assert (
        Store(spark, tmp_path).read(pace.quarantine_table("high_frequency")).isEmpty()
    )


def test_stream_with_trigger_interval_processes_new_files(
    spark, handmade_source, tmp_path
):
    feed = tmp_path / "feed"
    store = Store(spark, tmp_path)
    (feed / TRANSACTIONS.name).mkdir(parents=True)
    stream = partial(
        scoring.stream_rule_alerts, spark, handmade_source, tmp_path, feed, "1 second"
    )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream)
        for batch in range(2):
            write_table(
                tmp_path / "next", TRANSACTIONS, [txn(batch, 1, "2026-01-05", "5000")]
            )
            (tmp_path / "next").rename(feed / TRANSACTIONS.name / f"{batch}.parquet")
            while store.progress("rule_alerts") < batch and not future.done():
                time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert ids_of(future.result()) == [0, 1]


def test_out_of_order_event_marks_previously_received_event_as_rapid(
    spark, empty_source, tmp_path
):
    def process_event(intake_id: int, event_time: str) -> list[int]:
        row = txn(
            0,
            1,
            event_time,
            intake_id=intake_id,
            received_at=at(f"2026-01-0{intake_id}"),
        )
        write_table(
            tmp_path / "feed" / "txn_intake" / f"{intake_id}.parquet", TXN_INTAKE, [row]
        )
        result = pace.stream_rapid_transactions(
            spark, empty_source, tmp_path, tmp_path / "feed"
        )
        return ids_of(result, "intake_id")

    assert process_event(1, "2025-12-31 10:07:00") == []
    assert process_event(2, "2025-12-31 10:01:01") == [1]
    assert process_event(3, "2025-12-31 10:00:00") == [1, 2]


def test_matching_handles_idle_alert_feed_and_late_rows(spark, empty_source, tmp_path):
    def run_batch(
        transactions: list[dict], alerts: list[dict]
    ) -> dict[int, int | None]:
        for table, rows in ((TRANSACTIONS, transactions), (ALERTS, alerts)):
            write_table(
                tmp_path / "feed" / table.name / f"{time.time_ns()}.parquet",
                table,
                rows,
            )
        result = matching.stream_alert_matching(
            spark, empty_source, tmp_path, tmp_path / "feed"
        )
        pairs = rows_of(result, "txn_id", "alert_id")
        assert len(pairs) == len(dict(pairs))
        return dict(pairs)

    initial_txns = [
        txn(txn_id, 1, "2026-01-05 09:00", is_flagged=1) for txn_id in (1, 2)
    ]
    initial_alerts = [
        alert(7, 1, RAPID, "2026-01-05 09:01"),
        alert(8, 4, RAPID, "2026-01-01 00:05"),
    ]
    assert run_batch(initial_txns, initial_alerts) == {1: 7}
    assert run_batch([txn(3, 1, "2026-01-05 09:16")], []) == {1: 7, 2: None}
    late_txns = [txn(txn_id, 1, "2026-01-01", is_flagged=1) for txn_id in (4, 5)]
    assert run_batch(late_txns, []) == {1: 7, 2: None, 4: 8, 5: None}
    assert run_batch([], [alert(9, 2, RAPID, "2026-01-05 09:05")]) == {
        1: 7,
        2: 9,
        4: 8,
        5: None,
    }
