"""Streaming reconciliation that checks every flagged transaction is alerted on time.

All flagged transactions and alerts seen so far are stored, and each batch is joined to the stored
rows in its ID range. Either side can therefore arrive first, with no limit on lateness.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from txnwatch.analytics.alerts import ALERT_DEADLINE_SECONDS
from txnwatch.functions.clock import seconds_between, add_interval
from txnwatch.functions.figures import is_flagged
from txnwatch.operators.joins import batch_range_filter, lookup, anti_join
from txnwatch.schema import ALERTS, TIMESTAMP_NTZ, TRANSACTIONS, Table
from txnwatch.sources.store import Changes, Store
from txnwatch.streaming.feeds import Feed
from txnwatch.streaming.sink import Materializer, run_stream

TIMELY_ALERTS = Table.of(
    "timely_alerts",
    txn_id="bigint",
    alert_id="bigint",
    account_id="bigint",
    delay_seconds="bigint",
)

# Transactions that had no timely alert when their grace period expired.
OVERDUE = Table.of("overdue_transactions", txn_id="bigint", account_id="bigint")

_FLAGGED_TXNS = Table.of(
    "matching_flagged", txn_id="bigint", account_id="bigint", txn_date=TIMESTAMP_NTZ
)
_RAISED_ALERTS = Table.of(
    "matching_raised", txn_id="bigint", alert_id="bigint", flagged_at=TIMESTAMP_NTZ
)
_PENDING_TXNS = _FLAGGED_TXNS.extended("matching_waiting")

# Maximum event time seen on either feed.
_EVENT_CLOCK = Table.of("matching_clock", reached=TIMESTAMP_NTZ)

_MIN_ALERT_DELAY = timedelta(seconds=1)
_DEADLINE = timedelta(seconds=ALERT_DEADLINE_SECONDS)


def stream_alert_matching(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: str | None = None,
    every: str | None = None,
    grace_minutes: int = 10,
) -> DataFrame:
    """Join flagged transactions to their timely alerts; overdue ones get a null `alert_id`.

    A transaction is overdue when a replay ends, or once event time on either feed is
    `grace_minutes` past its deadline, so a stalled alert feed is detected. An alert that was raised
    on time but arrives late clears the overdue status.
    """
    store = Store(spark, target)
    input_feed = Feed(store, "matching", source, feed)
    transactions = input_feed.open(
        TRANSACTIONS,
        *_FLAGGED_TXNS.columns,
        "is_flagged",
        order="txn_date",
        needed=is_flagged(),
    )
    alerts = input_feed.open(ALERTS, *_RAISED_ALERTS.columns, order="flagged_at")
    events = transactions.unionByName(alerts, allowMissingColumns=True)
    process_batch = partial(
        _match_alerts, store, _DEADLINE + timedelta(minutes=grace_minutes)
    )
    run_stream(
        events, input_feed, process_batch, every, replaced=(_PENDING_TXNS, _EVENT_CLOCK)
    )

    if input_feed.is_replay and not (pending_df := store.read(_PENDING_TXNS)).isEmpty():
        store.commit(
            append={OVERDUE: pending_df},
            replace={_PENDING_TXNS: _PENDING_TXNS.no_rows(spark)},
        )
    timely_df = store.read(TIMELY_ALERTS)
    overdue_df = anti_join(store.read(OVERDUE), timely_df, "txn_id")
    return timely_df.unionByName(overdue_df, allowMissingColumns=True)


def _match_alerts(
    store: Store, patience: timedelta, events: DataFrame, keep: Materializer
) -> Changes:
    events = keep(events)
    is_alert = isnotnull("alert_id")
    new_rows = {
        _FLAGGED_TXNS: events.filter(is_flagged()),
        _RAISED_ALERTS: events.filter(is_alert),
    }
    in_batch_range = batch_range_filter(
        events.filter(is_flagged() | is_alert), "txn_id"
    )

    def union_with_stored(table: Table, is_new_col: str) -> DataFrame:
        stored_df = (
            store.read(table).filter(in_batch_range).withColumn(is_new_col, lit(False))
        )
        return stored_df.unionByName(
            table.conform(new_rows[table]).withColumn(is_new_col, lit(True))
        )

    join_inputs = union_with_stored(_RAISED_ALERTS, "new_alert"), union_with_stored(
        _FLAGGED_TXNS, "new_txn"
    )
    earliest = add_interval("txn_date", _MIN_ALERT_DELAY)
    latest = add_interval("txn_date", _DEADLINE)
    timely_df = keep(
        lookup(*join_inputs, "txn_id", "alert_id", "inner")
        .filter(
            expr("new_alert OR new_txn") & col("flagged_at").between(earliest, latest)
        )
        .withColumn("delay_seconds", seconds_between("txn_date", "flagged_at"))
    )

    event_times = events.selectExpr("coalesce(txn_date, flagged_at) AS reached").union(
        store.read(_EVENT_CLOCK)
    )
    max_event_time = keep(event_times.agg(F.max("reached").alias("reached")))
    unmatched_df = store.read(_PENDING_TXNS).unionByName(
        _FLAGGED_TXNS.conform(new_rows[_FLAGGED_TXNS])
    )
    unmatched_df = anti_join(unmatched_df, timely_df, "txn_id")
    is_overdue = add_interval("txn_date", patience) < max_event_time.scalar()
    return {
        **new_rows,
        TIMELY_ALERTS: timely_df,
        OVERDUE: unmatched_df.filter(is_overdue),
        _PENDING_TXNS: unmatched_df.filter(~is_overdue),
        _EVENT_CLOCK: max_event_time,
    }
