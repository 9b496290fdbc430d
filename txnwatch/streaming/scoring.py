"""Streaming rules that score each transaction independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.analytics.detectors import TXN_SUMMARY_COLUMNS
from txnwatch.analytics.rules import (
    DEFAULT_RULES,
    Rules,
    amount_profiles,
    home_cities,
    stateless_rules,
    explode_rule_hits,
)
from txnwatch.operators.joins import filter_new_rows, with_account
from txnwatch.schema import (
    ACCOUNTS,
    TIMESTAMP_NTZ,
    MONEY,
    TRANSACTIONS,
    TXN_INTAKE,
    UNCHECKED_MONEY,
    Table,
)
from txnwatch.sources.database import read_table
from txnwatch.sources.store import Changes, Store
from txnwatch.streaming.feeds import Feed
from txnwatch.streaming.sink import Materializer, run_stream

RULE_ALERTS = Table.of(
    "rule_alerts",
    txn_id="bigint",
    rule_triggered="string",
    account_id="bigint",
    txn_date=TIMESTAMP_NTZ,
    amount=MONEY,
)
ACCOUNT_THRESHOLDS = Table.of(
    "account_thresholds", account_id="bigint", history_txns="bigint", threshold="double"
)
INTAKE_OUTLIERS = Table.of(
    "arrived_outliers",
    intake_id="bigint",
    account_id="bigint",
    amount=UNCHECKED_MONEY,
    history_txns="bigint",
    threshold="double",
)


def stream_rule_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: str | None = None,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Alert on incoming transactions that match the city, night-transfer or round-amount rules."""
    store = Store(spark, target)
    account_cities = home_cities(read_table(spark, source, ACCOUNTS))

    def process_batch(batch_df: DataFrame, _: Materializer) -> Changes:
        enriched_df = with_account(batch_df, account_cities, "left")
        return {
            RULE_ALERTS: explode_rule_hits(
                enriched_df, stateless_rules(rules), *TXN_SUMMARY_COLUMNS
            )
        }

    input_feed = Feed(store, "rule_alerts", source, feed)
    transactions = input_feed.open(
        TRANSACTIONS, *TXN_SUMMARY_COLUMNS, "txn_type", "city"
    )
    run_stream(transactions, input_feed, process_batch, every)
    return store.read(RULE_ALERTS)


def stream_outlier_scoring(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: str | None = None,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report incoming amounts above the high-value threshold derived from the account's history.

    Thresholds are stored on the first run and stay fixed, even across restarts.
    """
    store = Store(spark, target)
    if not store.parts(ACCOUNT_THRESHOLDS.name):
        history = read_table(spark, source, TRANSACTIONS)
        store.commit(replace={ACCOUNT_THRESHOLDS: amount_profiles(history, rules)})
    thresholds = store.read(ACCOUNT_THRESHOLDS)

    def process_batch(batch_df: DataFrame, cache: Materializer) -> Changes:
        outliers = with_account(batch_df, thresholds, row_id="intake_id").filter(
            "amount > threshold"
        )
        outliers = cache(outliers.distinct())
        stored_outliers = store.read(INTAKE_OUTLIERS)
        return {
            INTAKE_OUTLIERS: filter_new_rows(outliers, stored_outliers, "intake_id")
        }

    input_feed = Feed(store, "outlier_scoring", source, feed)
    amounts = input_feed.open(TXN_INTAKE, "intake_id", "account_id", "amount")
    run_stream(amounts, input_feed, process_batch, every)
    return store.read(INTAKE_OUTLIERS)
