"""Running aggregates that incorporate late-arriving transactions, with no limit on lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, window

from txnwatch.analytics.reports import daily_sums_by_type
from txnwatch.functions.figures import is_flagged, money_total
from txnwatch.functions.text import has_merchant, merchant_key
from txnwatch.operators.joins import batch_range_filter
from txnwatch.operators.merging import merge_totals
from txnwatch.schema import ACCOUNTS, TIMESTAMP_NTZ, MONEY_TOTAL, TRANSACTIONS, Table
from txnwatch.sources.database import read_table
from txnwatch.sources.store import Changes, Store
from txnwatch.streaming.feeds import Feed
from txnwatch.streaming.sink import Materializer, run_stream

LIVE_METRICS = Table.of(
    "live_figures",
    day="date",
    account_type="string",
    total="bigint",
    total_amount=MONEY_TOTAL,
    flagged="bigint",
).keyed_by("day", "account_type")

MERCHANT_SURGES = Table.of(
    "merchant_surges",
    merchant_key="string",
    window_start=TIMESTAMP_NTZ,
    flagged="bigint",
    flagged_amount=MONEY_TOTAL,
).keyed_by("merchant_key", "window_start")


def stream_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain metrics per day and account type by merging each batch into the stored totals."""
    store = Store(spark, target)
    accounts = read_table(spark, source, ACCOUNTS)
    input_feed = Feed(store, "dashboard", source, feed)
    transactions = input_feed.open(
        TRANSACTIONS, "account_id", "txn_date", "amount", "is_flagged"
    )
    measures = {
        "total": lit(1),
        "total_amount": col("amount"),
        "flagged": col("is_flagged"),
    }

    def process_batch(batch_df: DataFrame, cache: Materializer) -> Changes:
        batch_metrics = cache(daily_sums_by_type(batch_df, accounts, **measures))
        stored_metrics = store.read(LIVE_METRICS).filter(
            batch_range_filter(batch_metrics, "day")
        )
        return {LIVE_METRICS: merge_totals(LIVE_METRICS, stored_metrics, batch_metrics)}

    run_stream(transactions, input_feed, process_batch, every)
    return store.read(LIVE_METRICS)


def stream_merchant_surges(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: str | None = None,
    every: str | None = None,
    min_flagged: int = 3,
) -> DataFrame:
    """Track the windows in which a merchant has at least `min_flagged` flagged transactions.

    Windows span 24 hours and slide every 6 hours. There is no watermark, so the on-disk state grows
    without bound.
    """
    store = Store(spark, target)
    input_feed = Feed(store, "surges", source, feed)
    predicate = is_flagged() & has_merchant()
    surges = (
        input_feed.open(
            TRANSACTIONS,
            "merchant",
            "txn_date",
            "amount",
            "is_flagged",
            needed=predicate,
        )
        .filter(predicate)
        .select(merchant_key(), "txn_date", "amount")
        .groupBy("merchant_key", window("txn_date", "24 hours", "6 hours"))
        .agg(count("*").alias("flagged"), money_total("amount").alias("flagged_amount"))
        .filter(col("flagged") >= min_flagged)
        .withColumn("window_start", col("window.start"))
    )
    run_stream(
        surges,
        input_feed,
        lambda batch_df, _: {MERCHANT_SURGES: batch_df},
        every,
        "update",
    )
    return store.read(MERCHANT_SURGES)
