"""Streaming ingestion of transactions from JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, when

from txnwatch.operators.joins import filter_new_rows, with_account
from txnwatch.schema import ACCOUNTS, TXN_MESSAGES, Table
from txnwatch.sources.database import read_table
from txnwatch.sources.messages import (
    MESSAGE_QUARANTINE,
    OK,
    TXN_DETAILS,
    parse_messages,
)
from txnwatch.sources.store import Changes, Store
from txnwatch.streaming.feeds import Feed
from txnwatch.streaming.sink import Materializer, run_stream

INGESTED = Table.of(
    "ingested_messages", message_id="bigint", delivery_id="bigint", **TXN_DETAILS
)


def stream_ingest_messages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Store the first valid delivery of each message and quarantine the invalid deliveries.

    Messages are deduplicated against the target table, so redeliveries are dropped however late.
    """
    store = Store(spark, target)
    accounts = read_table(spark, source, ACCOUNTS).select(
        "account_id", lit(True).alias("known")
    )
    is_valid = col("status") == OK
    status = when(is_valid & isnull("known"), "unknown_account").otherwise(
        col("status")
    )

    def process_batch(batch_df: DataFrame, cache: Materializer) -> Changes:
        batch_df = with_account(batch_df, accounts, "left", row_id="delivery_id")
        parsed_df = cache(parse_messages(batch_df).withColumn("status", status))
        new_df = filter_new_rows(
            parsed_df.filter(is_valid), store.read(INGESTED), "message_id"
        )
        deduped_df = new_df.groupBy("message_id").agg(
            F.min("delivery_id").alias("delivery_id"),
            min_by("txn", "delivery_id").alias("txn"),
        )
        return {
            INGESTED: deduped_df.select("message_id", "delivery_id", "txn.*"),
            MESSAGE_QUARANTINE: parsed_df.filter(~is_valid),
        }

    input_feed = Feed(store, "ingest", source, feed)
    run_stream(input_feed.open(TXN_MESSAGES), input_feed, process_batch, every)
    return store.read(INGESTED)
