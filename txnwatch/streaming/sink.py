"""A `foreachBatch` sink that commits each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from txnwatch.schema import Table
from txnwatch.session import defaulting, is_local
from txnwatch.sources.store import Changes
from txnwatch.streaming.feeds import Feed

# Caches a reused DataFrame until its batch is committed.
Materializer = Callable[[DataFrame], DataFrame]

# Compact an output table once it has this many directories, to keep reads fast.
_MOST_FOLDERS = 25

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Serialize query startup so that concurrent streams don't clobber each other's config defaults.
_STREAM_START_LOCK = Lock()


def run_stream(
    stream_df: DataFrame,
    feed: Feed,
    process_batch: Callable[[DataFrame, Materializer], Changes],
    every: str | None = None,
    output_mode: str = "append",
    replaced: Collection[Table] = (),
) -> None:
    """Run the stream, committing each `process_batch` result and its batch ID to the feed's store.

    Tables in `replaced` are overwritten; all others are appended to. On restart, Spark retries the
    interrupted batch, which is skipped if it was already committed.
    """
    if every and feed.is_replay:
        raise ValueError("a stream that keeps running needs a feed folder")
    store = feed.store

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.progress(feed.name):
            # The batch must still be evaluated so that Spark commits the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with ExitStack() as batch_scope:

            def cache(df: DataFrame) -> DataFrame:
                batch_scope.callback(df.unpersist)
                return df.persist()

            changes = process_batch(batch_df, cache)
            appends = {
                table: df for table, df in changes.items() if table not in replaced
            }
            overwrites = {table: changes[table] for table in replaced}
            store.commit(
                append=appends, replace=overwrites, progress={feed.name: batch_id}
            )
        store.compact(appends, _MOST_FOLDERS)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.location}/checkpoints/{feed.name}")
        .trigger(**trigger)
    )
    for _ in feed.deliveries():
        # A streaming query copies the session config when it starts.
        with _STREAM_START_LOCK, defaulting(
            store.spark, _get_stream_settings(store.spark)
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """A checkpoint keeps for good the `spark.sql.shuffle.partitions` of its first start.

    So only a local session, whose cores cannot change, gets one partition per core by default.
    """
    prefix = "spark.sql.streaming.stateStore"
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return {
        **(local_conf if is_local(spark) else {}),
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # On-disk RocksDB state with changelog checkpointing can grow beyond executor memory.
        f"{prefix}.providerClass": _ROCKSDB,
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
    }
