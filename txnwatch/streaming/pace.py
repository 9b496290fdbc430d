"""The two account velocity rules, applied to an intake with duplicate and out-of-order rows.

Both store fixed-size state per account and time bucket in a table. State is merged by aggregation,
so a skewed account's rows are never collected in one task. State never expires, so late-arriving
files are always counted. Each batch reads only the state for its own time range.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    get,
    isnull,
    row_number,
    sort_array,
    struct,
    to_date,
    when,
)

from txnwatch.analytics.detectors import HIGH_FREQUENCY_DAILY_TXNS
from txnwatch.analytics.rules import DEFAULT_RULES, Rules
from txnwatch.functions.clock import period_number, seconds_between, add_interval
from txnwatch.operators.joins import batch_range_filter, join_aggregate, filter_new_rows
from txnwatch.schema import TIMESTAMP_NTZ, TXN_INTAKE, Table
from txnwatch.sources.store import Changes, Store
from txnwatch.streaming.feeds import Feed
from txnwatch.streaming.sink import Materializer, run_stream

# Maximum allowed delay between `txn_date` and `received_at`.
MAX_LATENESS = timedelta(hours=168)

# Per account-day: the count and the earliest timestamps, up to the one that crosses the threshold.
DAILY_COUNTS = (
    Table.of(
        "day_tallies",
        account_id="bigint",
        txn_day="date",
        txns_that_day="bigint",
        earliest=f"array<{TIMESTAMP_NTZ}>",
    )
    .keyed_by("account_id", "txn_day")
    .looked_up_by("txn_day")
)

HIGH_FREQUENCY_DAYS = Table.of(
    "busy_days",
    account_id="bigint",
    txn_day="date",
    txns_that_day="bigint",
    crossed_at=TIMESTAMP_NTZ,
).keyed_by("account_id", "txn_day")

# Per batch, account and time slot: the first transaction and the last timestamp.
SLOT_BOUNDS = Table.of(
    "slot_edges",
    account_id="bigint",
    slot="bigint",
    txn_date=TIMESTAMP_NTZ,
    intake_id="bigint",
    last_at=TIMESTAMP_NTZ,
).looked_up_by("slot")

RAPID_ARRIVALS = Table.of(
    "rapid_arrivals",
    intake_id="bigint",
    account_id="bigint",
    txn_date=TIMESTAMP_NTZ,
    slot="bigint",
).looked_up_by("slot")


def stream_high_frequency(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: str | None = None,
    every: str | None = None,
    more_than: int = HIGH_FREQUENCY_DAILY_TXNS,
) -> DataFrame:
    """Track account-days above the transaction count threshold, and when each crossed it."""
    store = Store(spark, target)
    update_counts = partial(_update_daily_counts, store, more_than)
    _run_intake_stream(
        Feed(store, "high_frequency", source, feed), update_counts, every
    )
    return store.read(HIGH_FREQUENCY_DAYS)


def stream_rapid_transactions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: str | None = None,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Store each rapid transaction once it and a predecessor within the rapid gap have arrived.

    New rows can add matches but never retract them, so there is no need to wait for late data.
    """
    store = Store(spark, target)
    _run_intake_stream(
        Feed(store, "rapid", source, feed),
        partial(_detect_rapid_transactions, store, rules),
        every,
    )
    return store.read(RAPID_ARRIVALS).drop("slot")


def quarantine_table(name: str) -> Table:
    """Return the table of rejected rows and reasons for the `high_frequency` or `rapid` stream."""
    return TXN_INTAKE.extended(f"{name}_set_aside", reason="string")


def _run_intake_stream(
    feed: Feed, detect: Callable[[DataFrame], Changes], every: str | None
) -> None:
    """Deduplicate intake rows, quarantine incomplete or too-late ones, run `detect` on the rest."""
    seen_table = Table.of(f"{feed.name}_seen", intake_id="bigint")
    is_too_late = col("received_at") > add_interval("txn_date", MAX_LATENESS)
    is_incomplete = isnull("account_id") | isnull("txn_date")
    reason = when(is_incomplete, "missing_value").when(is_too_late, "too_late")

    def process_batch(batch_df: DataFrame, cache: Materializer) -> Changes:
        new_df = filter_new_rows(batch_df, feed.store.read(seen_table), "intake_id")
        new_df = cache(
            new_df.dropDuplicates(["intake_id"]).withColumn("reason", reason)
        )
        valid_df = new_df.filter("reason IS NULL").select(
            "intake_id", "account_id", "txn_date"
        )
        rejected_df = new_df.filter("reason IS NOT NULL")
        return {
            **detect(valid_df),
            quarantine_table(feed.name): rejected_df,
            seen_table: new_df,
        }

    run_stream(feed.open(TXN_INTAKE, order="received_at"), feed, process_batch, every)


def _update_daily_counts(store: Store, more_than: int, arrivals: DataFrame) -> Changes:
    key_cols = list(DAILY_COUNTS.upsert_key)
    arrivals = arrivals.withColumn("txn_day", to_date("txn_date"))
    batch_counts = arrivals.groupBy(*key_cols).agg(count("*").alias("txns_that_day"))
    # Spark also applies this window group limit before the shuffle.
    row_num = row_number().over(Window.partitionBy(*key_cols).orderBy("txn_date"))
    earliest_df = (
        arrivals.withColumn("place", row_num)
        .filter(col("place") <= more_than + 1)
        .select(*key_cols, array("txn_date").alias("earliest"))
    )
    stored_counts = store.read(DAILY_COUNTS).filter(
        batch_range_filter(arrivals, "txn_day")
    )
    sorted_times = sort_array(flatten(collect_list("earliest")))
    merged_counts = (
        stored_counts.join(batch_counts, key_cols, "left_semi")
        .unionByName(batch_counts, allowMissingColumns=True)
        .unionByName(earliest_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.sum("txns_that_day").alias("txns_that_day"),
            F.slice(sorted_times, 1, more_than + 1).alias("earliest"),
        )
    )
    high_freq_df = merged_counts.filter(col("txns_that_day") > more_than)
    return {
        DAILY_COUNTS: merged_counts,
        HIGH_FREQUENCY_DAYS: high_freq_df.withColumn(
            "crossed_at", get("earliest", more_than)
        ),
    }


def _detect_rapid_transactions(
    store: Store, rules: Rules, arrivals: DataFrame
) -> Changes:
    """Detect transactions that qualify as rapid as a result of this batch, without sorting.

    Transactions are bucketed into time slots the length of the rapid gap. All but the first in a
    slot are rapid; the first is rapid if it is within the gap of the previous slot's last one.
    """
    slot_keys = ["account_id", "slot"]
    sort_key = struct("txn_date", "intake_id")
    arrivals = arrivals.withColumns(
        {"slot": period_number("txn_date", rules.rapid_gap), "last_at": col("txn_date")}
    )
    in_slot_range = batch_range_filter(arrivals, "slot", margin=1)

    # Recheck stored first transactions: this batch may add a predecessor in the same or prior slot.
    candidates = store.read(SLOT_BOUNDS).filter(in_slot_range).unionByName(arrivals)
    bound_aggs = [F.min(sort_key).alias("first"), F.max("last_at").alias("last_at")]
    bounds = candidates.groupBy(*slot_keys).agg(*bound_aggs)
    prev_bounds = bounds.select(
        "account_id",
        (col("slot") + 1).alias("slot"),
        col("last_at").alias("preceded_at"),
    )
    rapid_df = (
        join_aggregate(
            candidates,
            bounds.drop("last_at").join(prev_bounds, slot_keys, "left"),
            *slot_keys,
        )
        .filter(
            (sort_key > col("first"))
            | rules.is_rapid(seconds_between("preceded_at", "txn_date"))
        )
        .join(
            store.read(RAPID_ARRIVALS).filter(in_slot_range), "intake_id", "left_anti"
        )
    )
    new_bounds = (
        arrivals.groupBy(*slot_keys)
        .agg(*bound_aggs)
        .select(*slot_keys, "first.*", "last_at")
    )
    return {RAPID_ARRIVALS: rapid_df, SLOT_BOUNDS: new_bounds}
