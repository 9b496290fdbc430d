"""Detect suspicious patterns that span multiple transactions of an account."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lag,
    lit,
    sequence,
    to_date,
    when,
)

from txnwatch.analytics.detectors import (
    HIGH_FREQUENCY_DAILY_TXNS,
    TXN_SUMMARY_COLUMNS,
    account_timeline,
)
from txnwatch.analytics.rules import (
    DEFAULT_RULES,
    Rules,
    account_histories,
    is_away,
    seconds_since_previous,
)
from txnwatch.functions.clock import (
    SECONDS_PER_DAY,
    period_number,
    seconds_between,
    add_interval,
)
from txnwatch.functions.figures import cents, flagged_count, is_flagged, money_total
from txnwatch.functions.text import (
    has_merchant,
    is_txn_type,
    merchant_key,
    equals_ci_ai,
)
from txnwatch.operators.slices import SlicedWindows
from txnwatch.operators.timelines import (
    Span,
    Timeline,
    sessionize,
    with_latest_change,
    with_span_totals,
    with_trailing_totals,
)
from txnwatch.schema import MONEY_TOTAL
from txnwatch.sources.scratch import materialize

OUTFLOW_TYPES = ("Transfer", "Withdrawal", "ATM")

_DAY = timedelta(hours=24)


def rolling_velocity(
    transactions: DataFrame,
    txn_threshold: int = HIGH_FREQUENCY_DAILY_TXNS,
    window: timedelta = _DAY,
) -> DataFrame:
    """Return transactions whose account's count over the trailing window exceeds `txn_threshold`."""
    totals = with_trailing_totals(
        account_timeline(transactions.select(*TXN_SUMMARY_COLUMNS)),
        window,
        txns_24h=lit(1),
        amount_24h=col("amount"),
    )
    return totals.filter(col("txns_24h") > txn_threshold).drop("amount")


def transaction_bursts(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize rapid transactions into one row per burst, including its initial transaction."""
    bursts = sessionize(
        account_timeline(transactions),
        rules.rapid_gap,
        min_rows=2,
        amount=col("amount"),
        flagged=is_flagged().cast("int"),
    )
    return bursts.select(
        "account_id",
        col("first_id").alias("first_txn_id"),
        "started_at",
        "ended_at",
        col("row_count").alias("txns"),
        col("amount").cast(MONEY_TOTAL).alias("total_amount"),
        "flagged",
    )


def city_hops(
    transactions: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Detect impossible travel: a city change within `max_gap` of an account's last transaction."""
    histories = account_histories(transactions)
    txn_pairs = histories.with_previous(transactions, "txn_id", "txn_date", "city")
    is_within_gap = col("txn_date") <= add_interval("prev_txn_date", max_gap)
    return txn_pairs.filter(is_within_gap & ~equals_ci_ai("city", "prev_city")).select(
        "txn_id",
        "account_id",
        "txn_date",
        "city",
        "prev_txn_id",
        "prev_city",
        seconds_since_previous().alias("seconds_apart"),
    )


def city_mismatches_as_of(
    transactions: DataFrame, accounts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return transactions made outside the account's home city as of the transaction time.

    Before an account's first update, the home city comes from `accounts` and `home_since` is null.
    """
    city_updates = updates.select("account_id", "changed_at", "update_id", "city")
    txns_with_home = with_latest_change(
        account_timeline(transactions.select(*TXN_SUMMARY_COLUMNS, "city")),
        Timeline(city_updates, key="account_id", time="changed_at", id="update_id"),
        initial=accounts,
        name="home",
    )
    return (
        txns_with_home.withColumn("account_city", col("home.city"))
        .filter(is_away())
        .select(
            *TXN_SUMMARY_COLUMNS,
            col("city").alias("txn_city"),
            col("account_city").alias("home_city"),
            col("home.changed_at").alias("home_since"),
        )
    )


def duplicate_charges(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return repeat charges with the same account, merchant and amount within the rapid gap."""
    charges = transactions.filter(has_merchant() & (col("amount") > 0))
    charges = charges.select(
        *TXN_SUMMARY_COLUMNS, merchant_key(), cents("amount").alias("cents")
    )
    # This sort order makes charges with the same amount and merchant adjacent, in time order.
    windows = SlicedWindows(
        charges, "account_id", ("cents", "merchant_key", "txn_date", "txn_id")
    )
    charge_pairs = windows.with_previous(charges, *windows.order)
    gap_seconds = seconds_since_previous()
    return (
        charge_pairs.filter("cents = prev_cents AND merchant_key = prev_merchant_key")
        .filter(rules.is_rapid(gap_seconds))
        .select(
            "txn_id",
            "prev_txn_id",
            "account_id",
            "merchant_key",
            "amount",
            gap_seconds.alias("seconds_apart"),
        )
    )


def split_transfers(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES, min_transfers: int = 3
) -> DataFrame:
    """Detect structuring: account-days where smaller transfers total at least `large_amount`."""
    amount = col("amount")
    is_small_transfer = (
        (amount > 0) & (amount < rules.large_amount) & is_txn_type("Transfer")
    )
    return (
        transactions.filter(is_small_transfer)
        .groupBy("account_id", to_date("txn_date").alias("txn_day"))
        .agg(
            count("*").alias("pieces"),
            money_total("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
        )
        .filter(
            (col("pieces") >= min_transfers)
            & (col("total_amount") >= rules.large_amount)
        )
    )


def pass_through_funds(
    transactions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    window: timedelta = _DAY,
    min_percent: int = 90,
) -> DataFrame:
    """Return large deposits where at least `min_percent` leaves the account within `window`."""
    amount = col("amount")
    deposits = transactions.filter(
        (amount >= rules.large_amount) & is_txn_type("Deposit")
    )
    outflows = transactions.filter((amount > 0) & is_txn_type(*OUTFLOW_TYPES))
    deposits_with_outflows = with_span_totals(
        account_timeline(materialize(deposits.select(*TXN_SUMMARY_COLUMNS))),
        account_timeline(outflows),
        {"after": Span.after(window)},
        txns=lit(1),
        amount=amount,
    )
    return deposits_with_outflows.filter(
        col("amount_after") * 100 >= amount * min_percent
    ).withColumnsRenamed({"txns_after": "outflows", "amount_after": "outflow_amount"})


def dormant_reactivations(
    transactions: DataFrame,
    min_dormancy: timedelta = timedelta(days=90),
    follow_up: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return transactions that reactivate a dormant account, with its activity during `follow_up`.

    A qualifying gap cannot fit inside a time bucket of length `min_dormancy`, so it is enough to
    compare each bucket's first timestamp with the last one in the account's previous bucket.
    This avoids sorting individual transactions.
    """
    buckets = transactions.groupBy(
        "account_id", period_number("txn_date", min_dormancy)
    ).agg(F.min("txn_date").alias("woke_at"), F.max("txn_date").alias("last_at"))
    prev_txn_time = lag("last_at").over(
        Window.partitionBy("account_id").orderBy("woke_at")
    )
    follow_up_dates = sequence(
        to_date("woke_at"), to_date(add_interval("woke_at", follow_up))
    )
    reactivations = (
        buckets.withColumn("silence", seconds_between(prev_txn_time, "woke_at"))
        .filter(col("silence") >= min_dormancy.total_seconds())
        .select(
            "account_id", "woke_at", "silence", explode(follow_up_dates).alias("day")
        )
    )
    txn_time = col("txn_date")
    return (
        transactions.withColumn("day", to_date("txn_date"))
        .join(reactivations, ["account_id", "day"])
        .filter(
            (txn_time >= col("woke_at"))
            & (txn_time < add_interval("woke_at", follow_up))
        )
        .groupBy("account_id", "woke_at", "silence")
        .agg(
            F.min(when(txn_time == col("woke_at"), col("txn_id"))).alias("txn_id"),
            count("*").alias("week_txns"),
            money_total("amount").alias("week_amount"),
            flagged_count().alias("week_flagged"),
        )
        .select(
            "txn_id",
            "account_id",
            col("woke_at").alias("txn_date"),
            floor(col("silence") / SECONDS_PER_DAY).alias("idle_days"),
            "week_txns",
            "week_amount",
            "week_flagged",
        )
    )
