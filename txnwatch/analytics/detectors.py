"""Suspicious activity detectors. Each returns all matches, unsorted and without a row limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, struct, to_date, try_divide

from txnwatch.analytics.rules import (
    DEFAULT_RULES,
    Rules,
    account_histories,
    amount_profiles,
    is_away,
    seconds_since_previous,
)
from txnwatch.functions.text import has_merchant, merchant_key
from txnwatch.operators.joins import with_account
from txnwatch.operators.slices import SlicedWindows
from txnwatch.operators.timelines import Timeline
from txnwatch.sources.scratch import materialize

HIGH_FREQUENCY_DAILY_TXNS = 10

TXN_SUMMARY_COLUMNS = ("txn_id", "account_id", "txn_date", "amount")


def account_timeline(transactions: DataFrame) -> Timeline:
    return Timeline(transactions, key="account_id", time="txn_date", id="txn_id")


def busy_days(
    transactions: DataFrame, threshold: int = HIGH_FREQUENCY_DAILY_TXNS
) -> DataFrame:
    """Return the calendar days on which an account made more than `threshold` transactions."""
    return (
        transactions.groupBy("account_id", to_date("txn_date").alias("txn_day"))
        .agg(
            count("*").alias("txns_that_day"),
            F.sum("is_flagged").alias("flagged_count"),
        )
        .filter(col("txns_that_day") > threshold)
    )


def amount_outliers(
    transactions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return transactions above their account's high-value threshold, with account statistics.

    Statistics are derived from `totals` when provided, as in `amount_profiles`.
    """
    z_score = try_divide(col("amount") - col("account_mean"), "account_stddev")
    # Materialize the profiles so join planning uses their actual size rather than their input's.
    profiles = materialize(amount_profiles(transactions, rules, totals))
    return (
        with_account(transactions, profiles)
        .filter(col("amount") > col("threshold"))
        .withColumn("z_score", z_score)
    )


def rapid_transactions(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions made within minutes of the account's previous transaction."""
    pairs = account_histories(transactions).with_previous(
        transactions, "txn_id", "txn_date"
    )
    gap_seconds = seconds_since_previous()
    return pairs.filter(rules.is_rapid(gap_seconds)).select(
        "account_id",
        "txn_id",
        "txn_date",
        "prev_txn_id",
        "prev_txn_date",
        floor(gap_seconds / 60).alias("mins_since_last"),
    )


def city_mismatches(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return transactions made outside their account's home city."""
    holders = accounts.select(
        "account_id", "customer_name", col("city").alias("account_city")
    )
    mismatches = with_account(transactions, holders).filter(is_away())
    return mismatches.select(
        "txn_id",
        "account_id",
        "customer_name",
        "account_city",
        col("city").alias("txn_city"),
        "amount",
        "txn_date",
        "is_flagged",
    )


def late_night_transfers(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return large transfers made late at night."""
    return transactions.filter(rules.is_late_night_transfer()).select(
        *TXN_SUMMARY_COLUMNS
    )


def round_amounts(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return transactions whose amount is a positive round number."""
    return transactions.filter(rules.is_round_amount()).select(*TXN_SUMMARY_COLUMNS)


def unusual_merchants(
    transactions: DataFrame, min_history: int = 20, min_amount: int = 10_000
) -> DataFrame:
    """Return large first-time payments to a merchant from accounts with an established history.

    Only transactions with a merchant count towards `min_history`.
    """
    visits = transactions.filter(has_merchant())
    first_visits = (
        visits.groupBy("account_id", merchant_key())
        .agg(F.min(struct("txn_date", "txn_id", "amount")).alias("first"))
        .select("account_id", "merchant_key", "first.*", lit(1).alias("is_first"))
    )
    # Each first visit appears twice in the window: as a regular row, then with `is_first` = 1.
    all_visits = visits.select(
        "account_id", "txn_date", "txn_id", lit(0).alias("is_first")
    )
    windows = SlicedWindows(
        all_visits, "account_id", ("txn_date", "txn_id", "is_first")
    )
    running_counts = windows.with_running_sums(
        first_visits.unionByName(all_visits, allowMissingColumns=True),
        visits=1 - col("is_first"),
        merchants=col("is_first"),
    )
    has_min_history = col("visits") > min_history
    return running_counts.filter(
        (col("is_first") == 1) & has_min_history & (col("amount") >= min_amount)
    ).select(
        *TXN_SUMMARY_COLUMNS,
        "merchant_key",
        (col("visits") - 1).alias("prior_txns"),
        (col("merchants") - 1).alias("prior_merchants"),
    )
