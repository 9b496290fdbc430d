"""The six standard reports. Ranked reports return the top `limit` rows, or all if `limit=None`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    percentile_approx,
    pmod,
    to_date,
    xxhash64,
)

from txnwatch.analytics import detectors
from txnwatch.analytics.rules import DEFAULT_RULES, Rules, amount_stddev
from txnwatch.functions.figures import money_mean, money_total
from txnwatch.session import shuffle_partitions
from txnwatch.sources.scratch import materialize

REPORT_ROWS = 20

# For limits up to this threshold, Spark applies the per-group limit before the shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Quantile of per-account maximums used to prefilter large amounts. It never affects results.
_LARGE_AMOUNT_QUANTILE = 0.95


def top_n(df: DataFrame, limit: int | None, *order_by: Column | str) -> DataFrame:
    """Return the top `limit` rows by `order_by`. Each task keeps that many, avoiding a full sort."""
    ordered = df.orderBy(*order_by)
    return ordered if limit is None else ordered.limit(limit)


def top_n_with_account(
    df: DataFrame, accounts: DataFrame, limit: int | None, *order_by: Column | str
) -> DataFrame:
    """Return the `top_n` rows that have a matching account, with that account's columns.

    Only an account's own top rows can qualify, so each account is limited before the join.
    If the limit is too high for Spark to apply before the shuffle, the account key is salted.
    """
    if limit is not None:
        spark = df.sparkSession
        partition_keys = [col("account_id")]
        if limit > int(spark.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
            partition_keys.append(
                pmod(xxhash64(*df.columns), lit(shuffle_partitions(spark)))
            )
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        df = (
            df.withColumn("place", row_number)
            .filter(col("place") <= limit)
            .drop("place")
        )
    return top_n(df.join(accounts, "account_id"), limit, *order_by)


def account_totals(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate count, amount, flags and `extra_aggs` per account to avoid skew in later joins."""
    return transactions.groupBy("account_id").agg(
        count("*").alias("txns"),
        F.sum("amount").alias("amount"),
        F.sum("is_flagged").alias("flags"),
        *extra_aggs,
    )


def daily_sums_by_type(
    transactions: DataFrame, accounts: DataFrame, **measures: Column
) -> DataFrame:
    """Sum each measure by `day` and `account_type`.

    Transactions are pre-aggregated to one row per account and day to avoid join skew.
    """
    return (
        transactions.groupBy("account_id", to_date("txn_date").alias("day"))
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .join(accounts.select("account_id", "account_type"), "account_id")
        .groupBy("day", "account_type")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def volume_by_account_type(
    transactions: DataFrame, accounts: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Return volume per account type, busiest first, reusing `account_totals` output if given."""
    if totals is None:
        totals = account_totals(transactions)
    return (
        totals.join(accounts, "account_id")
        .groupBy("account_type")
        .agg(
            F.sum("txns").alias("total_transactions"),
            money_total("amount").alias("total_amount"),
            money_mean(money_total("amount"), F.sum("txns")).alias("avg_amount"),
            F.sum("flags").alias("total_flagged"),
        )
        .orderBy(desc("total_transactions"), "account_type")
    )


def busiest_days(
    transactions: DataFrame, accounts: DataFrame, txn_threshold: int, limit: int | None
) -> DataFrame:
    """Return the top account-days by transaction count, with all account columns."""
    account_days = detectors.busy_days(transactions, txn_threshold).join(
        accounts, "account_id"
    )
    return top_n(account_days, limit, desc("txns_that_day"), "account_id", "txn_day")


def high_frequency_accounts(
    transactions: DataFrame,
    accounts: DataFrame,
    txn_threshold: int = detectors.HIGH_FREQUENCY_DAILY_TXNS,
    limit: int | None = REPORT_ROWS,
) -> DataFrame:
    """Return the top account-days by transaction count, with the customer name."""
    account_days = busiest_days(transactions, accounts, txn_threshold, limit)
    return account_days.select(
        "account_id", "customer_name", "txn_day", "txns_that_day"
    )


def amount_outliers(
    transactions: DataFrame,
    accounts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    limit: int | None = REPORT_ROWS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the largest high-value transactions, with their account's mean and threshold."""
    outliers = detectors.amount_outliers(transactions, rules, totals)
    return top_n_with_account(
        outliers, accounts, limit, desc("amount"), "txn_id"
    ).select(
        "txn_id",
        "account_id",
        "customer_name",
        "amount",
        money_mean("history_amount", "history_txns").alias("account_avg"),
        F.round("threshold", 2).alias("threshold_3std"),
        "is_flagged",
    )


def rapid_transactions(
    transactions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    limit: int | None = REPORT_ROWS,
) -> DataFrame:
    """Return the rapid transactions with the shortest gap since the previous transaction."""
    rapid_txns = detectors.rapid_transactions(transactions, rules).drop("prev_txn_id")
    return top_n(rapid_txns, limit, "mins_since_last", "txn_id")


def city_mismatches(
    transactions: DataFrame, accounts: DataFrame, limit: int | None = REPORT_ROWS
) -> DataFrame:
    """Return the largest transactions made outside the account's home city."""
    mismatches = detectors.city_mismatches(transactions, accounts)
    return top_n(mismatches, limit, desc("amount"), "txn_id")


def alert_summary(
    alerts: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    **extra_conditions: Column,
) -> DataFrame:
    """Summarize alert counts and transaction amounts by rule and account type.

    Metrics are computed per alert, so a transaction with two alerts counts twice. Each entry in
    `extra_conditions` adds a column counting the alerts that match it.
    """
    count_conditions = {"total_alerts": lit(True), **extra_conditions}
    per_account = (
        alerts.join(transactions.select("txn_id", "account_id", "amount"), "txn_id")
        .groupBy("account_id", "rule_triggered")
        .agg(
            F.sum("amount").alias("amount"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    return (
        per_account.join(accounts, "account_id")
        .groupBy("rule_triggered", "account_type")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            money_total("amount").alias("total_flagged_amount"),
            money_mean(money_total("amount"), F.sum("total_alerts")).alias(
                "avg_flagged_amount"
            ),
        )
        .orderBy(desc("total_alerts"), "rule_triggered", "account_type")
    )


def build_all_reports(
    transactions: DataFrame,
    accounts: DataFrame,
    alerts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Build all six reports, keyed by published name.

    The two reports ranked by amount are first computed from large transactions only. If that
    reaches the row limit, no smaller transaction can qualify. Otherwise, the report falls back
    to joining the full table.
    """
    max_amount = F.max("amount").alias("largest")
    totals = materialize(account_totals(transactions, amount_stddev(), max_amount))
    amount_cutoff = totals.agg(
        percentile_approx("largest", _LARGE_AMOUNT_QUANTILE)
    ).first()[0]
    large_txns = transactions.filter(col("amount") >= amount_cutoff)
    large_txns = materialize(
        large_txns.select(*detectors.TXN_SUMMARY_COLUMNS, "city", "is_flagged")
    )
    candidate_totals = totals.filter(col("largest") >= amount_cutoff)
    outliers = _materialize_if_full(
        amount_outliers(large_txns, accounts, rules, totals=candidate_totals)
    )
    mismatches = _materialize_if_full(city_mismatches(large_txns, accounts))
    return {
        "volume": volume_by_account_type(transactions, accounts, totals),
        "high_frequency": high_frequency_accounts(transactions, accounts),
        "outliers": outliers
        or amount_outliers(transactions, accounts, rules, totals=totals),
        "rapid": rapid_transactions(transactions, rules),
        "city_mismatch": mismatches or city_mismatches(transactions, accounts),
        "alerts": alert_summary(alerts, transactions, accounts),
    }


def _materialize_if_full(report: DataFrame) -> DataFrame | None:
    """Materialize a ranked report and return it if it has `REPORT_ROWS` rows, otherwise None."""
    materialized = materialize(report)
    return materialized if materialized.count() == REPORT_ROWS else None
