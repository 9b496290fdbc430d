"""Investigator worklists containing the full results of each fraud rule."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnwatch.analytics import attempts, detectors
from txnwatch.analytics import rules as fraud_rules
from txnwatch.analytics.detectors import HIGH_FREQUENCY_DAILY_TXNS
from txnwatch.analytics.rules import DEFAULT_RULES, Rules
from txnwatch.schema import ACCOUNTS, PAYMENT_ATTEMPTS, TRANSACTIONS
from txnwatch.sources.database import Database, read_table, read_tables
from txnwatch.sources.scratch import materialize


def high_frequency_days_all(
    spark: SparkSession, source: str, more_than: int = HIGH_FREQUENCY_DAILY_TXNS
) -> DataFrame:
    """Return all account-days whose transaction count exceeds `more_than`."""
    days = detectors.busy_days(read_table(spark, source, TRANSACTIONS), more_than)
    return days.select(
        "account_id", "txn_day", col("txns_that_day").alias("daily_count")
    )


def amount_outliers_all(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all high-value transactions with their per-account z-scores."""
    return detectors.amount_outliers(
        read_table(spark, source, TRANSACTIONS), rules
    ).select(
        "txn_id", "account_id", "amount", "account_mean", "account_stddev", "z_score"
    )


def rapid_transactions_all(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all transactions made within minutes of the account's previous transaction."""
    return detectors.rapid_transactions(read_table(spark, source, TRANSACTIONS), rules)


def city_mismatches_all(spark: SparkSession, source: str) -> DataFrame:
    """Return all transactions made outside the account's home city."""
    return detectors.city_mismatches(
        *read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    )


def late_night_transfers(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all large late-night transfers."""
    return detectors.late_night_transfers(
        read_table(spark, source, TRANSACTIONS), rules
    )


def round_amounts(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all payments whose amount is a multiple of 1,000."""
    return detectors.round_amounts(read_table(spark, source, TRANSACTIONS), rules)


def unusual_merchants(spark: SparkSession, source: str) -> DataFrame:
    """Return all large payments by established accounts to merchants they have not used before."""
    return detectors.unusual_merchants(read_table(spark, source, TRANSACTIONS))


def multiple_failed_attempts(
    spark: SparkSession, source: str, min_failures: int = 2, minutes: int = 15
) -> DataFrame:
    """Return all payments preceded by repeated failures on the same account within `minutes`.

    The `evidence` column is `log` when failures come from the authorisation log. If the source has
    no log, it is `retries`: a payment counts as failed if it was immediately retried with the same
    merchant, type and amount.
    """
    database = Database(spark, source)
    lookback = timedelta(minutes=minutes)
    payments = database.read(TRANSACTIONS)
    if database.has(PAYMENT_ATTEMPTS):
        evidence = "log"
        failures = attempts.logged_failures(database.read(PAYMENT_ATTEMPTS))
    else:
        evidence = "retries"
        failures = materialize(attempts.retried_payments(payments, lookback))
        payments = payments.join(
            failures.selectExpr("attempt_id AS txn_id"), "txn_id", "left_anti"
        )
    matches = attempts.payments_after_failures(
        payments, failures, min_failures, lookback
    )
    return matches.selectExpr("*", f"'{evidence}' AS evidence")


def rule_hits(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return which of the five fraud rules each transaction triggers."""
    return fraud_rules.rule_hits(
        *read_tables(spark, source, TRANSACTIONS, ACCOUNTS), rules
    )
