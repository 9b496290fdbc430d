"""The six standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.analytics import reports
from txnwatch.analytics.detectors import HIGH_FREQUENCY_DAILY_TXNS
from txnwatch.analytics.reports import REPORT_ROWS
from txnwatch.analytics.rules import DEFAULT_RULES, Rules
from txnwatch.schema import ACCOUNTS, ALERTS, TRANSACTIONS
from txnwatch.sources.database import read_table, read_tables


def volume_by_account_type(spark: SparkSession, source: str) -> DataFrame:
    """Report transaction count, total amount, mean amount and flags by account type."""
    return reports.volume_by_account_type(
        *read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    )


def high_frequency_accounts(
    spark: SparkSession,
    source: str,
    more_than: int = HIGH_FREQUENCY_DAILY_TXNS,
    limit: int = REPORT_ROWS,
) -> DataFrame:
    """Report the account-days with the most transactions."""
    transactions, accounts = read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    return reports.high_frequency_accounts(transactions, accounts, more_than, limit)


def amount_outliers(
    spark: SparkSession,
    source: str,
    rules: Rules = DEFAULT_RULES,
    limit: int = REPORT_ROWS,
) -> DataFrame:
    """Report the largest amounts that are outliers for their account."""
    transactions, accounts = read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    return reports.amount_outliers(transactions, accounts, rules, limit)


def rapid_transactions(
    spark: SparkSession,
    source: str,
    rules: Rules = DEFAULT_RULES,
    limit: int = REPORT_ROWS,
) -> DataFrame:
    """Report the transactions with the shortest gap since the account's previous transaction."""
    return reports.rapid_transactions(
        read_table(spark, source, TRANSACTIONS), rules, limit
    )


def city_mismatches(
    spark: SparkSession, source: str, limit: int = REPORT_ROWS
) -> DataFrame:
    """Report the largest amounts spent outside the account's home city."""
    return reports.city_mismatches(
        *read_tables(spark, source, TRANSACTIONS, ACCOUNTS), limit
    )


def alert_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize alerts and their transaction amounts by rule and account type."""
    return reports.alert_summary(
        *read_tables(spark, source, ALERTS, TRANSACTIONS, ACCOUNTS)
    )
