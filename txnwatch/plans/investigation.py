"""Investigation queries: alert context, risk profiles, watchlists and links between accounts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from txnwatch.analytics import alerts, ledgers, networks, profiles
from txnwatch.periods import HISTORY_START, LAST_MONTH, REPORTING_DAY
from txnwatch.schema import ACCOUNTS, ALERTS, STORED_TABLES, TRANSACTIONS
from txnwatch.sources.database import read_table, read_tables


def alert_context(spark: SparkSession, source: str) -> DataFrame:
    """Return the account's surrounding activity and recent alert count for each alert."""
    return alerts.alert_context(*read_tables(spark, source, ALERTS, TRANSACTIONS))


def alert_cases(spark: SparkSession, source: str) -> DataFrame:
    """Group each account's alerts into cases in which consecutive alerts are within a day."""
    return alerts.alert_cases(*read_tables(spark, source, ALERTS, TRANSACTIONS))


def account_risk_profile(spark: SparkSession, source: str) -> DataFrame:
    """Build consolidated risk profiles, with one row per account."""
    return profiles.account_risk_profile(*read_tables(spark, source, *STORED_TABLES))


def branch_watchlist(
    spark: SparkSession, source: str, per_branch: int = 3
) -> DataFrame:
    """Return each branch's highest-priority accounts for review."""
    return profiles.branch_watchlist(
        *read_tables(spark, source, *STORED_TABLES), per_branch
    )


def merchant_risk(spark: SparkSession, source: str) -> DataFrame:
    """Compute each merchant's flag rate relative to the baseline."""
    return profiles.merchant_risk(read_table(spark, source, TRANSACTIONS))


def fraud_rings(spark: SparkSession, source: str) -> DataFrame:
    """Find groups of accounts that were flagged at the same merchants in the same hours."""
    return networks.fraud_rings(read_table(spark, source, TRANSACTIONS))


def hops_from_alerted_accounts(
    spark: SparkSession, source: str, since: datetime = LAST_MONTH
) -> DataFrame:
    """Find accounts linked directly or transitively to an account with a recent alert."""
    tables = read_tables(spark, source, TRANSACTIONS, ALERTS)
    return networks.hops_from_alerted_accounts(*tables, since)


def risk_propagation(spark: SparkSession, source: str, steps: int = 10) -> DataFrame:
    """Compute each account's risk exposure to other accounts through shared merchants."""
    return networks.risk_propagation(read_table(spark, source, TRANSACTIONS), steps)


def monthly_statements(
    spark: SparkSession,
    source: str,
    first_month: date = HISTORY_START,
    last_month: date = REPORTING_DAY,
) -> DataFrame:
    """Compute monthly inflows, outflows and opening, minimum and closing balances per account."""
    tables = read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    return ledgers.monthly_statements(*tables, first_month, last_month)
