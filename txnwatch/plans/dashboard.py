"""Queries for the individual dashboard tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txnwatch.analytics import dashboard
from txnwatch.schema import ACCOUNTS, ALERTS, TRANSACTIONS
from txnwatch.sources.database import read_table, read_tables


def account_types(spark: SparkSession, source: str) -> DataFrame:
    """Return the options for the account-type filter."""
    return dashboard.account_types(read_table(spark, source, ACCOUNTS))


def kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Precompute the KPI card values for each account-type filter option."""
    tables = read_tables(spark, source, TRANSACTIONS, ACCOUNTS, ALERTS)
    return dashboard.compute_kpis_by_account_type(*tables)


def flagged_by_account_type(spark: SparkSession, source: str) -> DataFrame:
    """Return bar chart data for total and flagged transactions by account type."""
    return dashboard.flagged_by_account_type(
        *read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    )


def daily_trend(
    spark: SparkSession, source: str, today: date | None = None
) -> DataFrame:
    """Return line chart data for total and flagged transactions over the last 90 days."""
    return dashboard.daily_trend(read_table(spark, source, TRANSACTIONS), today)


def daily_trend_filtered(
    spark: SparkSession,
    source: str,
    account_type: str = dashboard.ALL_TYPES,
    today: date | None = None,
) -> DataFrame:
    """Return the 90-day line chart data filtered by account type."""
    tables = read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    return dashboard.daily_trend_for_account_type(*tables, account_type, today)


def alerts_by_rule(spark: SparkSession, source: str) -> DataFrame:
    """Return bar chart data for alerts by rule label."""
    return dashboard.alerts_by_rule(read_table(spark, source, ALERTS))


def recent_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return grid data for the latest transactions that triggered an alert."""
    tables = read_tables(spark, source, TRANSACTIONS, ACCOUNTS, ALERTS)
    return dashboard.recent_alerts(*tables).drop("alert_id")


def high_frequency_detail(spark: SparkSession, source: str) -> DataFrame:
    """Return grid data for the account-days with the most transactions."""
    return dashboard.high_frequency_detail(
        *read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    )


def flag_split(spark: SparkSession, source: str) -> DataFrame:
    """Return donut chart data for unflagged and flagged transactions."""
    return dashboard.flag_split(read_table(spark, source, TRANSACTIONS))
