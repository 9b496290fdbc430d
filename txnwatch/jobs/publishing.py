"""Publish report and dashboard tables. Each set of tables is replaced atomically."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, when

from txnwatch.analytics import dashboard, reports
from txnwatch.analytics.rules import DEFAULT_RULES, Rules
from txnwatch.schema import ACCOUNTS, ALERTS, MONEY_TOTAL, TRANSACTIONS, Table
from txnwatch.sources.database import read_tables
from txnwatch.sources.store import Store

_REPORT_DIGEST = Table.of(
    "report_digest",
    report="string",
    row_no="int",
    rule_triggered="string",
    account_type="string",
    account_id="bigint",
    txn_day="date",
    txn_id="bigint",
    figure=MONEY_TOTAL,
)

# Each report's primary metric, followed by its key columns.
_REPORT_DIGEST_COLUMNS = {
    "volume": ("total_transactions", "account_type"),
    "high_frequency": ("txns_that_day", "account_id", "txn_day"),
    "outliers": ("amount", "txn_id"),
    "rapid": ("mins_since_last", "txn_id"),
    "city_mismatch": ("amount", "txn_id"),
    "alerts": ("total_alerts", "rule_triggered", "account_type"),
}

_DASHBOARD_DIGEST = Table.of(
    "dashboard_digest",
    dataset="string",
    account_type="string",
    rule_triggered="string",
    account_id="bigint",
    day="date",
    alert_id="bigint",
    total="bigint",
    flagged="bigint",
)

# Expressions selected from each dashboard table for the digest.
_DASHBOARD_DIGEST_COLUMNS = {
    "types": ("account_type",),
    "kpi": ("total_txns AS total", "flagged"),
    "kpi_alerts": ("total_alerts AS total",),
    "trend": ("day", "total", "flagged"),
    "by_type": ("account_type", "total_transactions AS total", "flagged"),
    "by_rule": ("rule_triggered", "total"),
    "recent": ("alert_id",),
    "high_frequency": (
        "account_id",
        "txn_day AS day",
        "txns_that_day AS total",
        "flagged_count AS flagged",
    ),
}


def run_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the six reports and return a digest of each row's rank, keys and primary metric."""
    tables = read_tables(spark, source, TRANSACTIONS, ACCOUNTS, ALERTS)
    published = Store(spark, target).publish(reports.build_all_reports(*tables, rules))
    projections = [
        published[name].selectExpr(
            f"'{name}' AS report", f"{metric} AS figure", *key_columns
        )
        for name, (metric, *key_columns) in _REPORT_DIGEST_COLUMNS.items()
    ]
    return _build_digest(_REPORT_DIGEST, projections).withColumn(
        "row_no", _report_row_number()
    )


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    account_type: str = dashboard.ALL_TYPES,
    today: date | None = None,
) -> DataFrame:
    """Publish the dashboard, filtering the KPIs and trend by account type, and return a digest."""
    tables = read_tables(spark, source, TRANSACTIONS, ACCOUNTS, ALERTS)
    published = Store(spark, target).publish(
        dashboard.build_datasets(*tables, account_type, today)
    )
    return _build_dashboard_digest(published)


def dashboard_filter_everything(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    account_type: str = dashboard.ALL_TYPES,
    today: date | None = None,
) -> DataFrame:
    """Publish the dashboard, filtering every dataset by account type, and return a digest."""
    tables = read_tables(spark, source, TRANSACTIONS, ACCOUNTS, ALERTS)
    datasets = dashboard.build_filtered_datasets(*tables, account_type, today)
    return _build_dashboard_digest(Store(spark, target).publish(datasets))


def _build_dashboard_digest(published: dict[str, DataFrame]) -> DataFrame:
    projections = [
        published[name].selectExpr(f"'{name}' AS dataset", *select_exprs)
        for name, select_exprs in _DASHBOARD_DIGEST_COLUMNS.items()
        if name in published
    ]
    return _build_digest(_DASHBOARD_DIGEST, projections)


def _build_digest(table: Table, projections: list[DataFrame]) -> DataFrame:
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), projections
    )
    return table.conform(combined)


def _report_row_number() -> Column:
    """Rank each report's rows by descending metric, except `rapid`, where the shortest gap is first."""
    sort_key = when(col("report") == "rapid", col("figure")).otherwise(-col("figure"))
    key_columns = ("rule_triggered", "account_type", "account_id", "txn_day", "txn_id")
    return row_number().over(
        Window.partitionBy("report").orderBy(sort_key, *key_columns)
    )
