"""Quality evaluation of detection rules, flags and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.analytics import alerts, tuning
from txnwatch.analytics.rules import DEFAULT_RULES, Rules
from txnwatch.functions.draws import DEFAULT_SEED
from txnwatch.operators.numbering import mark_exact_sample
from txnwatch.schema import ACCOUNTS, ALERTS, TRANSACTIONS
from txnwatch.sources.database import read_table, read_tables


def rule_backtest(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest the rules against the stored flags."""
    return tuning.rule_backtest(
        *read_tables(spark, source, TRANSACTIONS, ACCOUNTS), rules
    )


def rule_threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compute the review workload at looser and stricter rule thresholds."""
    return tuning.rule_threshold_sweep(read_table(spark, source, TRANSACTIONS))


def alert_label_audit(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate each alert's rule label against its transaction."""
    tables = read_tables(spark, source, ALERTS, TRANSACTIONS, ACCOUNTS)
    return tuning.alert_label_audit(*tables, rules)


def flag_alert_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Report flags without an alert, alerts without a flag, and other discrepancies."""
    return alerts.flag_alert_reconciliation(
        *read_tables(spark, source, TRANSACTIONS, ALERTS)
    )


def alert_latency(spark: SparkSession, source: str) -> DataFrame:
    """Compute the transaction-to-alert latency for each rule."""
    return alerts.alert_latency(*read_tables(spark, source, ALERTS, TRANSACTIONS))


def flag_exact_sample(
    spark: SparkSession, source: str, rate: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mark an exact-size, reproducible sample of the transactions for manual review."""
    transactions = read_table(spark, source, TRANSACTIONS).select(
        "txn_id", "account_id"
    )
    return mark_exact_sample(transactions, "txn_id", rate, seed)
