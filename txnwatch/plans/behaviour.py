"""Advanced detectors based on an account's behaviour over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.analytics import outliers, patterns
from txnwatch.analytics.rules import DEFAULT_RULES, Rules
from txnwatch.schema import ACCOUNT_UPDATES, ACCOUNTS, TRANSACTIONS
from txnwatch.sources.database import read_table, read_tables


def rolling_velocity(spark: SparkSession, source: str) -> DataFrame:
    """Detect high transaction velocity in rolling 24-hour windows, which may span calendar days."""
    return patterns.rolling_velocity(read_table(spark, source, TRANSACTIONS))


def transaction_bursts(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect bursts of rapid transactions, reporting each burst as a single incident."""
    return patterns.transaction_bursts(read_table(spark, source, TRANSACTIONS), rules)


def city_hops(spark: SparkSession, source: str) -> DataFrame:
    """Detect city changes within an hour of the account's previous transaction."""
    return patterns.city_hops(read_table(spark, source, TRANSACTIONS))


def city_mismatches_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Detect spending outside the account holder's home city as of the transaction time."""
    tables = read_tables(spark, source, TRANSACTIONS, ACCOUNTS, ACCOUNT_UPDATES)
    return patterns.city_mismatches_as_of(*tables)


def duplicate_charges(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect likely duplicate charges from the same merchant."""
    return patterns.duplicate_charges(read_table(spark, source, TRANSACTIONS), rules)


def split_transfers(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect structuring: large sums split into small transfers within a day."""
    return patterns.split_transfers(read_table(spark, source, TRANSACTIONS), rules)


def pass_through_funds(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect large deposits where most of the funds leave the account within 24 hours."""
    return patterns.pass_through_funds(read_table(spark, source, TRANSACTIONS), rules)


def dormant_reactivations(spark: SparkSession, source: str) -> DataFrame:
    """Detect accounts reactivated after 90 days of inactivity and summarize their first week."""
    return patterns.dormant_reactivations(read_table(spark, source, TRANSACTIONS))


def prior_history_outliers(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect high-value outliers using only prior transactions, avoiding look-ahead bias."""
    return outliers.prior_history_outliers(
        read_table(spark, source, TRANSACTIONS), rules
    )


def median_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Detect high-value outliers using the median, which is robust to extreme amounts."""
    return outliers.median_outliers(read_table(spark, source, TRANSACTIONS))


def clipped_outliers(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect high-value outliers, including those masked by larger outliers."""
    return outliers.clipped_outliers(read_table(spark, source, TRANSACTIONS), rules)
