"""Portfolio-level trends: volumes, flag spikes, approximate aggregates and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txnwatch.analytics import estimates, profiles
from txnwatch.models import forecast
from txnwatch.periods import HISTORY_START, REPORTING_DAY
from txnwatch.schema import ACCOUNTS, TRANSACTIONS
from txnwatch.sources.database import read_table, read_tables


def volume_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate volume by account type, transaction type and month, with all subtotals."""
    return profiles.volume_cube(*read_tables(spark, source, TRANSACTIONS, ACCOUNTS))


def flag_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Find days when an account type's flag count far exceeds its prior four-week baseline."""
    return profiles.flag_spikes(*read_tables(spark, source, TRANSACTIONS, ACCOUNTS))


def approx_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct active and flagged accounts per day and per trailing quarter."""
    return estimates.active_accounts(read_table(spark, source, TRANSACTIONS))


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper quantiles of transaction amounts for each segment."""
    return estimates.amount_quantiles(
        *read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    )


def approx_heavy_merchants(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter merchants, using `min_share` of total volume as the threshold."""
    return estimates.heavy_hitter_merchants(
        read_table(spark, source, TRANSACTIONS), min_share
    )


def daily_volume_forecast(
    spark: SparkSession,
    source: str,
    first_day: date = HISTORY_START,
    last_day: date = REPORTING_DAY,
) -> DataFrame:
    """Forecast daily transaction and flag counts for the next four weeks."""
    transactions, accounts = read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    return forecast.daily_volume_forecast(transactions, accounts, first_day, last_day)
