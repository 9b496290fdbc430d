"""Presets that pin date-dependent commands to the reporting period for reproducible runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txnwatch.jobs import publishing, scheduled
from txnwatch.periods import REPORTING_DAY
from txnwatch.plans import dashboard
from txnwatch.sources.scratch import scratch_path

JANUARY_RUNS = (date(2026, 1, 10), date(2026, 1, 20), date(2026, 1, 31))


def daily_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return the 90-day trend as of the reporting day."""
    return dashboard.daily_trend(spark, source, REPORTING_DAY)


def daily_trend_filtered(spark: SparkSession, source: str) -> DataFrame:
    """Return the 90-day trend for savings accounts as of the reporting day."""
    return dashboard.daily_trend_filtered(spark, source, "Savings", REPORTING_DAY)


def dashboard_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the dashboard as of the reporting day, with cards and trend for savings accounts."""
    return publishing.dashboard_refresh(spark, source, target, "Savings", REPORTING_DAY)


def dashboard_filter_everything(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the full dashboard filtered to checking accounts as of the reporting day."""
    return publishing.dashboard_filter_everything(
        spark, source, target, "Checking", REPORTING_DAY
    )


def scheduled_load_and_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the three scheduled loads for the month after the reporting day on one database."""
    target = target or scratch_path(spark, "output")
    for run_date in JANUARY_RUNS:
        history = scheduled.scheduled_load_and_publish(
            spark, source, target, today=run_date
        )
    return history
