"""Datasets for the monitoring dashboard's cards, charts and grids."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    format_number,
    lit,
    percentile_approx,
    to_date,
    when,
)

from txnwatch.analytics import reports
from txnwatch.analytics.detectors import HIGH_FREQUENCY_DAILY_TXNS
from txnwatch.functions.clock import timestamp_literal
from txnwatch.functions.figures import flagged_count, money_total, percentage
from txnwatch.functions.text import (
    CURRENCY_SIGN,
    collate_ci_ai,
    format_money,
    isin_ci_ai,
)
from txnwatch.operators.joins import fits_broadcast, with_account
from txnwatch.schema import TIMESTAMP_NTZ, TRANSACTIONS
from txnwatch.sources.scratch import materialize

ALL_TYPES = "All"
TREND_DAYS = 90

# Labels in the recent alerts list showing whether the transaction and account cities match.
CITY_MISMATCH = "🚨 Mismatch"
CITY_SAME = "✅ Same"

# `txn_date` quantiles tried as cutoffs for recent alerts before falling back to the full history.
_SEARCH_QUANTILES = (0.999, 0.97)


def account_types(accounts: DataFrame) -> DataFrame:
    """Return distinct account types, including spelling variants, in code point order."""
    return accounts.select("account_type").distinct().orderBy("account_type")


def filter_accounts_by_type(accounts: DataFrame, account_type: str) -> DataFrame:
    """Filter accounts by type, ignoring case and accents."""
    if account_type == ALL_TYPES:
        return accounts
    return accounts.filter(isin_ci_ai("account_type", account_type))


def compute_kpis(
    totals: DataFrame,
    accounts: DataFrame,
    alerts: DataFrame,
    account_type: str = ALL_TYPES,
) -> DataFrame:
    """Compute the five KPIs and their card text from `account_totals`. Alerts are not filtered."""
    filtered_totals = totals.join(
        filter_accounts_by_type(accounts, account_type), "account_id"
    )
    return _with_kpi_cards(filtered_totals.agg(*_total_aggregations()), alerts)


def compute_kpis_by_account_type(
    transactions: DataFrame, accounts: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return the `compute_kpis` result for every filter option in one pass over transactions."""
    # `selected` holds the collated account type and is null for the rollup's grand total.
    totals = (
        reports.account_totals(transactions)
        .join(accounts, "account_id")
        .groupBy("account_type")
        .agg(*_total_aggregations())
        .rollup(collate_ci_ai("account_type").alias("selected"))
        .agg(*_total_aggregations())
    )
    option = col("choice")
    filter_options = (
        accounts.sparkSession.range(1)
        .select(lit(ALL_TYPES).alias("choice"))
        .union(accounts.select("account_type"))
        .distinct()
        .withColumn("selects", when(option != ALL_TYPES, collate_ci_ai(option)))
    )
    metrics = filter_options.join(
        totals, col("selects").eqNullSafe(col("selected")), "left"
    )
    return _with_kpi_cards(metrics, alerts, "choice")


def flagged_by_account_type(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count total and flagged transactions per account type, sorted by descending total."""
    return _flagged_by_type(reports.account_totals(transactions), accounts)


def daily_trend(
    transactions: DataFrame,
    today: date | None = None,
    lookback_days: int = TREND_DAYS,
    by_day: DataFrame | None = None,
) -> DataFrame:
    """Count total and flagged transactions per day, starting `lookback_days` before `today`.

    Post-dated transactions are included. Precomputed `by_day` totals skip the transaction scan.
    """
    if by_day is None:
        by_day = _recent_totals(transactions, today, lookback_days)
    return by_day.select("day", "total", "flagged").orderBy("day")


def daily_trend_for_account_type(
    transactions: DataFrame,
    accounts: DataFrame,
    account_type: str,
    today: date | None = None,
    lookback_days: int = TREND_DAYS,
    by_day: DataFrame | None = None,
) -> DataFrame:
    """Compute `daily_trend` for an account type, aggregating per account-day before the join."""
    if account_type == ALL_TYPES:
        return daily_trend(transactions, today, lookback_days, by_day)
    return (
        _recent_totals(transactions, today, lookback_days, "account_id")
        .join(
            filter_accounts_by_type(accounts, account_type), "account_id", "left_semi"
        )
        .groupBy("day")
        .agg(F.sum("total").alias("total"), F.sum("flagged").alias("flagged"))
        .orderBy("day")
    )


def filter_transactions_by_account_type(
    transactions: DataFrame, accounts: DataFrame, account_type: str
) -> DataFrame:
    """Filter transactions by account type, skipping the join for `ALL_TYPES`."""
    if account_type == ALL_TYPES:
        return transactions
    account_ids = filter_accounts_by_type(accounts, account_type).select("account_id")
    return with_account(transactions, account_ids, "left_semi")


def alerts_by_rule(alerts: DataFrame) -> DataFrame:
    """Count alerts per rule, most frequent first."""
    counts = alerts.groupBy("rule_triggered").agg(count("*").alias("total"))
    return counts.orderBy(desc("total"), "rule_triggered")


def recent_alerts(
    transactions: DataFrame,
    accounts: DataFrame,
    alerts: DataFrame,
    limit: int | None = 10,
    by_day: DataFrame | None = None,
) -> DataFrame:
    """Format the alerts on the latest transactions for display. City matching is exact here.

    `by_day` holds the `total` and `lowest_id` of each recent `day` and narrows the initial scan.
    """
    holders = accounts.withColumnRenamed("city", "account_city")
    sort_keys = (desc("txn_date"), "txn_id", "alert_id")
    alerted = _get_latest_alerted_transactions(
        transactions, accounts, alerts, limit, by_day
    )
    latest_alerts = reports.top_n_with_account(alerted, holders, limit, *sort_keys)
    same_city = col("city") == col("account_city")
    return latest_alerts.select(
        "alert_id",
        "txn_id",
        "customer_name",
        "account_type",
        format_money("amount").alias("amount"),
        "txn_type",
        "rule_triggered",
        "txn_date",
        when(same_city, CITY_SAME).otherwise(CITY_MISMATCH).alias("city_flag"),
    )


def high_frequency_detail(
    transactions: DataFrame,
    accounts: DataFrame,
    threshold: int = HIGH_FREQUENCY_DAILY_TXNS,
    limit: int | None = 15,
) -> DataFrame:
    """Return the top account-days by transaction count, with account type and flagged count."""
    return reports.busiest_days(transactions, accounts, threshold, limit).select(
        "account_id",
        "customer_name",
        "account_type",
        "txn_day",
        "txns_that_day",
        "flagged_count",
    )


def flag_split(transactions: DataFrame) -> DataFrame:
    """Return counts and percentages of clean and flagged transactions. Nulls count as clean."""
    counts = transactions.agg(
        count("*").alias("txns"),
        (count("*") - flagged_count()).alias("Clean"),
        flagged_count().alias("Flagged"),
    )
    pct = percentage(col("total"), col("txns"), 2).cast("decimal(5,2)")
    return (
        counts.unpivot("txns", ["Clean", "Flagged"], "status", "total")
        .filter("total > 0")
        .select("status", "total", pct.alias("pct"))
    )


def build_datasets(
    transactions: DataFrame,
    accounts: DataFrame,
    alerts: DataFrame,
    account_type: str = ALL_TYPES,
    today: date | None = None,
) -> dict[str, DataFrame]:
    """Build the dashboard datasets, keyed by name. Only the KPIs and trend are filtered by type."""
    totals = materialize(reports.account_totals(transactions))
    by_day = None
    if account_type == ALL_TYPES:
        by_day = _recent_totals(
            transactions, today, TREND_DAYS, lowest_id=F.min("txn_id")
        )
        # There is only one row per day, so use a single partition to sort without a shuffle.
        by_day = materialize(by_day).coalesce(1)
    return {
        "types": account_types(accounts),
        "kpi": compute_kpis(totals, accounts, alerts, account_type),
        "trend": daily_trend_for_account_type(
            transactions, accounts, account_type, today, by_day=by_day
        ),
        "by_type": _flagged_by_type(totals, accounts),
        "by_rule": alerts_by_rule(alerts),
        "recent": recent_alerts(transactions, accounts, alerts, by_day=by_day),
        "high_frequency": high_frequency_detail(transactions, accounts),
    }


def build_filtered_datasets(
    transactions: DataFrame,
    accounts: DataFrame,
    alerts: DataFrame,
    account_type: str,
    today: date | None = None,
) -> dict[str, DataFrame]:
    """Build the dashboard datasets, alert card and flag split, all filtered by account type."""
    filtered_txns = filter_transactions_by_account_type(
        transactions, accounts, account_type
    )
    accounts = filter_accounts_by_type(accounts, account_type)
    if account_type != ALL_TYPES:
        alerts = materialize(alerts.join(filtered_txns.select("txn_id"), "txn_id"))
    # Every dataset that reads transactions also joins accounts, which applies the filter.
    datasets = build_datasets(transactions, accounts, alerts, account_type, today)
    del datasets["types"]
    alert_count = alerts.agg(count("*").alias("total_alerts"))
    alert_card = alert_count.withColumn("alerts_text", format_number("total_alerts", 0))
    return {**datasets, "kpi_alerts": alert_card, "split": flag_split(filtered_txns)}


def _get_latest_alerted_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    alerts: DataFrame,
    limit: int | None,
    by_day: DataFrame | None,
) -> DataFrame:
    """Join alerts to transactions, widening the lookback until `limit` rows match an account.

    Older transactions cannot be in the top `limit`, so they need not be shuffled. The choice of
    cutoffs affects only performance, not the final result.
    """
    if limit is not None and not fits_broadcast(alerts):
        for recent_txns in _iter_recent_subsets(transactions, by_day):
            alerted = materialize(alerts.join(recent_txns, "txn_id"))
            if alerted.join(accounts, "account_id", "left_semi").count() >= limit:
                return alerted
    return alerts.join(transactions, "txn_id")


def _iter_recent_subsets(
    transactions: DataFrame, by_day: DataFrame | None
) -> Iterator[DataFrame]:
    """Yield the latest days' transactions, then lazily fall back to sampled quantile cutoffs."""

    def filter_since(cutoff: str) -> DataFrame:
        return transactions.filter(col("txn_date") >= lit(cutoff).cast(TIMESTAMP_NTZ))

    if by_day is not None and (days := _get_recent_days(by_day)):
        # Parquet data skipping works on `txn_id` but not TIMESTAMP_NTZ. Alerts also have `txn_id`.
        min_id = min(
            (day.lowest_id for day in days if day.lowest_id is not None), default=None
        )
        yield filter_since(days[-1].day).filter(col("txn_id") >= min_id)
    cutoffs = percentile_approx("txn_date", _SEARCH_QUANTILES).cast("array<string>")
    yield from map(
        filter_since, transactions.sample(0.01, seed=0).agg(cutoffs).first()[0] or ()
    )


def _get_recent_days(by_day: DataFrame) -> list[Row]:
    """Return the latest days that fit in the widest search's row budget, newest first.

    The result is empty if the latest day alone exceeds the budget.
    """
    days = (
        by_day.orderBy(desc("day"))
        .withColumn("day", col("day").cast("string"))
        .collect()
    )
    totals = [day.total for day in days]
    max_rows = (1 - min(_SEARCH_QUANTILES)) * sum(totals)
    return [
        day
        for day, cumulative in zip(days, accumulate(totals))
        if cumulative <= max_rows
    ]


def _flagged_by_type(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    return (
        totals.join(accounts, "account_id")
        .groupBy("account_type")
        .agg(F.sum("txns").alias("total_transactions"), F.sum("flags").alias("flagged"))
        .orderBy(desc("total_transactions"), "account_type")
    )


def _recent_totals(
    transactions: DataFrame,
    today: date | None,
    lookback_days: int,
    *keys: str,
    **extra_aggs: Column,
) -> DataFrame:
    start_date = (today or date.today()) - timedelta(lookback_days)
    recent = transactions.filter(col("txn_date") >= timestamp_literal(start_date))
    if TRANSACTIONS.partition in transactions.columns:
        recent = recent.filter(
            col(TRANSACTIONS.partition) >= to_date(timestamp_literal(start_date))
        )
    by_day = recent.groupBy(to_date("txn_date").alias("day"), *keys)
    aggregations = {"total": count("*"), "flagged": F.sum("is_flagged"), **extra_aggs}
    return by_day.agg(*(expr.alias(name) for name, expr in aggregations.items()))


def _total_aggregations() -> list[Column]:
    return [
        F.sum("txns").alias("txns"),
        money_total("amount").alias("amount"),
        F.sum("flags").alias("flags"),
    ]


def _with_kpi_cards(
    totals: DataFrame, alerts: DataFrame, *label_columns: str
) -> DataFrame:
    kpis = totals.select(
        *label_columns,
        coalesce("txns", lit(0)).alias("total_txns"),
        F.round(col("amount") / 1_000_000, 2).cast("decimal(20,2)").alias("vol_m"),
        col("flags").alias("flagged"),
        percentage(col("flags"), col("txns"), 2).cast("decimal(7,2)").alias("flag_pct"),
        alerts.agg(count("*")).scalar().alias("total_alerts"),
    )
    return kpis.withColumns(
        {
            "txns_text": format_number("total_txns", 0),
            "volume_text": concat(lit(CURRENCY_SIGN), "vol_m", lit("M")),
            "flagged_text": format_number("flagged", 0),
            "rate_text": concat("flag_pct", lit("%")),
            "alerts_text": format_number("total_alerts", 0),
        }
    )
