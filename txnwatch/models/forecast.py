"""Daily transaction and flag volume forecasts per account type."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import fmean, pvariance

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    try_element_at,
    when,
    zeroifnull,
)

from txnwatch.functions.clock import timestamp_literal
from txnwatch.functions.figures import is_flagged

_DAY = timedelta(days=1)
_DAYS_PER_WEEK = 7

# Forecasts below this threshold, including negative ones, are reported as zero.
_EPSILON = 1e-6


def daily_volume_forecast(
    transactions: DataFrame,
    accounts: DataFrame,
    first_day: date,
    last_day: date,
    days_ahead: int = 28,
) -> DataFrame:
    """Forecast daily transaction and flag counts per account type after `last_day`.

    Each zero-filled daily series is fitted by least squares with a level per weekday and a shared
    slope. The fit needs only two sums per weekday, so the full series is never collected.
    """
    history_days = (last_day - first_day).days + 1
    if history_days <= _DAYS_PER_WEEK:
        raise ValueError(
            "a weekly pattern and a trend need more than a week of history"
        )
    origin = to_date(timestamp_literal(first_day))
    txn_date = col("txn_date")
    day_index = datediff(to_date("txn_date"), origin).cast("bigint")
    metrics = {"txns": lit(1), "flagged": is_flagged().cast("int")}
    terms = {
        **metrics,
        **{f"{name}_moment": value * day_index for name, value in metrics.items()},
    }
    per_weekday = (
        transactions.filter(
            (txn_date >= timestamp_literal(first_day))
            & (txn_date < timestamp_literal(last_day + _DAY))
        )
        .groupBy(
            "account_id", (day_index % _DAYS_PER_WEEK).cast("int").alias("weekday")
        )
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .join(accounts.select("account_id", "account_type"), "account_id")
        .groupBy("account_type", "weekday")
        .agg(*(F.sum(name).alias(name) for name in terms))
    )

    # Weekdays are numbered from the first day of the history.
    days_by_weekday = [
        range(weekday, history_days, _DAYS_PER_WEEK)
        for weekday in range(_DAYS_PER_WEEK)
    ]
    day_count = lit([len(days) for days in days_by_weekday])[col("weekday")]
    mean_day_index = lit([fmean(days) for days in days_by_weekday])[col("weekday")]
    sum_of_squares = sum(len(days) * pvariance(days) for days in days_by_weekday)

    def fit(name: str) -> Column:
        slope = (
            F.sum(col(f"{name}_moment") - mean_day_index * col(name)) / sum_of_squares
        )
        levels = map_from_entries(
            collect_list(struct("weekday", col(name) / day_count))
        )
        return struct(slope.alias("slope"), levels.alias("levels")).alias(name)

    def predict(name: str) -> Column:
        level = zeroifnull(try_element_at(f"{name}.levels", "weekday"))
        value = level + col(f"{name}.slope") * (col("number") - mean_day_index)
        return when(value >= _EPSILON, value).otherwise(0.0).alias(f"expected_{name}")

    forecast_days = sequence(lit(history_days), lit(history_days + days_ahead - 1))
    return (
        per_weekday.groupBy("account_type")
        .agg(*map(fit, metrics))
        .withColumn("number", explode(forecast_days))
        .withColumn("weekday", col("number") % _DAYS_PER_WEEK)
        .select(
            "account_type",
            date_add(origin, "number").alias("day"),
            *map(predict, metrics),
        )
    )
