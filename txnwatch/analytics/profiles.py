"""Risk and volume aggregates by account, branch, merchant and period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    grouping_id,
    lag,
    lit,
    row_number,
    struct,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from txnwatch.analytics.reports import daily_sums_by_type
from txnwatch.analytics.rules import DEFAULT_RULES, Rules, home_cities, is_away
from txnwatch.functions.figures import flagged_count, is_flagged, money_total
from txnwatch.functions.spread import mean_and_stddev, outlier_threshold
from txnwatch.functions.text import has_merchant, collate_ci_ai, merchant_key
from txnwatch.operators.cuts import RangeBoundaries
from txnwatch.operators.joins import semi_join
from txnwatch.schema import MONEY


def account_risk_profile(
    accounts: DataFrame,
    transactions: DataFrame,
    alerts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per account with its activity, location, flag and alert metrics.

    Each set of metrics is aggregated to one row per account before joining to avoid fan-out.
    """
    profiles = (
        accounts.select("account_id")
        .join(_aggregate_activity(transactions, rules), "account_id", "left")
        .join(_aggregate_locations(transactions, accounts), "account_id", "left")
        .join(_aggregate_alerts(transactions, alerts), "account_id", "left")
    )
    return profiles.select(
        "account_id",
        *_fill_nulls_with_zero("txns", "total_amount"),
        "last_txn_date",
        *_fill_nulls_with_zero(
            "active_days", "busiest_day_txns", "night_txns", "away_txns", "cities"
        ),
        *_fill_nulls_with_zero("flagged", "alert_count"),
        "top_rule",
    )


def branch_watchlist(
    accounts: DataFrame,
    transactions: DataFrame,
    alerts: DataFrame,
    limit_per_branch: int = 3,
) -> DataFrame:
    """Return each branch's top accounts by total amount of alerted transactions."""
    exposure = (
        semi_join(transactions, alerts, "txn_id")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("alerted_txns"),
            money_total("amount").alias("alerted_amount"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so large branches do not cause skew.
    by_exposure = Window.partitionBy("branch").orderBy(
        desc("alerted_amount"), "account_id"
    )
    return (
        exposure.join(accounts, "account_id")
        .withColumn("branch_rank", row_number().over(by_exposure))
        .filter(col("branch_rank") <= limit_per_branch)
        .select(
            "branch",
            "branch_rank",
            "account_id",
            "customer_name",
            "alerted_txns",
            "alerted_amount",
        )
    )


def merchant_risk(transactions: DataFrame) -> DataFrame:
    """Compute each merchant's flag rate and its `lift` over the rate across all merchants."""
    merchant_txns = transactions.filter(has_merchant())
    overall_rate = merchant_txns.agg(try_divide(flagged_count(), F.count("*"))).scalar()
    return (
        merchant_txns.groupBy(merchant_key(), "account_id")
        .agg(*_volume_aggregations())
        .groupBy("merchant_key")
        .agg(
            *_volume_rollup_aggregations(),
            F.count("*").alias("account_count"),
            count_if(col("flagged") > 0).alias("flagged_accounts"),
        )
        .withColumn("flag_rate", col("flagged") / col("txns"))
        .withColumn("lift", try_divide("flag_rate", overall_rate))
    )


def volume_cube(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cube volume and exact active account counts by account type, transaction type and month.

    `rolled_up` is the grouping ID, with bit values 4, 2 and 1 marking which of these dimensions
    are rolled up. Each account has one type and is counted only in its first cell of each
    subtotal, which makes the distinct account counts additive.
    """
    dimensions = ["account_type", "txn_type", "txn_month"]
    by_type = Window.partitionBy("account_id").orderBy("txn_type", "txn_month")
    by_month = Window.partitionBy("account_id", "txn_month").orderBy("txn_type")
    is_first = row_number().over(by_type) == 1
    # Order matters: these entries are indexed by the two low bits of `rolled_up`.
    count_indicators = {
        "in_cell": lit(True),
        "in_type": is_first
        | ~lag("txn_type").over(by_type).eqNullSafe(col("txn_type")),
        "in_month": row_number().over(by_month) == 1,
        "in_all": is_first,
    }
    return (
        _aggregate_monthly_volume(transactions)
        .withColumns(count_indicators)
        .join(accounts.select("account_id", "account_type"), "account_id")
        .groupBy(*dimensions)
        .agg(
            *_volume_rollup_aggregations(),
            *(count_if(name).alias(name) for name in count_indicators),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *_volume_rollup_aggregations(),
            array(*map(F.sum, count_indicators)).alias("active"),
        )
        .withColumn("active_accounts", expr("active[rolled_up % 4]"))
        .select(
            "rolled_up",
            "account_type",
            "txn_type",
            "txn_month",
            "txns",
            "total_amount",
            "flagged",
            "active_accounts",
        )
    )


def flag_spikes(
    transactions: DataFrame,
    accounts: DataFrame,
    baseline_days: int = 28,
    sigmas: float = 3,
    min_flagged: int = 3,
) -> DataFrame:
    """Return days on which an account type's flag count spikes above its trailing baseline.

    Days without flags count as zero. A day is evaluated only if a full baseline precedes it.
    """
    daily_flags = daily_sums_by_type(
        transactions.filter(is_flagged()), accounts, flagged=lit(1)
    )
    by_day = Window.partitionBy("account_type").orderBy(unix_date("day"))
    baseline_window = by_day.rangeBetween(-baseline_days, -1)
    count = col("flagged").cast(MONEY)
    mean, stddev = mean_and_stddev(
        lit(baseline_days),
        coalesce(F.sum(count).over(baseline_window), lit(0)),
        coalesce(F.sum(count * count).over(baseline_window), lit(0)),
    )
    first_day = transactions.agg(to_date(F.min("txn_date"))).scalar()
    return (
        daily_flags.select(
            "account_type",
            "day",
            "flagged",
            mean.alias("baseline_mean"),
            outlier_threshold(mean, stddev, sigmas).alias("threshold"),
        )
        .filter((col("flagged") >= min_flagged) & (col("flagged") > col("threshold")))
        .filter(datediff("day", first_day) >= baseline_days)
    )


def _aggregate_activity(transactions: DataFrame, rules: Rules) -> DataFrame:
    daily_activity = transactions.groupBy("account_id", to_date("txn_date")).agg(
        *_volume_aggregations(),
        F.max("txn_date").alias("last"),
        count_if(rules.is_night()).alias("night"),
    )
    return daily_activity.groupBy("account_id").agg(
        *_volume_rollup_aggregations(),
        F.max("last").alias("last_txn_date"),
        F.count("*").alias("active_days"),
        F.max("txns").alias("busiest_day_txns"),
        F.sum("night").alias("night_txns"),
    )


def _aggregate_locations(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count each account's distinct cities and transactions outside its home city.

    Pre-aggregating applies the collation once per account and spelling, not once per transaction.
    """
    city_counts = transactions.groupBy("account_id", "city").count()
    away_txns = F.sum(when(is_away(), col("count")))
    return (
        city_counts.join(home_cities(accounts), "account_id")
        .groupBy("account_id")
        .agg(
            away_txns.alias("away_txns"),
            count_distinct(collate_ci_ai("city")).alias("cities"),
        )
    )


def _aggregate_alerts(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    rule_counts = (
        alerts.join(transactions, "txn_id")
        .groupBy("account_id", "rule_triggered")
        .count()
    )
    most_frequent_rule = F.min(struct(-col("count"), "rule_triggered"))[
        "rule_triggered"
    ]
    return rule_counts.groupBy("account_id").agg(
        F.sum("count").alias("alert_count"), most_frequent_rule.alias("top_rule")
    )


def _aggregate_monthly_volume(transactions: DataFrame) -> DataFrame:
    """Aggregate volume by account, transaction type and month, keeping partition sizes bounded.

    Most groups have only one or two rows, so map-side aggregation would use a lot of memory for
    little gain. Only hot accounts are pre-aggregated, so their raw rows do not land in one task.
    """
    boundaries = RangeBoundaries(transactions.select("account_id", "txn_date"))
    is_hot_key = coalesce(boundaries.is_cut, lit(False))
    group_keys = ["account_id", "txn_type", "txn_month"]
    txns_with_month = transactions.withColumn(
        "txn_month", trunc(to_date("txn_date"), "month")
    )
    hot_key_totals = (
        txns_with_month.filter(is_hot_key)
        .groupBy(*group_keys)
        .agg(*_volume_aggregations())
    )
    other_txns = txns_with_month.filter(~is_hot_key).select(
        *group_keys, lit(1), "amount", is_flagged().cast("int")
    )
    repartitioned = hot_key_totals.union(other_txns).repartition(
        boundaries.partitions, "account_id"
    )
    return repartitioned.groupBy(*group_keys).agg(*_volume_rollup_aggregations())


def _volume_aggregations() -> list[Column]:
    return [
        F.count("*").alias("txns"),
        money_total("amount").alias("total_amount"),
        flagged_count().alias("flagged"),
    ]


def _volume_rollup_aggregations() -> list[Column]:
    return [
        F.sum("txns").alias("txns"),
        money_total("total_amount").alias("total_amount"),
        F.sum("flagged").alias("flagged"),
    ]


def _fill_nulls_with_zero(*columns: str) -> list[Column]:
    return [zeroifnull(column).alias(column) for column in columns]
