"""Generate new alerts, and validate and enrich existing ones."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_dt_interval,
    struct,
    when,
)

from txnwatch.analytics.detectors import account_timeline
from txnwatch.functions.clock import seconds_between
from txnwatch.functions.draws import DEFAULT_SEED, SeededRandom
from txnwatch.functions.figures import is_flagged
from txnwatch.operators.joins import anti_join
from txnwatch.operators.numbering import assign_ids
from txnwatch.operators.quantiles import percentile, group_with_ranks, value_counts
from txnwatch.operators.timelines import Span, Timeline, sessionize, with_span_totals
from txnwatch.schema import ALERTS, MONEY_TOTAL, RULE_LABELS
from txnwatch.sources.scratch import materialize

# Maximum expected delay between a transaction and its alert. The minimum is one second.
ALERT_DEADLINE_SECONDS = 300


def alerts_for_flags(
    transactions: DataFrame, alerts: DataFrame, first_id: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Create an alert for each flagged transaction that does not have one.

    The flag does not record which rule set it, so the rule label is chosen at random.
    """
    flagged = transactions.filter(is_flagged()).select("txn_id", "txn_date")
    unalerted = anti_join(flagged, alerts, "txn_id")
    label = SeededRandom("txn_id", seed).one_of("label", RULE_LABELS)
    return _build_alerts(unalerted.withColumn("rule_triggered", label), first_id, seed)


def alerts_for_hits(
    hits: DataFrame, alerts: DataFrame, first_id: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Create an alert for each rule hit (`txn_id`, `txn_date`, `rule_triggered`) that lacks one."""
    unalerted = anti_join(hits, alerts, "txn_id", "rule_triggered")
    return _build_alerts(unalerted, first_id, seed)


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the earliest alert per transaction and rule, with the original count in `copies`."""
    groups = alerts.groupBy("txn_id", "rule_triggered").agg(
        F.min(struct("flagged_at", "alert_id")).alias("first"),
        count("*").alias("copies"),
    )
    return groups.select(
        "first.alert_id", "txn_id", "rule_triggered", "first.flagged_at", "copies"
    )


def flag_alert_reconciliation(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Report mismatches, expecting one alert per flagged transaction and no other alerts."""
    flags = transactions.select("txn_id", "is_flagged", lit(True).alias("stored"))
    counts = alerts.groupBy("txn_id").count()
    alert_count = coalesce("count", lit(0))
    issue = (
        when(col("stored").isNull(), "missing_transaction")
        .when(~is_flagged() & (alert_count > 0), "alert_without_flag")
        .when(is_flagged() & (alert_count == 0), "flag_without_alert")
        .when(alert_count > 1, "several_alerts")
    )
    return (
        flags.join(counts, "txn_id", "full")
        .select(
            "txn_id",
            "is_flagged",
            alert_count.alias("alert_count"),
            issue.alias("issue"),
        )
        .filter(col("issue").isNotNull())
    )


def alert_latency(alerts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute exact latency percentiles in seconds and early/overdue alert counts per rule."""
    joined = alerts.join(transactions.select("txn_id", "txn_date"), "txn_id")
    latencies = value_counts(
        joined, "rule_triggered", seconds_between("txn_date", "flagged_at")
    )

    def count_alerts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return group_with_ranks(latencies, "rule_triggered").agg(
        F.sum("copies").alias("alert_count"),
        count_alerts_if(col("value") < 0).alias("early"),
        count_alerts_if(col("value") > ALERT_DEADLINE_SECONDS).alias("overdue"),
        *(percentile(percent).alias(f"p{percent}_seconds") for percent in (50, 95, 99)),
        F.max("value").alias("max_seconds"),
    )


def alert_context(
    alerts: DataFrame,
    transactions: DataFrame,
    activity_window: timedelta = timedelta(hours=24),
    alert_lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Enrich each alert with the account's activity before and after, and its prior alert count."""
    account_alerts = materialize(
        alerts.join(transactions, "txn_id").select(
            "alert_id", "txn_id", "account_id", "txn_date", "flagged_at"
        )
    )
    with_activity = with_span_totals(
        Timeline(
            account_alerts.drop("flagged_at"), "account_id", "txn_date", "alert_id"
        ),
        account_timeline(transactions),
        {"before": Span.before(activity_window), "after": Span.after(activity_window)},
        txns=lit(1),
        amount=col("amount"),
    )
    timeline = Timeline(
        account_alerts.drop("txn_id", "txn_date"),
        "account_id",
        "flagged_at",
        "alert_id",
    )
    with_history = with_span_totals(
        timeline, timeline, {"before": Span.before(alert_lookback)}, alerts=lit(1)
    )
    prior_alerts = with_history.select(
        "alert_id", col("alerts_before").alias("prior_alerts")
    )
    return with_activity.drop("txn_date").join(prior_alerts, "alert_id")


def alert_cases(
    alerts: DataFrame,
    transactions: DataFrame,
    session_gap: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Sessionize each account's alerts into cases that close after `session_gap` of inactivity."""
    account_alerts = materialize(
        alerts.join(transactions, "txn_id").select(
            "alert_id", "account_id", "flagged_at", "amount"
        )
    )
    timeline = Timeline(account_alerts, "account_id", "flagged_at", "alert_id")
    return sessionize(timeline, session_gap, min_rows=1, amount=col("amount")).select(
        col("first_id").alias("first_alert_id"),
        "account_id",
        col("started_at").alias("opened_at"),
        col("ended_at").alias("last_alert_at"),
        col("row_count").alias("total_alerts"),
        col("amount").cast(MONEY_TOTAL).alias("total_flagged_amount"),
    )


def _build_alerts(hits: DataFrame, first_id: int, seed: int) -> DataFrame:
    delay = SeededRandom("txn_id", seed).integer("delay", 1, ALERT_DEADLINE_SECONDS)
    with_ids = assign_ids(
        materialize(hits), "alert_id", ("txn_id", "rule_triggered"), first_id
    )
    flagged_at = col("txn_date") + make_dt_interval(secs=delay)
    return ALERTS.conform(with_ids.withColumn("flagged_at", flagged_at))
