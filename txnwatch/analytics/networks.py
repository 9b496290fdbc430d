"""Graph-based risk analysis of accounts linked by shared merchants."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from txnwatch.functions.clock import timestamp_literal, period_number
from txnwatch.functions.figures import flagged_count, is_flagged
from txnwatch.functions.text import has_merchant, merchant_key
from txnwatch.operators.graphs import connected_components, shortest_distances
from txnwatch.operators.joins import laid_out, semi_join
from txnwatch.operators.salting import with_leader
from txnwatch.sources.scratch import IntermediateTables, materialize


def fraud_rings(transactions: DataFrame) -> DataFrame:
    """Find connected components of accounts with flagged visits sharing a merchant and hour."""
    components = connected_components(_flagged_visits(transactions))
    rings = with_leader(components, "component", "node", F.min("node"), how="inner")
    return rings.selectExpr(
        "node AS account_id", "leader AS ring_id", "group_size AS ring_size"
    )


def hops_from_alerted_accounts(
    transactions: DataFrame, alerts: DataFrame, since: datetime
) -> DataFrame:
    """Count fraud ring hops from each account to the nearest one alerted at or after `since`."""
    recent_alerts = alerts.filter(col("flagged_at") >= timestamp_literal(since))
    alerted = semi_join(transactions, recent_alerts, "txn_id")
    sources = alerted.select(col("account_id").alias("node"))
    return shortest_distances(
        _flagged_visits(transactions), sources
    ).withColumnsRenamed({"node": "account_id", "source": "source_account_id"})


def risk_propagation(
    transactions: DataFrame, iterations: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Compute each account's own flag rate and a risk score propagated through shared merchants.

    Each iteration sets a merchant's risk to the visit-weighted mean of its accounts' risks, then
    blends each account's own rate with the visit-weighted mean of its merchants' risks. The edges
    are partitioned once per join key, so only the risk scores are shuffled.
    """
    visits = (
        transactions.filter(has_merchant())
        .groupBy("account_id", merchant_key())
        .agg(count("*").alias("visits"), flagged_count().alias("flagged"))
    )

    def mean_per_visit(total: Column) -> Column:
        return F.sum(total) / F.sum("visits")

    own_rate = mean_per_visit(col("flagged"))
    mean_risk = mean_per_visit(col("risk") * col("visits"))
    blended_risk = own_weight * own_rate + (1 - own_weight) * mean_risk

    with IntermediateTables() as scratch, ExitStack() as stack:
        edges = scratch.materialize(visits)
        join_on_account = stack.enter_context(
            laid_out(edges, "account_id", "merchant_key")
        )
        join_on_merchant = stack.enter_context(
            laid_out(edges, "merchant_key", "account_id")
        )
        risks = scratch.materialize(
            edges.groupBy("account_id").agg(
                own_rate.alias("own_rate"), own_rate.alias("risk")
            )
        )
        for _ in range(iterations):
            merchants = (
                join_on_account(risks)
                .groupBy("merchant_key")
                .agg(mean_risk.alias("risk"))
            )
            accounts = join_on_merchant(merchants).groupBy("account_id")
            updated_risks = accounts.agg(
                own_rate.alias("own_rate"), blended_risk.alias("risk")
            )
            risks = scratch.materialize(updated_risks, replacing=risks)
        return materialize(risks)


def _flagged_visits(transactions: DataFrame) -> DataFrame:
    hour = period_number("txn_date", timedelta(hours=1)).alias("hour")
    return transactions.filter(is_flagged() & has_merchant()).select(
        col("account_id").alias("node"), struct(merchant_key(), hour).alias("group")
    )
