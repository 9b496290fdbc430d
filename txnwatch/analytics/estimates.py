"""Approximate metrics based on mergeable sketches, which stay small regardless of input size."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    to_date,
    unix_date,
    when,
)

from txnwatch.analytics.dashboard import TREND_DAYS
from txnwatch.functions.figures import cents, is_flagged
from txnwatch.functions.text import has_merchant, merchant_key
from txnwatch.operators.joins import with_account
from txnwatch.schema import MONEY
from txnwatch.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# This KLL sketch size keeps the rank error below 0.02% with 99% confidence.
_QUANTILE_ITEMS = 16_384

_MERGE_BUCKETS = 256


def active_accounts(
    transactions: DataFrame, lookback_days: int = TREND_DAYS
) -> DataFrame:
    """Estimate distinct accounts per day, and over that day plus the preceding `lookback_days`."""
    account_id = col("account_id")
    daily_sketches = (
        transactions.withColumn("lane", _merge_bucket())
        .groupBy(to_date("txn_date").alias("day"), "lane")
        .agg(
            count("*").alias("txns"),
            hll_sketch_agg(account_id, _REGISTER_BITS).alias("active"),
            hll_sketch_agg(when(is_flagged(), account_id), _REGISTER_BITS).alias(
                "flagged"
            ),
        )
        .groupBy("day")
        .agg(
            F.sum("txns").alias("txns"),
            *(hll_union_agg(sketch).alias(sketch) for sketch in ("active", "flagged")),
        )
    )

    # Split dates into blocks the size of the sliding window. Each window is then a prefix of one
    # block plus a suffix of the previous block, so two running unions cover every window.
    epoch_day = unix_date("day")
    events = daily_sketches.select(
        "*",
        inline(
            array(
                _sweep_event(epoch_day, direction=1, adds=True, reads=True),
                _sweep_event(epoch_day, direction=-1, adds=True, reads=False),
                _sweep_event(
                    epoch_day - lookback_days, direction=-1, adds=False, reads=True
                ),
            )
        ),
    )
    window = (
        Window.partitionBy("direction", floor(col("at") / (lookback_days + 1)))
        .orderBy(col("at") * col("direction"), desc("adds"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_unions = {
        f"{sketch}_so_far": hll_union_agg(when(col("adds"), col(sketch)), True).over(
            window
        )
        for sketch in ("active", "flagged")
    }

    def estimate_distinct(sketch: str) -> Column:
        # An empty union has fewer registers and would reduce the precision of the merged sketch.
        non_empty = when(hll_sketch_estimate(sketch) > 0, col(sketch))
        return hll_sketch_estimate(hll_union_agg(non_empty, True))

    return (
        events.withColumns(running_unions)
        .filter("reads")
        .groupBy("day", "txns")
        .agg(
            F.max(hll_sketch_estimate("active")).alias("accounts_day"),
            estimate_distinct("active_so_far").alias(f"accounts_{lookback_days}d"),
            estimate_distinct("flagged_so_far").alias(
                f"flagged_accounts_{lookback_days}d"
            ),
        )
    )


def amount_quantiles(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate amount percentiles per account type and transaction type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    group_keys = "account_type", "txn_type"

    def estimate_quantile(rank: float) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(rank))
        cents_or_null = when(isnotnull("max_amount"), quantile_cents)
        return (cents_or_null.cast("decimal(15,0)") / 100).cast(MONEY)

    return (
        with_account(transactions, accounts.select("account_id", "account_type"))
        .withColumn("lane", _merge_bucket())
        .groupBy(*group_keys, "lane")
        .agg(
            count("*").alias("txns"),
            F.max("amount").alias("max_amount"),
            kll_sketch_agg_bigint(cents("amount"), _QUANTILE_ITEMS).alias("sketch"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("txns").alias("txns"),
            F.max("max_amount").alias("max_amount"),
            kll_merge_agg_bigint("sketch", _QUANTILE_ITEMS).alias("sketch"),
        )
        .withColumns(
            {name: estimate_quantile(rank) for name, rank in quantiles.items()}
        )
        .drop("sketch")
    )


def heavy_hitter_merchants(
    transactions: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return merchants that account for at least `min_share` of transactions with a merchant.

    A frequent-items sketch yields at most 2 / `min_share` candidates with no false negatives, and
    a second scan counts only those. The long tail of low-volume merchants is never shuffled.
    """
    visits = transactions.filter(has_merchant()).select(merchant_key())
    # Four counters per candidate keep the frequency error below a third of `min_share`.
    top_k = math.ceil(2 / min_share)
    candidates = (
        visits.withColumn("lane", _merge_bucket())
        .groupBy("lane")
        .agg(expr(f"approx_top_k_accumulate(merchant_key, {4 * top_k}) AS sketch"))
        .groupBy(lit("all"))
        .agg(expr(f"approx_top_k_combine(sketch, {4 * top_k}) AS sketch"))
        .selectExpr(
            f"explode(approx_top_k_estimate(sketch, {top_k}).item) AS candidate"
        )
    )
    counts = materialize(
        visits.join(
            broadcast(candidates), col("merchant_key") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("merchant_key"))
        .agg(count("*").alias("est_txns"))
    )
    is_heavy_hitter = col("est_txns") >= lit(Decimal(str(min_share))) * col("all_txns")
    return counts.withColumn("all_txns", counts.agg(F.sum("est_txns")).scalar()).filter(
        col("merchant_key").isNotNull() & is_heavy_hitter
    )


def _merge_bucket() -> Column:
    """Return a bucket for two-stage merging, so no task merges all of a group's partial sketches."""
    return spark_partition_id() % _MERGE_BUCKETS


def _sweep_event(epoch_day: Column, direction: int, adds: bool, reads: bool) -> Column:
    return struct(
        epoch_day.alias("at"),
        lit(direction).alias("direction"),
        lit(adds).alias("adds"),
        lit(reads).alias("reads"),
    )
