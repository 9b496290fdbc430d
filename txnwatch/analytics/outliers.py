"""Variants of the high-value rule that avoid look-ahead bias or are robust to extreme amounts."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    floor,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from txnwatch.analytics.detectors import TXN_SUMMARY_COLUMNS, account_timeline
from txnwatch.analytics.rules import DEFAULT_RULES, Rules, amount_profiles
from txnwatch.functions.figures import cents
from txnwatch.functions.spread import (
    is_outlier_candidate,
    mean_and_stddev,
    outlier_threshold,
)
from txnwatch.operators.joins import with_account
from txnwatch.operators.quantiles import median, group_with_ranks, value_counts
from txnwatch.operators.slices import SlicedWindows
from txnwatch.operators.timelines import with_prior_totals
from txnwatch.sources.scratch import IntermediateTables, materialize

# Median absolute deviations (MADs) equivalent to three standard deviations for normal data.
MAD_MULTIPLIER = Decimal("4.4478")

# Maximum number of rows per account collected into a single array.
_CHUNK_ROWS = 100_000


def prior_history_outliers(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES, min_history: int = 10
) -> DataFrame:
    """Return high-value outliers relative to the account's strictly earlier transactions."""
    history = with_prior_totals(
        account_timeline(transactions.select(*TXN_SUMMARY_COLUMNS)), **_moments()
    )
    mean, stddev = mean_and_stddev(*map(col, _moments()))
    return (
        history.filter((col("txns") >= min_history) & _is_outlier_candidate(rules))
        .select(
            *TXN_SUMMARY_COLUMNS,
            col("txns").alias("prior_txns"),
            mean.alias("prior_mean"),
            outlier_threshold(mean, stddev, rules.sigmas).alias("threshold"),
        )
        .filter("amount > threshold")
    )


def median_outliers(
    transactions: DataFrame, multiplier: Decimal = MAD_MULTIPLIER
) -> DataFrame:
    """Return transactions more than `multiplier` MADs above their account's median amount."""
    # Work in quarter cents so that both the median and the MAD are integers.
    quarter_cents = cents("amount") * 4
    median_expr = median().cast("bigint")
    amount_counts = value_counts(transactions, "account_id", quarter_cents)
    medians = materialize(
        group_with_ranks(amount_counts, "account_id").agg(median_expr.alias("centre"))
    )
    abs_deviation = F.abs(col("value") - col("centre"))
    with_median = with_account(amount_counts, medians, row_id="value")
    deviations = materialize(with_median.withColumn("value", abs_deviation))
    thresholds = materialize(
        group_with_ranks(deviations, "account_id")
        .agg(F.min("centre").alias("centre"), median_expr.alias("deviation"))
        .filter("deviation > 0")
        .withColumn(
            "limit", col("centre") + (col("deviation") * multiplier).cast("bigint")
        )
    )
    return (
        with_account(transactions, thresholds)
        .filter(quarter_cents > col("limit"))
        .select(
            "txn_id",
            "account_id",
            "amount",
            (col("centre") / 400).alias("median_amount"),
            (col("deviation") / 400).alias("median_deviation"),
        )
    )


def clipped_outliers(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES, chunk_rows: int = _CHUNK_ROWS
) -> DataFrame:
    """Return outliers removed by sigma clipping, i.e. repeating the high-value rule to convergence.

    Iterations do not rescan the table. The remaining rows are always an account's smallest amounts,
    so running sums ordered by amount give every possible threshold. Each removal lowers the
    threshold, so the only candidates are the few rows that are outliers among amounts up to theirs.
    """
    amounts = transactions.select("txn_id", "account_id", "amount")
    with_cents = amounts.withColumn("cents", cents("amount"))
    preceding_moments = (col(name) - term for name, term in _moments().items())
    candidates = materialize(
        SlicedWindows(with_cents, "account_id", ("cents", "txn_id"))
        .with_running_sums(with_cents, **_moments())
        .filter(_is_outlier_candidate(rules))
        .select(
            *amounts.columns,
            floor(col("txns") / chunk_rows).alias("chunk"),
            outlier_threshold(*mean_and_stddev(*preceding_moments), rules.sigmas).alias(
                "lowered"
            ),
        )
    )
    initial = amount_profiles(transactions, rules).select(
        "account_id", array("threshold")
    )
    with IntermediateTables() as scratch:
        chains = _extend_threshold_chains(
            candidates, initial.toDF("account_id", "thresholds"), scratch
        )
        applied_thresholds = materialize(chains)
    rounds_passed = size(
        F.filter("thresholds", lambda threshold: threshold >= col("amount"))
    )
    return (
        with_account(candidates, applied_thresholds)
        .filter(col("amount") > element_at("thresholds", -1))
        .withColumn("round_no", rounds_passed + 1)
        .withColumn("threshold", element_at("thresholds", col("round_no")))
        .select(*amounts.columns, "round_no", "threshold")
    )


def _extend_threshold_chains(
    candidates: DataFrame, chains: DataFrame, scratch: IntermediateTables
) -> DataFrame:
    """Append the threshold of every subsequent clipping round to each account's `thresholds`.

    A candidate's `lowered` is the threshold after removing it and all larger amounts. Each pass
    processes one chunk per account in descending order, skipping chunks already fully clipped.
    """
    entries = sort_array(collect_list(struct("amount", "txn_id", "lowered")), asc=False)
    min_entry = element_at("entries", -1)
    current_threshold = element_at("thresholds", -1)
    is_clipped = min_entry["amount"] > current_threshold
    initial = struct(
        "thresholds", coalesce("lowered", current_threshold).alias("lowered")
    )
    converged = []
    while True:
        chains = scratch.materialize(
            candidates.groupBy("account_id", "chunk")
            .agg(entries.alias("entries"))
            .join(chains, "account_id")
            .groupBy("account_id", "thresholds")
            .agg(
                min_by(min_entry["lowered"], when(is_clipped, col("chunk"))).alias(
                    "lowered"
                ),
                max_by("entries", when(~is_clipped, col("chunk"))).alias("entries"),
                count_if(~is_clipped).alias("chunks_left"),
            )
            .withColumn(
                "walked",
                aggregate("entries", initial, _trim_next_candidate)["thresholds"],
            )
            .withColumn("thresholds", coalesce("walked", "thresholds"))
            .select(
                "account_id",
                "thresholds",
                ((col("chunks_left") > 1) & is_clipped).alias("more"),
            )
        )
        converged.append(chains.filter("NOT more"))
        chains = chains.filter("more").drop("more")
        if chains.isEmpty():
            return reduce(DataFrame.unionByName, converged)
        pending_candidates = with_account(candidates, chains, "left_semi")
        candidates = scratch.materialize(pending_candidates, replacing=candidates)


def _trim_next_candidate(chain: Column, entry: Column) -> Column:
    """Clip a candidate above the lowered threshold, adding a round if the current one keeps it."""
    thresholds = chain["thresholds"]
    next_threshold = chain["lowered"]
    is_retained = entry["amount"] <= element_at(thresholds, -1)
    extended = when(is_retained, array_append(thresholds, next_threshold)).otherwise(
        thresholds
    )
    updated_chain = struct(
        extended.alias("thresholds"), entry["lowered"].alias("lowered")
    )
    return when(entry["amount"] > next_threshold, updated_chain).otherwise(chain)


def _moments() -> dict[str, Column]:
    amount = col("amount")
    return {"txns": lit(1), "total": amount, "squares": amount * amount}


def _is_outlier_candidate(rules: Rules) -> Column:
    return is_outlier_candidate(col("amount"), *map(col, _moments()), rules.sigmas)
