"""Evaluate the rules against stored flags, stored alerts and alternative thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from txnwatch.analytics.rules import (
    DEFAULT_RULES,
    RULE_COLUMNS,
    Rules,
    account_histories,
    amount_profiles,
    any_rule_fired,
    apply_rules,
    fired_rules,
    seconds_since_previous,
)
from txnwatch.functions.figures import flagged_count, is_flagged
from txnwatch.functions.spread import outlier_threshold

ANY_RULE = "Any"

# Candidate values per rule: standard deviations, minutes, minimum amounts and multiples.
SWEEP_SETTINGS = {
    "high_value": (2, 3, 4, 5),
    "rapid": (1, 5, 10, 30),
    "late_night": (25_000, 50_000, 100_000, 200_000),
    "round_amount": (100, 1_000, 5_000, 10_000),
}


def rule_backtest(
    transactions: DataFrame, accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute hit count, precision and recall per rule and overall, using flags as ground truth.

    `sole_hits` counts the hits on which no other rule fired.
    """
    hit_columns = fired_rules()
    is_sole_hit = sum(hit.cast("int") for hit in hit_columns.values()) == 1
    flagged = is_flagged()
    metrics = [
        struct(
            lit(label).alias("rule_triggered"),
            count_if(hit).alias("hits"),
            count_if(hit & flagged).alias("flagged_hits"),
            count_if(hit & is_sole_hit).alias("sole_hits"),
        )
        for label, hit in {**hit_columns, ANY_RULE: any_rule_fired()}.items()
    ]
    return (
        apply_rules(transactions, accounts, rules)
        .agg(array(*metrics).alias("scores"), flagged_count().alias("flagged"))
        .select(inline("scores"), "flagged")
        .withColumn("hit_precision", try_divide("flagged_hits", "hits"))
        .withColumn("hit_recall", try_divide("flagged_hits", "flagged"))
        .drop("flagged")
    )


def rule_threshold_sweep(
    transactions: DataFrame, settings: Mapping[str, Sequence[int]] = SWEEP_SETTINGS
) -> DataFrame:
    """Count the transactions and accounts each rule would match at each setting, in one pass."""
    mean = col("account_mean")
    stddev = col("account_stddev")
    thresholds = amount_profiles(transactions).select(
        "account_id",
        *(
            outlier_threshold(mean, stddev, sigmas).alias(f"threshold_{sigmas}")
            for sigmas in settings.get("high_value", ())
        ),
    )
    histories = account_histories(transactions)
    enriched_txns = histories.lookup(
        histories.with_previous(transactions, "txn_date"), thresholds
    )

    trials = {
        f"{rule}_{value}": (rule, value)
        for rule in settings
        for value in settings[rule]
    }
    hit_columns = (
        _rule_condition(*trial).eqNullSafe(True).alias(name)
        for name, trial in trials.items()
    )
    per_account = (
        enriched_txns.withColumn("pause", seconds_since_previous())
        .select("account_id", "is_flagged", *hit_columns)
        .groupBy("account_id")
        .agg(
            *(count_if(name).alias(f"{name}_hits") for name in trials),
            *(
                count_if(col(name) & is_flagged()).alias(f"{name}_flagged")
                for name in trials
            ),
        )
    )
    metrics = [
        struct(
            lit(rule).alias("rule_name"),
            lit(value).alias("setting"),
            zeroifnull(F.sum(f"{name}_hits")).alias("hits"),
            count_if(col(f"{name}_hits") > 0).alias("hit_accounts"),
            zeroifnull(F.sum(f"{name}_flagged")).alias("flagged_hits"),
        )
        for name, (rule, value) in trials.items()
    ]
    return per_account.agg(array(*metrics).alias("scores")).select(inline("scores"))


def alert_label_audit(
    alerts: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate each alert's label against the rules that actually fire on its transaction."""
    labels = (when(hit, label) for label, hit in sorted(fired_rules().items()))
    verdict = (
        when(~col("rule_triggered").isin(*RULE_COLUMNS), "not_checkable")
        .when(array_contains("rules_hit", col("rule_triggered")), "confirmed")
        .when(any_rule_fired(), "other_rule")
        .otherwise("no_rule")
    )
    return (
        alerts.join(apply_rules(transactions, accounts, rules), "txn_id")
        .withColumn("rules_hit", array_compact(array(*labels)))
        .select(
            "alert_id",
            "txn_id",
            "rule_triggered",
            "rules_hit",
            verdict.alias("verdict"),
        )
    )


def _rule_condition(rule: str, value: int) -> Column:
    match rule:
        case "high_value":
            return col("amount") > col(f"threshold_{value}")
        case "rapid":
            return Rules(rapid_minutes=value).is_rapid(col("pause"))
        case "late_night":
            return Rules(large_amount=value).is_late_night_transfer()
        case "round_amount":
            return Rules(round_multiple=value).is_round_amount()
    raise ValueError(f"there is no rule named {rule}")
