"""The five fraud rules, shared by the worklists, the monitoring run and the streams."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hour,
    lit,
    pmod,
    stddev_pop,
    when,
)

from txnwatch.functions.clock import seconds_between
from txnwatch.functions.spread import outlier_threshold
from txnwatch.functions.text import is_txn_type, equals_ci_ai
from txnwatch.operators.slices import SlicedWindows
from txnwatch.schema import HIGH_VALUE, LATE_NIGHT, OUT_OF_STATE, RAPID, ROUND_AMOUNT

# Maps each rule label to the boolean column that `apply_rules` adds for it.
RULE_COLUMNS = {
    HIGH_VALUE: "high_value",
    RAPID: "rapid",
    OUT_OF_STATE: "out_of_state",
    LATE_NIGHT: "late_night",
    ROUND_AMOUNT: "round_amount",
}


@dataclass(frozen=True)
class Rules:
    """Fraud rule thresholds and the predicates derived from them."""

    sigmas: float = 3
    rapid_minutes: int = 5
    large_amount: int = 100_000
    night_start_hour: int = 0
    night_end_hour: int = 4
    round_multiple: int = 1_000

    @property
    def rapid_gap(self) -> timedelta:
        """Exclusive upper bound of a rapid gap. Minutes are truncated, so 5:59 counts as five."""
        return timedelta(minutes=self.rapid_minutes + 1)

    def is_rapid(self, gap_seconds: Column) -> Column:
        return gap_seconds < int(self.rapid_gap.total_seconds())

    def is_night(self) -> Column:
        """Check whether a transaction falls in the night hours, which may span midnight."""
        hours_since_start = pmod(hour("txn_date") - self.night_start_hour, lit(24))
        return hours_since_start < (self.night_end_hour - self.night_start_hour) % 24

    def is_late_night_transfer(self) -> Column:
        is_large = col("amount") >= self.large_amount
        return is_large & self.is_night() & is_txn_type("Transfer")

    def is_round_amount(self) -> Column:
        amount = col("amount")
        integer_part = col("amount").cast("bigint")
        return (
            (amount > 0)
            & (integer_part % self.round_multiple == 0)
            & (amount == integer_part)
        )


DEFAULT_RULES = Rules()


def is_away() -> Column:
    """Check whether `city` differs from `account_city`; null if there is no matching account."""
    return ~equals_ci_ai("city", "account_city")


def home_cities(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", col("city").alias("account_city"))


def seconds_since_previous() -> Column:
    return seconds_between("prev_txn_date", "txn_date")


def account_histories(transactions: DataFrame) -> SlicedWindows:
    """Return windows over each account's transactions, ordered by time and then by ID."""
    return SlicedWindows(transactions, "account_id", ("txn_date", "txn_id"))


def amount_stddev() -> Column:
    return stddev_pop("amount").alias("account_stddev")


def amount_profiles(
    transactions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Compute each account's full-history amount statistics and high-value `threshold`.

    If `totals` provides per-account `txns`, `amount` and `account_stddev`, `transactions` is not read.
    """
    if totals is None:
        totals = transactions.groupBy("account_id").agg(
            count("*").alias("txns"), F.sum("amount").alias("amount"), amount_stddev()
        )
    mean = (col("amount") / col("txns")).cast("double")
    return totals.select(
        "account_id",
        col("txns").alias("history_txns"),
        col("amount").alias("history_amount"),
        mean.alias("account_mean"),
        "account_stddev",
        outlier_threshold(mean, col("account_stddev"), rules.sigmas).alias("threshold"),
    )


def stateless_rules(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the rules that need only a transaction and its `account_city`, keyed by label."""
    return {
        OUT_OF_STATE: is_away(),
        LATE_NIGHT: rules.is_late_night_transfer(),
        ROUND_AMOUNT: rules.is_round_amount(),
    }


def apply_rules(
    transactions: DataFrame, accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add one boolean column per rule to the transactions, named as in `RULE_COLUMNS`.

    Transactions are shuffled only once: each account's threshold and home city are joined onto
    the same slices used to look up the previous transaction.
    """
    thresholds = amount_profiles(transactions, rules).select("account_id", "threshold")
    account_lookup = thresholds.join(home_cities(accounts), "account_id", "left")
    histories = account_histories(transactions)
    enriched_txns = histories.lookup(
        histories.with_previous(transactions, "txn_date"), account_lookup
    )
    conditions = {
        HIGH_VALUE: col("amount") > col("threshold"),
        RAPID: rules.is_rapid(seconds_since_previous()),
        **stateless_rules(rules),
    }
    hit_columns = (
        conditions[label].eqNullSafe(True).alias(name)
        for label, name in RULE_COLUMNS.items()
    )
    return enriched_txns.select(*transactions.columns, *hit_columns)


def fired_rules() -> dict[str, Column]:
    """Return the columns added by `apply_rules`, keyed by rule label."""
    return {label: col(name) for label, name in RULE_COLUMNS.items()}


def any_rule_fired() -> Column:
    return greatest(*RULE_COLUMNS.values())


def explode_rule_hits(
    df: DataFrame, conditions: Mapping[str, Column], *columns: str
) -> DataFrame:
    """Explode each row into one row per matching condition, with `columns` and `rule_triggered`."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    hits = df.select(*columns, explode(labels).alias("rule_triggered"))
    return hits.filter(col("rule_triggered").isNotNull())


def rule_hits(
    transactions: DataFrame, accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per transaction and triggered rule."""
    return explode_rule_hits(
        apply_rules(transactions, accounts, rules), fired_rules(), "txn_id"
    )


def flag_after_rules() -> Column:
    """Return 1 if any rule fired, otherwise the existing flag. Requires `apply_rules` output."""
    return when(any_rule_fired(), 1).otherwise(col("is_flagged")).cast("tinyint")


def with_hits_flagged(evaluated_txns: DataFrame) -> DataFrame:
    """Flag rows of `apply_rules` output where any rule fired, then drop the rule columns."""
    return evaluated_txns.withColumn("is_flagged", flag_after_rules()).drop(
        *RULE_COLUMNS.values()
    )
