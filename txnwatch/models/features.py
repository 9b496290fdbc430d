"""Classifier features derived from a transaction, its account and earlier transactions.

Every feature is discretized into a few integer levels. The number of combinations is fixed at any
data volume, so training runs on weighted combinations instead of scanning the rows repeatedly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    log1p,
    lower,
    try_divide,
    zeroifnull,
)

from txnwatch.analytics.rules import (
    DEFAULT_RULES,
    account_histories,
    home_cities,
    is_away,
    seconds_since_previous,
)
from txnwatch.schema import TXN_TYPES

# Lower bin edges for the seconds since the previous transaction, the absolute amount, and the
# natural log of its ratio to the account's earlier amounts.
_GAP_BIN_EDGES = (60, 180, 360, 3_600)
_AMOUNT_BIN_EDGES = (5_000, 20_000, 50_000, 100_000)
_LOG_RATIO_BIN_EDGES = (1.0, 1.5, 2.0, 3.0, 4.0)

# The highest level of each feature; the lowest is 0.
MAX_FEATURE_LEVELS = {
    "away": 1,
    "night": 1,
    "night_transfer": 1,
    "round_amount": 1,
    "pause": len(_GAP_BIN_EDGES),
    "size": len(_AMOUNT_BIN_EDGES),
    "surprise": len(_LOG_RATIO_BIN_EDGES),
    "kind": len(TXN_TYPES),
}

# Logarithms are summed in fixed point (thousandths), so the result is independent of row order.
_LOG_SCALE = 1_000


def transaction_features(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return `txn_id`, `account_id`, `txn_date`, `is_flagged` and features for each transaction."""
    log_amount = (log1p(F.abs("amount")) * _LOG_SCALE).cast("bigint")
    df = transactions.withColumn("log_amount", log_amount)
    histories = account_histories(transactions)
    df = histories.with_previous(df, "txn_date")
    df = histories.with_running_sums(df, seen=lit(1), log_total=col("log_amount"))
    df = histories.lookup(df, home_cities(accounts))

    prior_log_mean = try_divide(col("log_total") - col("log_amount"), col("seen") - 1)
    df = df.withColumns(
        {
            "pause": coalesce(seconds_since_previous(), lit(_GAP_BIN_EDGES[-1])),
            "size": F.abs(col("amount").cast("double")),
            "surprise": (col("log_amount") - prior_log_mean) / _LOG_SCALE,
        }
    )
    txn_types = lit([txn_type.lower() for txn_type in TXN_TYPES])
    features = {
        "away": is_away().eqNullSafe(True),
        "night": DEFAULT_RULES.is_night(),
        "night_transfer": DEFAULT_RULES.is_late_night_transfer(),
        "round_amount": DEFAULT_RULES.is_round_amount(),
        "pause": _bucketize("pause", _GAP_BIN_EDGES),
        "size": _bucketize("size", _AMOUNT_BIN_EDGES),
        "surprise": _bucketize("surprise", _LOG_RATIO_BIN_EDGES),
        "kind": array_position(txn_types, lower("txn_type")),
    }
    feature_cols = (level.cast("int").alias(name) for name, level in features.items())
    return df.select("txn_id", "account_id", "txn_date", "is_flagged", *feature_cols)


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add a `features` vector: `kind` is one-hot encoded, and the rest are thermometer encoded."""
    indicators = (
        f"double({name} = {level})" if name == "kind" else f"double({name} >= {level})"
        for name, max_level in MAX_FEATURE_LEVELS.items()
        for level in range(1, max_level + 1)
    )
    return df.withColumn("features", array_to_vector(array(*map(expr, indicators))))


def _bucketize(column: str, bin_edges: Sequence[float]) -> Column:
    """Return the bin index: the number of `bin_edges` at or below the value, or 0 for null."""
    return zeroifnull(sum((col(column) >= edge).cast("int") for edge in bin_edges))
