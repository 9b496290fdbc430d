"""Account segmentation by transaction behavior."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    when,
)

from txnwatch.analytics.rules import DEFAULT_RULES, home_cities, is_away
from txnwatch.functions.draws import DEFAULT_SEED
from txnwatch.session import run_concurrently
from txnwatch.sources.scratch import materialize

BEHAVIOR_FEATURES = ("log_txns", "log_amount", "night_share", "away_share")

# A single k-means run can converge to a poor local optimum, so keep the best of several.
_KMEANS_RESTARTS = 4


def account_behavior_features(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute each active account's log count, log mean amount, and night and out-of-city shares."""
    per_city = transactions.groupBy("account_id", "city").agg(
        count("*").alias("txns"),
        F.sum(F.abs("amount")).alias("turnover"),
        count_if(DEFAULT_RULES.is_night()).alias("night_txns"),
    )
    txn_count = F.sum("txns")
    return (
        per_city.join(home_cities(accounts), "account_id")
        .groupBy("account_id")
        .agg(
            log1p(txn_count).alias("log_txns"),
            log1p(F.sum("turnover").cast("double") / txn_count).alias("log_amount"),
            (F.sum("night_txns") / txn_count).alias("night_share"),
            (F.sum(when(is_away(), col("txns")).otherwise(0)) / txn_count).alias(
                "away_share"
            ),
        )
    )


def account_segments(
    transactions: DataFrame,
    accounts: DataFrame,
    num_segments: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each active account's features and `segment`, from k-means on standardized features."""
    features_df = materialize(account_behavior_features(transactions, accounts))
    stats = features_df.agg(
        *(array(avg(name), stddev_pop(name)) for name in BEHAVIOR_FEATURES)
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(BEHAVIOR_FEATURES, stats)
        if stddev
    ]
    if not scaled_cols:
        return features_df.withColumn("segment", lit(0))
    train_df = features_df.withColumn("features", array_to_vector(array(*scaled_cols)))
    k_means = KMeans(k=num_segments, maxIter=50, tol=0.01, predictionCol="segment")
    fit_jobs = [
        partial(k_means.fit, train_df, {k_means.seed: seed + i})
        for i in range(_KMEANS_RESTARTS)
    ]
    best_model = min(
        run_concurrently(train_df.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(train_df).drop("features")
