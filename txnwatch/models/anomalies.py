"""Unsupervised anomaly scoring of transactions, without using flags or alerts."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    covar_pop,
    log1p,
    sin,
    sqrt,
    zeroifnull,
)

from txnwatch.analytics.rules import account_histories, seconds_since_previous
from txnwatch.functions.clock import SECONDS_PER_DAY, seconds_since_midnight
from txnwatch.sources.scratch import materialize

# Added to each variance so that the covariance matrix is always invertible.
_VARIANCE_FLOOR = 1e-6


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Score each transaction by the Mahalanobis distance of its amount, time gap and time of day.

    The gap is the time since the account's previous transaction, so its first one is not scored.
    """
    log_amount = log1p(F.abs("amount"))
    account_means = transactions.groupBy("account_id").agg(
        avg(log_amount).alias("usual")
    )
    histories = account_histories(transactions)
    df = histories.lookup(
        histories.with_previous(transactions, "txn_date"), account_means
    )
    angle = seconds_since_midnight("txn_date") * (math.tau / SECONDS_PER_DAY)
    features = {
        "size": log_amount - col("usual"),
        "pause": log1p(seconds_since_previous()),
        "clock_sin": sin(angle),
        "clock_cos": cos(angle),
    }
    features_df = materialize(
        df.filter(col("prev_txn_date").isNotNull())
        .withColumns(features)
        .select("txn_id", "account_id", *features)
    )
    return features_df.select(
        "txn_id",
        "account_id",
        _mahalanobis_distance(features_df, list(features)).alias("score"),
    )


def _mahalanobis_distance(df: DataFrame, columns: list[str]) -> Column:
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means, covariances = df.agg(
        array(*(zeroifnull(avg(name)) for name in columns)),
        array(*(zeroifnull(covar_pop(columns[i], columns[j])) for i, j in pairs)),
    ).first()
    cov_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    whitening = np.linalg.inv(
        np.linalg.cholesky(cov_matrix + _VARIANCE_FLOOR * np.eye(len(columns)))
    )

    centered = [col(name) - mean for name, mean in zip(columns, means)]
    whitened = [
        sum(x * float(weight) for x, weight in zip(centered, row)) for row in whitening
    ]
    return sqrt(sum(F.pow(component, 2) for component in whitened))
