"""Logistic regression models trained on flags and alerts before a cutoff to score later data."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    col,
    element_at,
    lit,
)

from txnwatch.functions.clock import timestamp_literal
from txnwatch.functions.figures import is_flagged
from txnwatch.models.features import MAX_FEATURE_LEVELS, with_feature_vector
from txnwatch.schema import RULE_LABELS

_RIDGE_PENALTY = 1e-4
_MAX_ITERATIONS = 30


def fit_flag_model(features: DataFrame, cutoff: datetime) -> LogisticRegressionModel:
    """Fit a binary classifier for `is_flagged` on the labeled transactions before `cutoff`."""
    train_df = features.filter(_before(cutoff) & col("is_flagged").isin(0, 1))
    return _fit(train_df.withColumn("label", col("is_flagged")), classes=2)


def flag_scores(
    features: DataFrame, model: LogisticRegressionModel, cutoff: datetime
) -> DataFrame:
    """Predict the flag probability of every transaction at or after `cutoff`."""
    scored = _with_probabilities(features.filter(~_before(cutoff)), model)
    return scored.select(
        "txn_id", "account_id", "is_flagged", col("chances")[1].alias("score")
    )


def fit_rule_model(
    features: DataFrame, alerts: DataFrame, cutoff: datetime
) -> LogisticRegressionModel:
    """Fit a classifier for the standard rule labels on alerts for transactions before `cutoff`."""
    label = array_position(lit(list(RULE_LABELS)), col("rule_triggered")) - 1
    labeled = alerts.select("txn_id", label.alias("label")).filter("label >= 0")
    return _fit(
        labeled.join(features.filter(_before(cutoff)), "txn_id"), len(RULE_LABELS)
    )


def predict_rules(
    features: DataFrame, model: LogisticRegressionModel, cutoff: datetime
) -> DataFrame:
    """Predict the top rule and its probability for each flagged transaction at or after `cutoff`."""
    scored = _with_probabilities(
        features.filter(~_before(cutoff) & is_flagged()), model
    )
    top_position = array_position("chances", array_max("chances")).cast("int")
    return scored.select(
        "txn_id",
        "account_id",
        element_at(lit(list(RULE_LABELS)), top_position).alias("predicted_rule"),
        array_max("chances").alias("confidence"),
    )


def _before(cutoff: datetime) -> Column:
    return col("txn_date") < timestamp_literal(cutoff)


def _fit(train_df: DataFrame, classes: int) -> LogisticRegressionModel:
    counts = train_df.groupBy(
        col("label").cast("bigint").alias("label"), *MAX_FEATURE_LEVELS
    ).count()
    # Add one all-zero example per class so the fit is well defined even if a class never occurs.
    smoothing = train_df.sparkSession.range(0, classes, numPartitions=1).toDF("label")
    smoothing = smoothing.withColumns(
        {**dict.fromkeys(MAX_FEATURE_LEVELS, lit(0)), "count": lit(1)}
    )
    # Each class has at most 16,800 feature combinations. Sorting them makes the fit deterministic.
    counts = (
        counts.unionByName(smoothing)
        .repartition(1)
        .sortWithinPartitions(*counts.columns)
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, maxIter=_MAX_ITERATIONS, tol=1e-5
    )
    return estimator.fit(with_feature_vector(counts))


def _with_probabilities(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add class probabilities, scoring each distinct feature combination (at most 16,800) once."""
    predictions = model.transform(
        with_feature_vector(df.select(*MAX_FEATURE_LEVELS).distinct())
    )
    probabilities = predictions.select(
        *MAX_FEATURE_LEVELS, vector_to_array("probability").alias("chances")
    )
    return df.join(broadcast(probabilities), list(MAX_FEATURE_LEVELS))
