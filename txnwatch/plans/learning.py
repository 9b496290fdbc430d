"""Classification, clustering and anomaly scoring on the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from txnwatch.models import anomalies, classifiers, segments
from txnwatch.models.features import transaction_features
from txnwatch.periods import LAST_HALF_YEAR
from txnwatch.schema import ACCOUNTS, STORED_TABLES, TRANSACTIONS
from txnwatch.sources.database import read_table, read_tables
from txnwatch.sources.scratch import materialize
from txnwatch.sources.store import Store

FLAG_MODEL = "flag_model"


def flag_classifier(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = LAST_HALF_YEAR,
) -> DataFrame:
    """Train on flags before `cutoff`, save the model to `target` and score later transactions."""
    transactions, accounts = read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    features = materialize(transaction_features(transactions, accounts))
    store = Store(spark, target)
    store.commit_folders(
        {FLAG_MODEL: classifiers.fit_flag_model(features, cutoff).save}
    )
    model = LogisticRegressionModel.load(store.folder(FLAG_MODEL))
    return classifiers.flag_scores(features, model, cutoff)


def alert_rule_classifier(
    spark: SparkSession, source: str, cutoff: datetime = LAST_HALF_YEAR
) -> DataFrame:
    """Train on alerts before `cutoff` and predict rule labels for later flagged transactions."""
    accounts, transactions, alerts = read_tables(spark, source, *STORED_TABLES)
    features = materialize(transaction_features(transactions, accounts))
    model = classifiers.fit_rule_model(features, alerts, cutoff)
    return classifiers.predict_rules(features, model, cutoff)


def account_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the active accounts into five segments."""
    return segments.account_segments(
        *read_tables(spark, source, TRANSACTIONS, ACCOUNTS)
    )


def transaction_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute a multivariate anomaly score from each transaction's amount, velocity and hour."""
    return anomalies.anomaly_scores(read_table(spark, source, TRANSACTIONS))
