"""Validate the models using holdout metrics or NumPy reference implementations."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import awkward
from tests.support import (
    account,
    assert_same_rows,
    rows_of,
    run_duckdb,
    txn,
    write_source,
)
from txnwatch.plans import learning, trends
from txnwatch.schema import ACCOUNTS, ALERTS, RULE_LABELS, TRANSACTIONS

CUTOFF = datetime(2025, 7, 1)


def query_to_pandas(source: str, statement: str) -> pd.DataFrame:
    return run_duckdb(source, statement).to_pandas()


def test_flag_classifier_meets_holdout_auc_and_calibration_targets(
    spark, typical_source
):
    scored = (
        learning.flag_classifier(spark, typical_source).toArrow().to_pandas().dropna()
    )
    flagged = scored.is_flagged == 1
    auc = (scored.score.rank()[flagged].mean() - (flagged.sum() + 1) / 2) / (
        ~flagged
    ).sum()
    assert auc >= 0.75
    assert scored.score.mean() == pytest.approx(flagged.mean(), rel=0.2)


def test_flag_classifier_scores_all_holdout_rows_without_label_leakage(
    spark, awkward_source, tmp_path
):
    tables = awkward.tables()
    holdout = [row for row in tables[TRANSACTIONS] if row["txn_date"] >= CUTOFF]
    for row in holdout:
        row["is_flagged"] = int(row["is_flagged"] != 1)

    scores = rows_of(learning.flag_classifier(spark, awkward_source), "txn_id", "score")
    flipped_result = learning.flag_classifier(spark, write_source(tmp_path, tables))

    assert sorted(txn_id for txn_id, _ in scores) == sorted(
        row["txn_id"] for row in holdout
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert sorted(rows_of(flipped_result, "txn_id", "score")) == sorted(scores)


def test_rule_classifier_beats_majority_class_baseline(spark, typical_source):
    predictions = (
        learning.alert_rule_classifier(spark, typical_source).toArrow().to_pandas()
    )
    alerts = query_to_pandas(
        typical_source, "FROM alerts JOIN bank_transactions USING (txn_id)"
    )
    alerts = alerts[alerts.rule_triggered.isin(RULE_LABELS)]
    majority_class = alerts[alerts.txn_date < CUTOFF].rule_triggered.mode()[0]
    holdout = alerts.merge(predictions, on="txn_id")

    accuracy = (holdout.rule_triggered == holdout.predicted_rule).mean()
    assert accuracy >= (holdout.rule_triggered == majority_class).mean() + 0.15


def test_rule_classifier_labels_all_holdout_flags_without_leakage(
    spark, awkward_source, tmp_path
):
    tables = awkward.tables()
    holdout = {
        row["txn_id"]: row for row in tables[TRANSACTIONS] if row["txn_date"] >= CUTOFF
    }
    tables[ALERTS] = [row for row in tables[ALERTS] if row["txn_id"] not in holdout]

    predictions = rows_of(learning.alert_rule_classifier(spark, awkward_source))
    unlabelled_result = learning.alert_rule_classifier(
        spark, write_source(tmp_path, tables)
    )

    flagged_ids = [txn_id for txn_id, row in holdout.items() if row["is_flagged"] == 1]
    assert sorted(row[0] for row in predictions) == sorted(flagged_ids)
    assert all(
        rule in RULE_LABELS and 0 <= score <= 1 for *_, rule, score in predictions
    )
    assert sorted(rows_of(unlabelled_result)) == sorted(predictions)


@pytest.mark.parametrize(
    "job", [learning.flag_classifier, learning.alert_rule_classifier]
)
def test_classifiers_handle_empty_training_set(spark, tmp_path, job):
    source = write_source(
        tmp_path, {TRANSACTIONS: [txn(1, 1, "2025-08-01", is_flagged=1)]}
    )
    [(*_, probability)] = rows_of(job(spark, source))
    assert 0 < probability < 1


def test_segments_are_compact_clusters_of_expected_features(spark, source):
    result = learning.account_segments(spark, source).toArrow()
    expected_features = run_duckdb(
        source,
        """
        SELECT account_id, ln(1 + count(*)), ln(1 + avg(abs(amount))),
               avg((hour(txn_date) < 4)::INT),
               avg((lower(strip_accents(t.city)) <> lower(strip_accents(a.city)))::INT)
        FROM bank_transactions t JOIN accounts a USING (account_id) GROUP BY 1
        """,
    )
    assert_same_rows(
        rows_of(result.drop_columns("segment")), rows_of(expected_features)
    )

    features = result.to_pandas().set_index("account_id")
    labels = features.pop("segment").to_numpy()
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.6 * (points**2).sum()
    )


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, 900]])
def test_accounts_with_identical_features_share_a_segment(spark, tmp_path, amounts):
    tables = {
        ACCOUNTS: [account(i) for i in range(len(amounts))],
        TRANSACTIONS: [
            txn(i, i, "2025-01-01", amount) for i, amount in enumerate(amounts)
        ],
    }
    result = learning.account_segments(spark, write_source(tmp_path, tables))
    pairs = set(rows_of(result, "log_amount", "segment"))
    assert len(pairs) == len({segment for _, segment in pairs}) == len(set(amounts))


def test_anomaly_scores_are_mahalanobis_distances(spark, source):
    features = query_to_pandas(
        source,
        """
        SELECT txn_id, account_id,
               ln(1 + abs(amount)) - avg(ln(1 + abs(amount))) OVER (PARTITION BY account_id) AS a,
               ln(1 + date_sub('second', lag(txn_date) OVER history, txn_date)) AS b,
               sin(2 * pi() * floor(epoch(txn_date::TIME)) / 86400) AS c,
               cos(2 * pi() * floor(epoch(txn_date::TIME)) / 86400) AS d
        FROM bank_transactions
        WINDOW history AS (PARTITION BY account_id ORDER BY txn_date, txn_id)
        """,
    ).dropna()
    points = features[["a", "b", "c", "d"]].to_numpy()
    centred = points - points.mean(axis=0)
    inverse_covariance = np.linalg.inv(np.cov(points.T, bias=True) + 1e-6 * np.eye(4))
    scores = np.sqrt(np.einsum("ij,jk,ik->i", centred, inverse_covariance, centred))

    result = learning.transaction_anomaly_scores(spark, source)
    assert_same_rows(
        rows_of(result), zip(features.txn_id, features.account_id, scores.tolist())
    )


def test_forecast_matches_least_squares_fit(spark, source):
    transactions = query_to_pandas(
        source,
        """
        SELECT account_type, txn_date::DATE - DATE '2024-01-01' AS number,
               coalesce(is_flagged = 1, false) AS flag
        FROM bank_transactions JOIN accounts USING (account_id) WHERE number BETWEEN 0 AND 730
        """,
    )
    day_indices = np.arange(731 + 28)
    design = np.column_stack([np.eye(7)[day_indices % 7], day_indices])
    expected = []
    for account_type, group in transactions.groupby("account_type"):
        daily_counts = [
            np.bincount(group.number, weights, 731) for weights in (None, group.flag)
        ]
        forecast = (
            design[731:] @ np.linalg.lstsq(design[:731], np.transpose(daily_counts))[0]
        )
        for day_offset, values in enumerate(
            np.where(forecast < 1e-6, 0, forecast).tolist()
        ):
            expected.append(
                (account_type, date(2026, 1, 1) + timedelta(day_offset), *values)
            )

    assert_same_rows(rows_of(trends.daily_volume_forecast(spark, source)), expected)


@pytest.mark.parametrize(
    "job",
    [
        learning.flag_classifier,
        learning.alert_rule_classifier,
        learning.account_segments,
        learning.transaction_anomaly_scores,
        trends.daily_volume_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert rows_of(job(spark, empty_source)) == []
