"""Failed-attempts rule: detect successful payments that closely follow several failed attempts.

Failures have the columns (`account_id`, `attempt_id`, `failed_at`, `amount`). They are read from
the authorisation log, or inferred from retried transactions if the bank has no such log.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, struct, trim, when, zeroifnull

from txnwatch.analytics.detectors import TXN_SUMMARY_COLUMNS, account_timeline
from txnwatch.analytics.rules import account_histories
from txnwatch.functions.clock import add_interval
from txnwatch.functions.text import has_merchant, merchant_key
from txnwatch.operators.timelines import Timeline, with_recent_totals
from txnwatch.schema import MONEY_TOTAL
from txnwatch.sources.scratch import materialize

FAILED_STATUSES = ("declined", "timeout")


def logged_failures(attempts: DataFrame) -> DataFrame:
    """Return deduplicated failed attempts. Status matching ignores case and surrounding spaces."""
    failed = attempts.filter(lower(trim("status")).isin(*FAILED_STATUSES))
    columns = "account_id", "attempt_id", "attempted_at AS failed_at", "amount"
    return failed.filter("account_id IS NOT NULL").selectExpr(*columns).distinct()


def retried_payments(transactions: DataFrame, retry_window: timedelta) -> DataFrame:
    """Return payments that were retried within `retry_window`.

    The account's next payment is a retry if it has the same merchant, type and amount.
    """
    request = when(has_merchant(), struct(merchant_key(), "txn_type", "amount"))
    payments = transactions.select(*TXN_SUMMARY_COLUMNS, request.alias("request"))
    return (
        account_histories(payments)
        .with_previous(payments, "txn_id", "txn_date", "request")
        .filter("request = prev_request")
        .filter(col("txn_date") <= add_interval("prev_txn_date", retry_window))
        .selectExpr(
            "account_id", "prev_txn_id attempt_id", "prev_txn_date failed_at", "amount"
        )
    )


def payments_after_failures(
    payments: DataFrame, failures: DataFrame, min_failures: int, lookback: timedelta
) -> DataFrame:
    """Return payments whose account had at least `min_failures` failures in the `lookback` window.

    Both bounds are inclusive because a failure can occur in the same second as the payment.
    """
    events = Timeline(
        materialize(failures), key="account_id", time="failed_at", id="attempt_id"
    )
    with_failure_totals = with_recent_totals(
        account_timeline(payments.select(*TXN_SUMMARY_COLUMNS)),
        events,
        lookback,
        failed_attempts=lit(1),
        failed_amount=zeroifnull("amount"),
    )
    suspicious = with_failure_totals.filter(col("failed_attempts") >= min_failures)
    return suspicious.withColumn(
        "failed_amount", col("failed_amount").cast(MONEY_TOTAL)
    )
