"""Ad hoc SQL queries on the three stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnwatch.functions.clock import timestamp_literal
from txnwatch.periods import LAST_HALF_YEAR
from txnwatch.sources.database import register_temp_views

LARGE_PAYMENTS_BY_BRANCH = """
WITH per_account AS (
    SELECT account_id, txn_type,
           count(*) AS txns, sum(amount) AS amount, count(alerted.txn_id) AS alerted_txns
    FROM bank_transactions AS payment
    LEFT JOIN (SELECT DISTINCT txn_id FROM alerts) AS alerted ON alerted.txn_id = payment.txn_id
    WHERE txn_date >= :since AND amount >= :min_amount
    GROUP BY account_id, txn_type
)
SELECT branch, txn_type,
       sum(txns) AS txns,
       cast(sum(amount) AS decimal(25, 2)) AS total_amount,
       sum(alerted_txns) AS alerted_txns
FROM per_account JOIN accounts USING (account_id)
GROUP BY branch, txn_type
"""
LARGE_PAYMENTS_PARAMETERS = {"since": LAST_HALF_YEAR, "min_amount": 5_000}


def run_sql(
    spark: SparkSession,
    source: str,
    statement: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL on `accounts`, `bank_transactions` (or `transactions`) and `alerts`.

    Spark binds each `:name` parameter as a value, which prevents SQL injection.
    The default statement reports recent large payments by branch.
    """
    if statement is None:
        statement = LARGE_PAYMENTS_BY_BRANCH
        parameters = {**LARGE_PAYMENTS_PARAMETERS, **(parameters or {})}
    register_temp_views(spark, source)
    sql_args = {
        name: _to_sql_parameter(value) for name, value in (parameters or {}).items()
    }
    return spark.sql(statement, args=sql_args)


def _to_sql_parameter(value: object) -> object:
    """Convert naive datetimes to literals so they are not interpreted in the system time zone."""
    return (
        timestamp_literal(value)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )
