"""Entry point for scheduled runs, requiring only the data locations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnwatch.analytics import dashboard
from txnwatch.functions.clock import timestamp_literal
from txnwatch.jobs.alerting import raise_alerts_for_flags
from txnwatch.jobs.loading import load_intake
from txnwatch.schema import ACCOUNTS, ALERTS, TRANSACTIONS, TXN_INTAKE, Table
from txnwatch.sources.database import Database, read_table

RUN_HISTORY = Table.of(
    "run_history",
    run_date="date",
    dataset="string",
    day="date",
    total="bigint",
    flagged="bigint",
)

_JOB_NAME = "scheduled_run"


def scheduled_load_and_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    today: date | None = None,
    account_type: str = dashboard.ALL_TYPES,
) -> DataFrame:
    """Load the transactions received through today, alert on the flags and publish the dashboard.

    Return the KPIs and trend published by each run so far. Every step is idempotent, so a run can
    be repeated or resumed. A run dated before the latest one is a no-op.
    """
    database = Database.over(spark, source, target)
    today = today or date.today()
    if today.toordinal() >= database.progress(_JOB_NAME):
        intake = read_table(spark, inbox or source, TXN_INTAKE)
        received = intake.filter(
            col("received_at") < timestamp_literal(today + timedelta(days=1))
        )
        load_intake(database, TRANSACTIONS, received)
        raise_alerts_for_flags(database)
        tables = map(database.read, (TRANSACTIONS, ACCOUNTS, ALERTS))
        published = database.publish(
            dashboard.build_datasets(*tables, account_type, today)
        )
        _save_run_metrics(database, today, published)
    return database.read(RUN_HISTORY)


def _save_run_metrics(
    database: Database, today: date, published: dict[str, DataFrame]
) -> None:
    kpis = published["kpi"].selectExpr(
        "stack(2, 'kpi', total_txns, flagged, 'kpi_alerts', total_alerts, NULL)"
        " AS (dataset, total, flagged)"
    )
    trend = published["trend"].withColumn("dataset", lit("trend"))
    metrics = trend.unionByName(kpis, allowMissingColumns=True)
    metrics = metrics.withColumn("run_date", lit(today))
    previous_runs = database.read(RUN_HISTORY).filter(col("run_date") < today)
    database.commit(
        replace={RUN_HISTORY: previous_runs.unionByName(metrics).hint("rebalance")},
        progress={_JOB_NAME: today.toordinal()},
    )
