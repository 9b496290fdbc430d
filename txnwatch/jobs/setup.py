"""Set up a new database from existing tables or synthetic data."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from txnwatch.analytics.upkeep import load_summary
from txnwatch.functions.draws import DEFAULT_SEED
from txnwatch.jobs.alerting import raise_alerts_for_flags
from txnwatch.periods import REPORTING_DAY
from txnwatch.schema import ACCOUNTS, ALERTS, STORED_TABLES, TRANSACTIONS, Table
from txnwatch.session import run_concurrently
from txnwatch.sources.database import Database, read_table
from txnwatch.sources.synthetic import synthetic_accounts, synthetic_transactions


def setup_bank_database(
    spark: SparkSession, source: str, target: str | None = None, name: str | None = None
) -> DataFrame:
    """Copy the three tables to `target` and register them in Spark's catalog as database `name`.

    Transactions are partitioned by day. The catalog stays in sync with later jobs on `target`.
    Existing objects are left unchanged. To demonstrate idempotency, setup runs twice before the
    per-column counts are returned; the second pass writes nothing.
    """
    database = Database(spark, target)

    def create_table(table: Table) -> None:
        database.create_if_absent(table, read_table(spark, source, table))

    for _ in range(2):
        run_concurrently(
            spark, [partial(create_table, table) for table in STORED_TABLES]
        )
        name = database.enter_in_catalog(name)
    profiles = [
        _describe(spark.table(f"{name}.{table.name}"), table) for table in STORED_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def seed_bank_database(
    spark: SparkSession,
    target: str,
    accounts: int = 500,
    transactions: int = 50_000,
    flag_rate: float = 0.05,
    today: date = REPORTING_DAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Seed `target` with synthetic accounts and transactions, and an alert for each flag.

    Existing tables are preserved. Return the stored row counts.
    """
    database = Database(spark, target)
    database.create_if_absent(
        ACCOUNTS, synthetic_accounts(spark, accounts, today, seed)
    )
    generated = synthetic_transactions(
        database.read(ACCOUNTS), transactions, today, flag_rate, seed
    )
    database.create_if_absent(TRANSACTIONS, generated)
    database.create_if_absent(ALERTS, ALERTS.no_rows(spark))
    raise_alerts_for_flags(database, seed)
    return load_summary(*map(database.read, STORED_TABLES))


def generate_transactions(
    spark: SparkSession,
    source: str,
    per_account: int = 100,
    flag_rate: float = 0.05,
    today: date = REPORTING_DAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic transactions for the stored accounts, to test without real payments."""
    accounts = read_table(spark, source, ACCOUNTS)
    return synthetic_transactions(
        accounts, per_account * accounts.count(), today, flag_rate, seed
    )


def _describe(df: DataFrame, table: Table) -> DataFrame:
    column_stats = [
        struct(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.required).alias("is_required"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
        )
        for ordinal, field in enumerate(table.fields, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
