"""Table maintenance: row counts, cascading deletes and upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from txnwatch.functions.figures import flagged_count, percentage
from txnwatch.operators.joins import semi_join, with_account
from txnwatch.schema import ACCOUNTS, ALERTS, TRANSACTIONS, Table
from txnwatch.sources.scratch import materialize

_ACCOUNT_DETAIL_COLUMNS = [field.name for field in ACCOUNTS.details]


def load_summary(
    accounts: DataFrame, transactions: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return one row with each table's row count and the percentage of flagged transactions."""
    flagged_pct = percentage(col("flagged_txns"), col("transaction_rows"), 1)
    counts = transactions.agg(
        count("*").alias("transaction_rows"), flagged_count().alias("flagged_txns")
    )
    return counts.select(
        accounts.agg(count("*")).scalar().alias("account_rows"),
        "transaction_rows",
        alerts.agg(count("*")).scalar().alias("alert_rows"),
        "flagged_txns",
        flagged_pct.cast("decimal(4,1)").alias("flagged_pct"),
    )


def rows_to_delete(
    requests: DataFrame, accounts: DataFrame, transactions: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return (`table_name`, `row_id`, `cause`) for each requested or cascading delete.

    A request may contain an `account_id`, a `txn_id`, both or neither.
    """
    account_deletes = materialize(
        semi_join(accounts, requests, "account_id").select("account_id")
    )
    requested_txns = requests.select(
        "txn_id", lit("requested").alias("named")
    ).distinct()
    txn_deletes = materialize(
        with_account(
            transactions, account_deletes.withColumn("closed", lit("cascade")), "left"
        )
        .join(requested_txns, "txn_id", "left")
        .select("txn_id", coalesce("named", "closed").alias("cause"))
        .filter(col("cause").isNotNull())
    )
    deletes_by_table = {
        ACCOUNTS: account_deletes.withColumn("cause", lit("requested")),
        TRANSACTIONS: txn_deletes,
        ALERTS: alerts.join(txn_deletes, "txn_id", "left_semi").withColumn(
            "cause", lit("cascade")
        ),
    }
    delete_dfs = [
        df.select(lit(table.name), table.key, "cause").toDF(
            "table_name", "row_id", "cause"
        )
        for table, df in deletes_by_table.items()
    ]
    return reduce(DataFrame.unionByName, delete_dfs)


def apply_deletes(df: DataFrame, table: Table, deletes: DataFrame) -> DataFrame:
    """Remove from `df` the rows that `rows_to_delete` listed for `table`."""
    table_deletes = deletes.filter(col("table_name") == table.name)
    return df.join(
        table_deletes.select(col("row_id").alias(table.key)), table.key, "left_anti"
    )


def get_latest_updates(updates: DataFrame, applied_updates: DataFrame) -> DataFrame:
    """Return each account's latest update, unless the same or a newer one was already applied.

    Updates are ordered by `changed_at`, with `update_id` as the tiebreaker.
    """
    version_columns = ("changed_at", "update_id")
    latest_updates = (
        updates.groupBy("account_id")
        .agg(F.max(struct(*version_columns, *_ACCOUNT_DETAIL_COLUMNS)).alias("update"))
        .select("account_id", "update.*")
    )
    applied_versions = applied_updates.select(
        "account_id", struct(*version_columns).alias("applied")
    )
    is_newer = col("applied").isNull() | (struct(*version_columns) > col("applied"))
    return (
        latest_updates.join(applied_versions, "account_id", "left")
        .filter(is_newer)
        .drop("applied")
    )


def merge_accounts(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` (at most one per account) into `accounts` and add each row's `outcome`."""
    details = struct(*_ACCOUNT_DETAIL_COLUMNS)
    existing = accounts.select("account_id", details.alias("stored"))
    incoming = updates.select("account_id", details.alias("incoming"))
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("incoming") != col("stored"), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(incoming, "account_id", "full")
        .withColumn("merged", coalesce("incoming", "stored"))
        .select("account_id", "merged.*", outcome.alias("outcome"))
    )
