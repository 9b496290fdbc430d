"""Maintenance jobs for stored rows: cascading deletes, upserts and deduplication.

Requests and updates are read from the source, or from an `inbox` directory if one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.analytics import upkeep
from txnwatch.analytics.alerts import deduplicate_alerts
from txnwatch.schema import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    ALERTS,
    DELETE_REQUESTS,
    TIMESTAMP_NTZ,
    STORED_TABLES,
    Table,
)
from txnwatch.sources.database import Database, read_table
from txnwatch.sources.scratch import materialize

DELETION_LOG = Table.of(
    "deletion_log", table_name="string", row_id="bigint", cause="string"
)

# The latest update applied to each account, used to ignore stale updates that arrive out of order.
_APPLIED_UPDATES = Table.of(
    "applied_updates", account_id="bigint", changed_at=TIMESTAMP_NTZ, update_id="bigint"
).keyed_by("account_id")


def cascade_delete(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Apply delete requests, cascading to dependent rows, and return the deleted rows.

    The three tables and the deletion log are committed atomically, so readers never see orphans.
    """
    database = Database.over(spark, source, target)
    table_dfs = {table: database.read(table) for table in STORED_TABLES}
    requests = read_table(spark, inbox or source, DELETE_REQUESTS)
    deleted = materialize(upkeep.rows_to_delete(requests, *table_dfs.values()))
    affected_tables = {
        row.table_name for row in deleted.select("table_name").distinct().collect()
    }
    if affected_tables:
        remaining = {
            table: upkeep.apply_deletes(df, table, deleted)
            for table, df in table_dfs.items()
            if table.name in affected_tables
        }
        database.commit(replace=remaining, append={DELETION_LOG: deleted})
    return deleted


def upsert_accounts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert the latest update per account and return each account with its merge outcome."""
    database = Database.over(spark, source, target)
    pending = read_table(spark, inbox or source, ACCOUNT_UPDATES)
    updates = materialize(
        upkeep.get_latest_updates(pending, database.read(_APPLIED_UPDATES))
    )
    merged = materialize(upkeep.merge_accounts(database.read(ACCOUNTS), updates))
    if not updates.isEmpty():
        database.commit(replace={ACCOUNTS: merged}, append={_APPLIED_UPDATES: updates})
    return merged


def dedupe_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate alerts by transaction and label. Return them with their original group sizes."""
    database = Database.over(spark, source, target)
    deduplicated = materialize(deduplicate_alerts(database.read(ALERTS)))
    database.commit(replace={ALERTS: deduplicated})
    return deduplicated
