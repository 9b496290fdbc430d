"""Load intake tables: validate, quarantine, assign ids and append.

Rows are committed together with receipts for their intake ids, so a rerun or resumed run
processes only rows that have no receipt and are not quarantined. Intake tables are read from the
source, or from an `inbox` directory if one is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from txnwatch.functions.clock import round_to_second
from txnwatch.functions.figures import flagged_count, percentage
from txnwatch.jobs.alerting import raise_alerts_for_flags
from txnwatch.operators.constraints import VALID, with_validation_status
from txnwatch.operators.joins import batch_range_filter, semi_join
from txnwatch.operators.numbering import assign_ids
from txnwatch.schema import (
    ACCOUNTS,
    ALERTS,
    INTAKES,
    TIMESTAMP_NTZ,
    STORED_TABLES,
    TRANSACTIONS,
    Table,
)
from txnwatch.sources.database import Database, read_table
from txnwatch.sources.scratch import IntermediateTables

# Rows per commit, which bounds the work lost on interruption. Sized for loads of a few gigabytes;
# increase `batch_rows` to keep a large cluster busy.
BATCH_ROWS = 10_000_000

LOAD_REPORT = Table.of(
    "load_report",
    table_name="string",
    rows_before="bigint",
    rows_added="bigint",
    rows_refused="bigint",
    rows_after="bigint",
    flagged_rows="bigint",
    flagged_pct="decimal(4,1)",
)
_OPENING_COUNTS = Table.of(
    "opening_counts", table_name="string", stored="bigint", refused="bigint"
)


def load_accounts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load pending accounts and return each row's load status."""
    return _load_from_inbox(
        Database.over(spark, source, target), ACCOUNTS, inbox or source
    )


def load_transactions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Load pending transactions into daily partitions and return each row's load status."""
    return _load_from_inbox(
        Database.over(spark, source, target), TRANSACTIONS, inbox or source, batch_rows
    )


def load_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load alerts raised by external systems and return each row's load status."""
    return _load_from_inbox(
        Database.over(spark, source, target), ALERTS, inbox or source
    )


def load_bank_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Load accounts, then transactions, then create missing alerts for flagged transactions.

    Return each table's row counts before and after the load. The initial counts are persisted
    until the load completes, so a resumed load produces the same report as an uninterrupted one.
    """
    database = Database.over(spark, source, target)
    if database.read(_OPENING_COUNTS).isEmpty():
        database.commit(replace={_OPENING_COUNTS: _count_table_rows(database)})
    for table in (ACCOUNTS, TRANSACTIONS):
        load_intake(
            database,
            table,
            read_table(spark, inbox or source, INTAKES[table]),
            batch_rows,
        )
    raise_alerts_for_flags(database)

    initial_counts = database.read(_OPENING_COUNTS).toDF(
        "table_name", "rows_before", "refused_before"
    )
    counts = _count_table_rows(database).join(initial_counts, "table_name")
    report = counts.withColumns(
        {
            "rows_added": col("stored") - col("rows_before"),
            "rows_refused": col("refused") - col("refused_before"),
            "rows_after": col("stored"),
            "flagged_pct": percentage(col("flagged_rows"), col("stored"), 1),
        }
    )
    database.commit(
        replace={LOAD_REPORT: report, _OPENING_COUNTS: _OPENING_COUNTS.no_rows(spark)}
    )
    return database.read(LOAD_REPORT)


def load_intake(
    database: Database, table: Table, intake: DataFrame, batch_rows: int = BATCH_ROWS
) -> None:
    """Append new valid rows to `table` in intake order, and quarantine invalid rows."""
    receipts = receipts_table(table)
    quarantine = quarantine_table(table)
    pending = (
        with_validation_status(intake, "intake_id", table, database.parents_of(table))
        .dropDuplicates(["intake_id"])
        .join(database.read(receipts), "intake_id", "left_anti")
        .join(database.read(quarantine), "intake_id", "left_anti")
    )
    is_valid = col("status") == VALID
    with IntermediateTables() as intermediates:
        validated = intermediates.materialize(pending)
        valid_count, rejected_count = validated.agg(
            count_if(is_valid), count_if(~is_valid)
        ).first()
        if rejected_count:
            database.commit(append={quarantine: validated.filter(~is_valid)})
        if not valid_count:
            return

        first_id = database.next_id(table)
        rounded_timestamps = {
            f.name: round_to_second(f.name)
            for f in table.fields
            if f.type == TIMESTAMP_NTZ
        }
        with_ids = assign_ids(
            validated.filter(is_valid), table.key, ["intake_id"], first_id
        )
        with_ids = intermediates.materialize(
            with_ids.withColumns(rounded_timestamps), replacing=validated
        )
        for start in range(first_id, first_id + valid_count, batch_rows):
            batch = with_ids.filter(
                col(table.key).between(start, start + batch_rows - 1)
            )
            database.commit(append={table: table.laid_out(batch), receipts: batch})


def receipts_table(table: Table) -> Table:
    """Return the table that records each loaded intake row's assigned id and stored values."""
    return Table.of(
        f"{INTAKES[table].name}_receipts", intake_id="bigint", **table.types
    )


def quarantine_table(table: Table) -> Table:
    """Return the table of raw rejected intake rows, with the rejection reason in `status`."""
    return INTAKES[table].extended(f"{INTAKES[table].name}_quarantine", status="string")


def _load_from_inbox(
    database: Database, table: Table, inbox: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Load the intake from `inbox` and return each row's stored values or rejection reason."""
    intake = read_table(database.spark, inbox, INTAKES[table])
    load_intake(database, table, intake, batch_rows)
    loaded = database.read(receipts_table(table))
    loaded = loaded.select("intake_id", lit(VALID).alias("status"), *table.columns)
    rejected = database.read(quarantine_table(table)).select("intake_id", "status")
    results = loaded.unionByName(rejected, allowMissingColumns=True)
    return semi_join(
        results.filter(batch_range_filter(intake, "intake_id")), intake, "intake_id"
    )


def _count_table_rows(database: Database) -> DataFrame:
    def count_rows(table: Table) -> DataFrame:
        flagged = flagged_count() if table == TRANSACTIONS else lit(None)
        counts = (
            database.read(table).agg(count("*"), flagged).toDF("stored", "flagged_rows")
        )
        rejected_count = database.read(quarantine_table(table)).agg(count("*")).scalar()
        return counts.withColumns(
            {"table_name": lit(table.name), "refused": rejected_count}
        )

    return reduce(DataFrame.unionByName, map(count_rows, STORED_TABLES))
