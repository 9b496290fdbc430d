"""Import a legacy database, remapping its primary and foreign keys to new ids."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from txnwatch.operators.constraints import first_value_violation
from txnwatch.operators.joins import lookup
from txnwatch.operators.numbering import assign_ids
from txnwatch.schema import LEGACY_TABLES, Table
from txnwatch.sources.database import Database, register_temp_views
from txnwatch.sources.jdbc import JdbcDatabase
from txnwatch.sources.scratch import IntermediateTables

IMPORTED = "imported"

# Import status of every row from each `origin`. Imported entries also map old ids to new ids.
IMPORT_LOG = Table.of(
    "import_log",
    origin="string",
    table_name="string",
    row_id="bigint",
    status="string",
    old_id="bigint",
    new_id="bigint",
    new_parent_id="bigint",
)


def import_legacy_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    legacy: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    origin: str = "legacy",
) -> DataFrame:
    """Validate another database's three tables and append them with new ids.

    Tables are read from a JDBC `url`, the `legacy` directory, or else the source's `legacy_`
    tables. A row is rejected if it is `invalid`, an `orphan`, or a `duplicate` of an imported id.
    Return each row's import status. Rows already processed for this `origin` are skipped, so use
    a unique `origin` for each database.
    """
    database = Database.over(spark, source, target)
    for table, legacy_table in LEGACY_TABLES.items():
        if url:
            jdbc_table = Table(table.name, legacy_table.details, aliases=table.aliases)
            df = legacy_table.conform(
                JdbcDatabase(spark, url, properties).read(jdbc_table)
            )
        else:
            source_table = (
                replace(legacy_table, aliases=table.names) if legacy else legacy_table
            )
            df = Database(spark, legacy or source).read(source_table)
        # If `row_id` is missing, fall back to the table's key, which is assumed to be unique.
        _import_table(
            database,
            table,
            df.withColumn("row_id", coalesce("row_id", table.key)),
            origin,
        )
    register_temp_views(spark, database.location)
    return (
        database.read(IMPORT_LOG)
        .filter(col("origin") == origin)
        .drop("origin", "old_id")
    )


def quarantine_table(table: Table) -> Table:
    """Return the quarantine table for `table`, holding raw rejected rows and the reason for each."""
    legacy_table = LEGACY_TABLES[table]
    return legacy_table.extended(
        f"{legacy_table.name}_quarantine", origin="string", status="string"
    )


def _import_table(database: Database, table: Table, df: DataFrame, origin: str) -> None:
    """Atomically commit a table's imported rows, rejected rows and import log entries."""
    import_log = database.read(IMPORT_LOG).filter(col("origin") == origin)
    processed = import_log.filter(col("table_name") == LEGACY_TABLES[table].name)
    with IntermediateTables() as intermediates:
        validated = intermediates.materialize(
            _validate_rows(df, table, import_log).join(processed, "row_id", "left_anti")
        )
        if validated.isEmpty():
            return
        deduplicated = intermediates.materialize(
            validated.filter("fault IS NULL")
            .groupBy("old_id")
            .agg(F.min("row_id").alias("row_id"))
            .join(_id_mapping(import_log, table), "old_id", "left_anti")
        )
        new_ids = assign_ids(
            deduplicated, "new_id", ["old_id"], database.next_id(table)
        ).drop("old_id")
        has_new_id = isnotnull("new_id")
        log_columns = {
            "origin": lit(origin),
            "table_name": lit(LEGACY_TABLES[table].name),
            "status": coalesce("fault", when(has_new_id, IMPORTED), lit("duplicate")),
            "new_parent_id": when(has_new_id, col("parent_id")),
        }
        results = intermediates.materialize(
            validated.join(new_ids, "row_id", "left").withColumns(log_columns)
        )
        foreign_keys = {
            field.name: col("new_parent_id") for field in table.fields if field.parent
        }
        remapped = results.withColumns({table.key: col("new_id"), **foreign_keys})
        database.commit(
            append={
                table: table.laid_out(remapped.filter(col("status") == IMPORTED)),
                quarantine_table(table): results.filter(col("status") != IMPORTED),
                IMPORT_LOG: results,
            }
        )


def _validate_rows(df: DataFrame, table: Table, import_log: DataFrame) -> DataFrame:
    """Add `old_id`, the remapped `parent_id`, and a `fault` for invalid or orphaned rows."""
    df = df.withColumns(
        {"old_id": col(table.key), "parent_id": lit(None).cast("bigint")}
    )
    rejection_reason = when(
        isnull("old_id") | first_value_violation(table).isNotNull(), "invalid"
    )
    for field in (field for field in table.fields if field.parent):
        parent_ids = _id_mapping(import_log, field.parent).toDF(field.name, "parent_id")
        df = lookup(df.drop("parent_id"), parent_ids, field.name, "row_id", "left")
        rejection_reason = rejection_reason.when(isnull("parent_id"), "orphan")
    return df.withColumn("fault", rejection_reason)


def _id_mapping(import_log: DataFrame, table: Table) -> DataFrame:
    matches_table = col("table_name") == LEGACY_TABLES[table].name
    return import_log.filter(matches_table & (col("status") == IMPORTED)).select(
        "old_id", "new_id"
    )
