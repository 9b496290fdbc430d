"""Pre-load and post-load integrity checks, and id reassignment for migrations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnwatch.analytics import upkeep
from txnwatch.operators import constraints, numbering
from txnwatch.schema import INTAKES, STORED_TABLES, TRANSACTIONS, Table
from txnwatch.sources.database import Database, read_table, read_tables


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return the constraints that the pending intake tables violate, with violation counts."""
    return _audit(Database(spark, source), INTAKES).filter("violations > 0")


def stored_table_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of every declared constraint on the stored tables; all should be zero."""
    return _audit(Database(spark, source), {table: table for table in STORED_TABLES})


def load_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the size of each stored table and the proportion of flagged transactions."""
    return upkeep.load_summary(*read_tables(spark, source, *STORED_TABLES))


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """Assign new consecutive ids to the transactions in chronological order."""
    transactions = read_table(spark, source, TRANSACTIONS)
    numbered = numbering.assign_ids(transactions, "new_txn_id", ("txn_date", "txn_id"))
    return numbered.select("txn_id", "new_txn_id")


def _audit(database: Database, candidates: dict[Table, Table]) -> DataFrame:
    """Validate each candidate table against the constraints of its target table."""
    audits = [
        constraints.violations(
            database.read(candidate), candidate.key, target, database.parents_of(target)
        ).select(lit(candidate.name).alias("table_name"), "*")
        for target, candidate in candidates.items()
    ]
    return reduce(DataFrame.unionByName, audits)
