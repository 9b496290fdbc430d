"""Incrementally maintain a summary by day and account type without rescanning transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnwatch.analytics.reports import daily_sums_by_type
from txnwatch.functions.clock import timestamp_literal, round_to_second
from txnwatch.functions.figures import is_flagged
from txnwatch.operators.constraints import first_value_violation
from txnwatch.operators.merging import merge_totals
from txnwatch.periods import INTAKE_CUTOFF
from txnwatch.schema import ACCOUNTS, MONEY_TOTAL, TRANSACTIONS, TXN_INTAKE, Table
from txnwatch.sources.database import read_table, read_tables
from txnwatch.sources.scratch import IntermediateTables
from txnwatch.sources.store import Store

DAILY_SUMMARY = Table.of(
    "daily_summary",
    day="date",
    account_type="string",
    txns="bigint",
    total_amount=MONEY_TOTAL,
    flagged="bigint",
    new_txns="bigint",
).keyed_by("day", "account_type")

_MERGED_INTAKE = Table.of("summarised_intake", intake_id="bigint")


def refresh_daily_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = INTAKE_CUTOFF,
) -> DataFrame:
    """Build the summary if it is missing, then merge the intake in two batches split at `cutoff`."""
    store = Store(spark, target)
    accounts, intake = read_tables(spark, source, ACCOUNTS, TXN_INTAKE)
    if not store.parts(DAILY_SUMMARY.name):
        initial_summary = _summarise(read_table(spark, source, TRANSACTIONS), accounts)
        store.commit(
            replace={DAILY_SUMMARY: initial_summary.withColumn("new_txns", lit(0))}
        )
    is_before_cutoff = col("received_at") < timestamp_literal(cutoff)
    for batch in (intake.filter(is_before_cutoff), intake.filter(~is_before_cutoff)):
        merge_delivery(store, batch, accounts)
    return store.read(DAILY_SUMMARY)


def merge_delivery(store: Store, batch: DataFrame, accounts: DataFrame) -> None:
    """Merge a batch's valid rows into the summary by transaction date, including late arrivals.

    Unaffected days are not rewritten. The merged intake ids are committed with the aggregates,
    so a redelivered row is counted only once.
    """
    unmerged = (
        batch.filter(first_value_violation(TRANSACTIONS).isNull())
        .withColumn("txn_date", round_to_second("txn_date"))
        .select("intake_id", "account_id", "txn_date", "amount", "is_flagged")
        .dropDuplicates(["intake_id"])
        .join(store.read(_MERGED_INTAKE), "intake_id", "left_anti")
    )
    with IntermediateTables() as intermediates:
        new_rows = intermediates.materialize(unmerged)
        if new_rows.isEmpty():
            return
        increments = _summarise(new_rows, accounts).withColumn("new_txns", col("txns"))
        updated_totals = merge_totals(
            DAILY_SUMMARY, store.read(DAILY_SUMMARY), increments
        )
        store.commit(append={DAILY_SUMMARY: updated_totals, _MERGED_INTAKE: new_rows})


def _summarise(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    measures = {
        "txns": lit(1),
        "total_amount": col("amount"),
        "flagged": is_flagged().cast("int"),
    }
    return daily_sums_by_type(transactions, accounts, **measures)
