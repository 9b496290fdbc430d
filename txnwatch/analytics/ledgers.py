"""Account history: SCD Type 2 versions of account details, and monthly statements."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from txnwatch.analytics.rules import account_histories
from txnwatch.functions.clock import timestamp_literal
from txnwatch.functions.figures import money_total
from txnwatch.functions.text import isin_ci_ai
from txnwatch.operators.slices import SlicedWindows
from txnwatch.schema import ACCOUNTS, MONEY_TOTAL
from txnwatch.sources.scratch import IntermediateTables

_BALANCE_COLUMNS = (
    "money_in",
    "money_out",
    "opening_balance",
    "lowest_balance",
    "closing_balance",
)


def account_versions(updates: DataFrame, scratch: IntermediateTables) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged account details.

    In `updates`, the row with a null `changed_at` is the account's initial state. Updates with the
    same timestamp are deduplicated by keeping the highest `update_id`.
    """
    details = struct(*(field.name for field in ACCOUNTS.details))
    deduped = scratch.materialize(
        updates.groupBy("account_id", col("changed_at").alias("valid_from"))
        .agg(max_by(details, zeroifnull("update_id")).alias("details"))
        .withColumn("is_update", isnotnull("valid_from"))
        .withColumn("since", coalesce("valid_from", timestamp_literal(datetime.min)))
    )
    windows = SlicedWindows(deduped, "account_id", ["is_update", "since"])
    changes = windows.with_previous(deduped, "details").filter(
        "NOT details <=> prev_details"
    )
    versions = windows.with_running_sums(
        scratch.materialize(changes), version_no=lit(1)
    )
    end_times = versions.selectExpr(
        "account_id", "version_no - 1 AS version_no", "since AS valid_to"
    )
    return versions.join(end_times, ["account_id", "version_no"], "left").select(
        "account_id", "version_no", "valid_from", "valid_to", "details.*"
    )


def monthly_statements(
    transactions: DataFrame, accounts: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build a statement per account and month in the range, skipping months before it opened.

    The stored balance reflects all transactions, and earlier balances are derived from it.
    Deposits are credits and all other transactions are debits.
    """
    start, end = (trunc(lit(day), "month") for day in (first_month, last_month))
    account_start = greatest(start, trunc("opened_date", "month"))
    spine = accounts.filter(account_start <= end).select(
        "account_id",
        "balance",
        explode(sequence(account_start, end, expr("INTERVAL 1 MONTH"))).alias(
            "statement_month"
        ),
    )
    months = spine.join(
        _aggregate_monthly_flows(transactions),
        ["account_id", "statement_month"],
        "full",
    )
    months = months.fillna(0, ["txns", "money_in", "money_out"])

    # With one row per account and month, window partitions stay small even for high-volume accounts.
    window = Window.partitionBy("account_id").orderBy(desc("statement_month"))
    net_flow = col("money_in") - col("money_out")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_balance = col("balance") - F.sum(net_flow).over(unbounded_window)
    opening_balance = col("balance") - F.sum(net_flow).over(window)
    statements = months.withColumns(
        {
            "opening_balance": opening_balance,
            "lowest_balance": least(
                opening_balance, initial_balance + col("lowest_so_far")
            ),
            "closing_balance": opening_balance + net_flow,
        }
    )
    return statements.filter("balance IS NOT NULL").select(
        "account_id",
        "statement_month",
        "txns",
        *(col(name).cast(MONEY_TOTAL) for name in _BALANCE_COLUMNS),
    )


def _aggregate_monthly_flows(transactions: DataFrame) -> DataFrame:
    """Compute inflow, outflow and the minimum all-time running total per account and month."""
    is_deposit = col("is_deposit")
    amount = col("amount")
    flows = transactions.withColumn("is_deposit", isin_ci_ai("txn_type", "Deposit"))
    running_totals = account_histories(flows).with_running_sums(
        flows, so_far=when(is_deposit, amount).otherwise(-amount)
    )
    month = trunc(to_date("txn_date"), "month").alias("statement_month")
    return running_totals.groupBy("account_id", month).agg(
        count("*").alias("txns"),
        money_total(when(is_deposit, amount)).alias("money_in"),
        money_total(when(~is_deposit, amount)).alias("money_out"),
        F.min("so_far").alias("lowest_so_far"),
    )
