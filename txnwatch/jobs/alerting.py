"""Jobs that flag transactions with rule hits and create alerts from flags and hits."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnwatch.analytics.alerts import alerts_for_flags, alerts_for_hits
from txnwatch.analytics.reports import alert_summary
from txnwatch.analytics.rules import (
    DEFAULT_RULES,
    RULE_COLUMNS,
    Rules,
    apply_rules,
    fired_rules,
    flag_after_rules,
    explode_rule_hits,
    with_hits_flagged,
)
from txnwatch.functions.draws import DEFAULT_SEED
from txnwatch.functions.figures import is_flagged
from txnwatch.schema import ACCOUNTS, ALERTS, MONEY_TOTAL, TRANSACTIONS, Field, Table
from txnwatch.sources.database import Database
from txnwatch.sources.scratch import IntermediateTables

MONITORING_SUMMARY = Table.of(
    "monitoring_summary",
    rule_triggered="string",
    account_type="string",
    total_alerts="bigint",
    new_alerts="bigint",
    total_flagged_amount=MONEY_TOTAL,
)

# Monitoring stores each rule's result in an extra column. Other jobs read only the declared schema.
_RULE_RESULT_FIELDS = tuple(Field(name, "boolean") for name in RULE_COLUMNS.values())
_EVALUATED_TRANSACTIONS = replace(
    TRANSACTIONS, fields=TRANSACTIONS.fields + _RULE_RESULT_FIELDS
)

# Alerts raised by monitoring that have not yet been reported as new in a summary.
_UNREPORTED_ALERTS = Table.of("unreported_alerts", alert_id="bigint")


def alerts_from_flags(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create an alert for each flagged transaction that has none, and return the new alerts."""
    database = Database.over(spark, source, target)
    first_id = raise_alerts_for_flags(database, seed)
    return database.read(ALERTS).filter(col("alert_id") >= first_id)


def flag_transactions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag transactions that trigger a rule, keeping existing flags. Return the updated table."""
    database = Database.over(spark, source, target)
    evaluated = apply_rules(database.read(TRANSACTIONS), database.read(ACCOUNTS), rules)
    database.commit(replace={TRANSACTIONS: with_hits_flagged(evaluated)})
    return database.read(TRANSACTIONS).select(*TRANSACTIONS.columns)


def detect_flag_and_alert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the rules, flag and alert on the hits, and publish a summary of all alerts.

    Each of the three commits handles only outstanding work, so a run can resume between any two.
    """
    database = Database.over(spark, source, target)
    transactions = database.read(TRANSACTIONS)
    accounts = database.read(ACCOUNTS)
    with IntermediateTables() as intermediates:
        hits = _flag_hits(database, rules, intermediates)
        first_id = database.next_id(ALERTS)
        new_alerts = intermediates.materialize(
            alerts_for_hits(hits, database.read(ALERTS), first_id)
        )
        if not new_alerts.isEmpty():
            database.commit(append={ALERTS: new_alerts, _UNREPORTED_ALERTS: new_alerts})

    unreported = database.read(_UNREPORTED_ALERTS).withColumn("is_new", lit(True))
    alerts = database.read(ALERTS).join(unreported, "alert_id", "left")
    summary = alert_summary(alerts, transactions, accounts, new_alerts=col("is_new"))
    database.commit(
        replace={
            MONITORING_SUMMARY: summary,
            _UNREPORTED_ALERTS: _UNREPORTED_ALERTS.no_rows(spark),
        }
    )
    return database.read(MONITORING_SUMMARY)


def raise_alerts_for_flags(database: Database, seed: int = DEFAULT_SEED) -> int:
    """Append an alert for each flagged transaction that has none, and return the first new id."""
    first_id = database.next_id(ALERTS)
    new_alerts = alerts_for_flags(
        database.read(TRANSACTIONS), database.read(ALERTS), first_id, seed
    )
    database.commit(append={ALERTS: new_alerts})
    return first_id


def _flag_hits(
    database: Database, rules: Rules, intermediates: IntermediateTables
) -> DataFrame:
    """Flag transactions with rule hits and return the hits. Skip the write if all are flagged.

    If a simple scan finds a missing flag, a single shuffle produces both the table and the hits.
    """
    transactions = database.read(TRANSACTIONS)
    evaluated = apply_rules(transactions, database.read(ACCOUNTS), rules)
    columns = "txn_id", "txn_date", "is_flagged"
    is_row_level_hit = rules.is_round_amount() | rules.is_late_night_transfer()
    if transactions.filter(is_row_level_hit & ~is_flagged()).isEmpty():
        hits = intermediates.materialize(
            explode_rule_hits(evaluated, fired_rules(), *columns)
        )
        if hits.filter(~is_flagged()).isEmpty():
            return hits
    flagged = evaluated.withColumn("is_flagged", flag_after_rules())
    database.commit(replace={_EVALUATED_TRANSACTIONS: flagged})
    return explode_rule_hits(
        database.read(_EVALUATED_TRANSACTIONS), fired_rules(), *columns
    )
