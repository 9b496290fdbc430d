"""Maintain SCD Type 2 account history for point-in-time lookups on past alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from txnwatch.analytics.ledgers import account_versions
from txnwatch.operators.joins import filter_new_rows, with_account
from txnwatch.schema import ACCOUNT_UPDATES, ACCOUNTS, TIMESTAMP_NTZ, Table
from txnwatch.sources.database import read_table
from txnwatch.sources.scratch import IntermediateTables
from txnwatch.sources.store import Store

ACCOUNT_HISTORY = Table.of(
    "account_history",
    account_id="bigint",
    version_no="bigint",
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    **{field.name: field.type for field in ACCOUNTS.details},
)

# All merged states, including no-op updates: these start a version if a late update precedes them.
_ACCOUNT_STATES = ACCOUNT_UPDATES.extended("account_states")


def account_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Merge account updates into the stored version history and return it.

    The first run initialises the history from the accounts table. Updates are merged in arrival
    order, in `deliveries` batches of roughly equal size. Each takes effect at its event time,
    however late it arrives.
    """
    store = Store(spark, target)
    if not store.parts(ACCOUNT_HISTORY.name):
        initial_versions = read_table(spark, source, ACCOUNTS).withColumn(
            "version_no", lit(1)
        )
        store.commit(
            replace={
                ACCOUNT_HISTORY: initial_versions,
                _ACCOUNT_STATES: initial_versions,
            }
        )
    updates = read_table(spark, inbox or source, ACCOUNT_UPDATES)
    quantiles = [(i + 1) / deliveries for i in range(deliveries)]
    upper_bounds = (
        updates.agg(percentile_approx("update_id", quantiles)).first()[0] or []
    )
    for upper_bound in upper_bounds[:-1]:
        merge_updates(store, updates.filter(col("update_id") <= upper_bound))
        updates = updates.filter(col("update_id") > upper_bound)
    merge_updates(store, updates)
    return store.read(ACCOUNT_HISTORY)


def merge_updates(store: Store, updates: DataFrame) -> None:
    """Recompute the versions of accounts with new updates and write them in a single commit."""
    states = store.read(_ACCOUNT_STATES)
    history = store.read(ACCOUNT_HISTORY)
    with IntermediateTables() as intermediates:
        new_updates = intermediates.materialize(
            filter_new_rows(updates, states, "update_id").distinct()
        )
        if new_updates.isEmpty():
            return
        affected_ids = intermediates.materialize(
            new_updates.select("account_id").distinct()
        )
        existing_states = with_account(
            states, affected_ids, "left_semi", row_id="update_id"
        )
        unchanged = with_account(
            history, affected_ids, "left_anti", row_id="version_no"
        )
        versions = account_versions(
            existing_states.unionByName(new_updates), intermediates
        )
        store.commit(
            append={_ACCOUNT_STATES: new_updates},
            replace={ACCOUNT_HISTORY: unchanged.unionByName(versions)},
        )
