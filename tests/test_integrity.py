"""Check that the stored table audit detects each type of constraint violation."""

from __future__ import annotations

from tests import handmade
from tests.support import account, alert, rows_of, txn, write_source
from txnwatch.plans.integrity import stored_table_audit
from txnwatch.schema import ACCOUNTS, ALERTS, RAPID, TRANSACTIONS


def test_counts_each_violation_once(spark, tmp_path):
    tables = handmade.tables()
    tables[ACCOUNTS] += [
        account(1),
        account(7, city=None),
        account(8, customer_name="x" * 101),
    ]
    tables[TRANSACTIONS] += [txn(601, 99, "2024-03-04"), txn(602, None, "2024-03-04")]
    tables[ALERTS] += [alert(5, 999, RAPID, "2024-03-04")]

    audit = stored_table_audit(spark, write_source(tmp_path, tables))

    assert sorted(rows_of(audit.filter("violations <> 0"))) == [
        ("accounts", "account_id", "primary_key", 1),
        ("accounts", "city", "not_null", 1),
        ("accounts", "customer_name", "length", 1),
        ("alerts", "txn_id", "foreign_key", 1),
        ("bank_transactions", "account_id", "foreign_key", 1),
        ("bank_transactions", "account_id", "not_null", 1),
    ]


def test_valid_tables_report_zero_violations_for_every_constraint(
    spark, handmade_source
):
    audit = rows_of(stored_table_audit(spark, handmade_source))
    assert len({row[:3] for row in audit}) == len(audit) == 32
    assert {row[3] for row in audit} == {0}
