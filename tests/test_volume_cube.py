from __future__ import annotations

import re

from tests.support import account, assert_matches_sql, txn, write_source
from txnwatch import crosscheck
from txnwatch.operators import cuts
from txnwatch.plans.trends import volume_cube
from txnwatch.schema import ACCOUNTS, TRANSACTIONS


def test_partitions_scale_with_row_count_and_only_aggregates_are_expanded(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cuts, "TASK_ROWS", 200)
    transactions = [
        txn(
            n,
            n % 499 if n % 3 else 0,
            f"2025-0{n % 7 + 1}-01",
            n,
            txn_type=f"Kind {n % 5}",
        )
        for n in range(4_000)
    ]
    accounts = [account(n, account_type=f"Type {n % 2}") for n in range(450)]
    source = write_source(tmp_path, {TRANSACTIONS: transactions, ACCOUNTS: accounts})

    cube = volume_cube(spark, source)

    cube.explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(account_id#\d+L, 20\)", plan)
    assert not re.search("Expand .*account_id", plan)
    assert_matches_sql(cube, source, crosscheck.load_statements()["volume_cube"])
