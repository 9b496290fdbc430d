from __future__ import annotations

import re
from datetime import timedelta

from tests.support import at, rows_of, txn
from txnwatch.operators import cuts
from txnwatch.plans.behaviour import transaction_bursts


def test_scales_partitions_and_filters_isolated_transactions_early(
    run, monkeypatch, capsys
):
    monkeypatch.setattr(cuts, "TASK_ROWS", 200)
    offsets = (
        timedelta(hours=n // 3, seconds=(0, 359, 719)[n % 3]) for n in range(3_600)
    )
    transactions = [
        txn(n, 1, at("2025-01-01") + offset) for n, offset in enumerate(offsets)
    ]

    bursts = run(transaction_bursts, transactions)

    bursts.explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(account_id#\d+L, _slice#\d+, 18\)", plan)
    assert re.search(r"Window \[last.*\n(.*Project.*\n)*.*Filter ", plan)
    assert sorted(rows_of(bursts, "first_txn_id", "txns")) == [
        (n, 2) for n in range(0, 3_600, 3)
    ]
