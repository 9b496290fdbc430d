"""Six synthetic accounts whose transactions exercise the rules' boundary conditions."""

from __future__ import annotations

from tests.support import account, alert, txn
from txnwatch.schema import (
    ACCOUNTS,
    ALERTS,
    HIGH_VALUE,
    LATE_NIGHT,
    OUT_OF_STATE,
    RAPID,
    TRANSACTIONS,
    Table,
)


def tables() -> dict[Table, list[dict]]:
    transfer = {"txn_type": "Transfer"}
    surat_transfer = {"city": "Surat", **transfer}
    return {
        ACCOUNTS: [
            account(1),
            account(2, account_type="Checking", city="Delhi"),
            account(3, city="Kochi"),
            account(4, account_type="Current", city="Surat"),
            account(5, account_type="Money Market", city="Patna"),
            account(6, account_type="Fixed Deposit", city="Agra"),
        ],
        TRANSACTIONS: [
            # Eleven transactions in a day; the last is an outlier only under population stddev.
            *(txn(101 + i, 1, f"2024-03-01 {8 + i:02}:00", "100.10") for i in range(9)),
            txn(110, 1, "2024-03-01 17:00", "2000.10"),
            txn(
                111,
                1,
                "2024-03-01 23:59:59",
                "10000",
                city="Mumbai",
                is_flagged=1,
                **transfer,
            ),
            # Only ten transactions in a day; the last is exactly at the outlier threshold.
            *(
                txn(201 + i, 2, f"2024-03-01 {8 + i:02}:00", "10", city="Delhi")
                for i in range(9)
            ),
            txn(210, 2, "2024-03-01 17:00", "110", city="Delhi"),
            # Gaps of 0, 300, 359 and 360 seconds, and four spellings of the home city.
            txn(301, 3, "2024-03-02 10:00:00", "50.50", city="Kochi"),
            txn(302, 3, "2024-03-02 10:00:00", "50.50", city="KOCHI"),
            txn(303, 3, "2024-03-02 10:05:00", "50.50", city="Kóchi"),
            txn(304, 3, "2024-03-02 10:10:59", "50.50", city="Kochi "),
            txn(305, 3, "2024-03-02 10:16:59", "50.50", city="Kochi"),
            # Boundaries of the late-night window.
            txn(
                401,
                4,
                "2024-03-03 00:00:00",
                "120000.50",
                is_flagged=1,
                **surat_transfer,
            ),
            txn(
                402, 4, "2024-03-03 03:59:59", "100000", is_flagged=1, **surat_transfer
            ),
            txn(403, 4, "2024-03-03 04:00:00", "120000.50", **surat_transfer),
            txn(
                404,
                4,
                "2024-03-03 02:00:00",
                "120000.50",
                city="Surat",
                is_flagged=None,
            ),
            # Two transactions spanning midnight, whose mean (1.005) is a rounding tie.
            txn(501, 5, "2023-12-03 23:59:59", "1.00", city="Patna", **transfer),
            txn(502, 5, "2023-12-04 00:00:00", "1.01", city="Patna", **transfer),
        ],
        ALERTS: [
            alert(1, 111, HIGH_VALUE, "2024-03-02 00:00:30"),
            alert(2, 111, OUT_OF_STATE, "2024-03-02 00:01:00"),
            alert(3, 401, LATE_NIGHT, "2024-03-03 00:02:00"),
            alert(4, 302, RAPID, "2024-03-02 10:00:10"),
        ],
    }
