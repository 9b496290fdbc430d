"""A small synthetic banking dataset covering edge cases and data quality problems.

The data is skewed: one account has a third of the transactions, many with the same timestamp. It
also includes orphaned rows, time gaps one microsecond either side of every threshold, and
timestamps within DST transitions.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import account, alert, at, txn
from txnwatch.schema import (
    ACCOUNT_INTAKE,
    ACCOUNT_UPDATES,
    ACCOUNTS,
    ALERT_INTAKE,
    ALERTS,
    DELETE_REQUESTS,
    LEGACY_TABLES,
    PAYMENT_ATTEMPTS,
    RULE_LABELS,
    TRANSACTIONS,
    TXN_INTAKE,
    TXN_MESSAGES,
    Table,
)

HOT_ACCOUNT_ID = 3_000_000_001
MAX_AMOUNT = Decimal("9999999999999.99")

_STORED_IDS = [HOT_ACCOUNT_ID, -4, *range(20)]
_REFERENCED_IDS = [*_STORED_IDS[1:-2], 77, 78]
_TYPES = [
    "Savings",
    "SÁVINGS",
    "Savings ",
    "Checking",
    "chécking",
    "Current",
    "All",
    "",
]
_CITIES = ["Pune"] * 5 + ["PUNE", "Púne", "Púne", "Pune ", " Pune", "", "Delhi"]
_TXN_TYPES = [
    "Transfer",
    "tránsfer",
    "Transfer ",
    "Deposit",
    "DEPOSIT",
    "ATM",
    "Withdrawal",
    "",
]
_MERCHANTS = [
    *(
        None,
        None,
        "",
        "  ",
        "NULL",
        "Café",
        " CAFÉ ",
        "Cafe",
        "Café\t",
        '"A, b" \\ 🛒\r\nc',
    ),
    *(f"Stall {number}" for number in range(12)),
]
_LABELS = [*RULE_LABELS, RULE_LABELS[0].upper(), RULE_LABELS[1] + " ", "", "Note – 📝"]
_START_TIMES = [
    "2024-03-10 01:55",
    "2024-11-03 00:58",
    "2025-06-30 23:57",
    "2025-10-01 23:58",
]
_GAP_SECONDS = [0, 0, 1, 30, 59, 60, 119, 300, 359, 360, 660, 1_859, 3_600, 14_400]
_LONG_GAP_SECONDS = [86_400, 86_400, 7 * 86_400, 90 * 86_400]
_EDGE_AMOUNTS = [
    "0",
    "-1000",
    "-0.75",
    "1000",
    "10000.01",
    "40000",
    "99999.99",
    "100000",
    "250000",
]


def tables(seed: int = 1) -> dict[Table, list[dict]]:
    rng = Random(seed)
    transactions = _make_transactions(rng)
    txn_ids = [row["txn_id"] for row in transactions]
    accounts = [
        _make_account(rng, i, _TYPES[n % len(_TYPES)])
        for n, i in enumerate(_STORED_IDS)
    ]
    return {
        ACCOUNTS: [
            *accounts,
            account(30, account_type="Idle"),
            account(31),
            account(32),
        ],
        TRANSACTIONS: transactions,
        ALERTS: _make_alerts(rng, transactions),
        ACCOUNT_INTAKE: _make_account_intake(rng),
        TXN_INTAKE: _make_txn_intake(rng),
        ALERT_INTAKE: _make_alert_intake(rng, txn_ids),
        TXN_MESSAGES: _make_messages(rng),
        ACCOUNT_UPDATES: _make_account_updates(rng, transactions),
        DELETE_REQUESTS: _make_delete_requests(rng, txn_ids),
        PAYMENT_ATTEMPTS: _make_attempts(rng, transactions),
        **_make_legacy_tables(rng),
    }


def _make_account(rng: Random, account_id: int, account_type: str) -> dict:
    return account(
        account_id,
        customer_name=rng.choice(['O"Neil, Zoë', "अनु", "😀" * 100]),
        account_type=account_type,
        branch=rng.choice(["Main", "main", "East"]),
        city=rng.choice(_CITIES),
    )


def _random_gap(rng: Random, long_gap_prob: float) -> timedelta:
    seconds = rng.choice(
        _LONG_GAP_SECONDS if rng.random() < long_gap_prob else _GAP_SECONDS
    )
    return abs(timedelta(seconds=seconds, microseconds=rng.choice([0, 0, 0, -1, 1])))


def _make_txn(rng: Random, account_id: int, timestamp: datetime) -> dict:
    amount = f"{rng.lognormvariate(6, 1.5):.2f}"
    return txn(
        0,
        account_id,
        timestamp,
        rng.choice(_EDGE_AMOUNTS) if rng.random() < 0.25 else amount,
        txn_type=rng.choice(_TXN_TYPES),
        merchant=rng.choice(_MERCHANTS),
        city=rng.choice(_CITIES),
        is_flagged=rng.choice([0, 0, 0, 0, 1, 1, None, 2]),
    )


def _make_account_history(
    rng: Random, account_id: int, start: str, num_txns: int, long_gap_prob: float
) -> list:
    rows, timestamp = [], at(start)
    for _ in range(num_txns):
        timestamp += _random_gap(rng, long_gap_prob)
        is_repeat = rows and rng.random() < 0.1
        rows.append(
            {**rows[-1], "txn_date": timestamp}
            if is_repeat
            else _make_txn(rng, account_id, timestamp)
        )
    return rows


def _make_transactions(rng: Random) -> list[dict]:
    rows = [
        row
        for start in _START_TIMES
        for row in _make_account_history(rng, HOT_ACCOUNT_ID, start, 100, 0.01)
    ]
    rows += [
        txn(0, HOT_ACCOUNT_ID, "2025-12-05 02:00", "500", merchant="Café", is_flagged=1)
    ] * 150
    for account_id in _REFERENCED_IDS:
        rows += _make_account_history(
            rng, account_id, rng.choice(_START_TIMES), rng.randint(1, 90), 0.08
        )
    # Ties at the maximum amount, all with a null flag.
    rows += [
        txn(0, 31, f"2025-12-{day} 12:00", MAX_AMOUNT, is_flagged=None)
        for day in range(10, 23)
    ]
    # Amounts grow by powers of ten, so each outlier masks the next largest.
    rows += [txn(0, 32, f"2025-01-01 {hour:02}:00", "1") for hour in range(20)]
    rows += [
        txn(0, 32, f"2025-02-{power:02} 12:00", 10**power) for power in range(1, 13)
    ]
    # A chain of accounts in random ID order, each adjacent pair sharing a merchant and timestamp.
    chain = [HOT_ACCOUNT_ID, *rng.sample(range(100, 200), 6)]
    for edge_id, pair in enumerate(zip(chain, chain[1:])):
        rows += [
            txn(0, i, "2024-01-05 09:59", merchant=f"Link {edge_id}", is_flagged=1)
            for i in pair
        ]
    rows += [txn(0, 5, "1969-12-31 23:58", is_flagged=1, merchant="Old")] * 3
    ids = rng.sample(range(2**33, 2**33 + 10 * len(rows)), len(rows))
    return rng.sample([{**row, "txn_id": i} for row, i in zip(rows, ids)], len(rows))


def _make_alerts(rng: Random, transactions: list[dict]) -> list[dict]:
    flagged_txns = [row for row in transactions if row["is_flagged"] == 1]
    alerted_txns = [
        *rng.choices(flagged_txns, k=len(flagged_txns) // 2),
        *rng.sample(transactions, 60),
        *[flagged_txns[0]] * 120,
        *(row for row in flagged_txns if row["merchant"] == "Old"),
        *[txn(12, 0, "2027-01-01")] * 2,
    ]
    delays = [-90.5, -0.5, 0, 0.999999, 1, 17, 120, 300, 300.000001, 301, 30 * 86_400]
    return [
        alert(
            5 * i,
            row["txn_id"],
            rng.choice(_LABELS),
            row["txn_date"] + timedelta(seconds=rng.choice(delays)),
        )
        for i, row in enumerate(rng.sample(alerted_txns, len(alerted_txns)))
    ]


def _make_dirty_intake(rng: Random, rows: list[dict], faults: list[dict]) -> list[dict]:
    """Assign intake IDs, inject faults into a sample of the rows, and add duplicates."""
    ids = rng.sample(range(10 * len(rows)), len(rows))
    rows = [{**row, "intake_id": i} for row, i in zip(rows, ids)]
    rows_to_corrupt = rng.sample(rows, len(rows) // 5)
    for fault in faults * 3:
        rng.choice(rows_to_corrupt).update(fault)
    return _with_duplicates(rng, rows)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _make_account_intake(rng: Random) -> list[dict]:
    faults = [
        *({field.name: None} for field in ACCOUNTS.details),
        *({"account_type": "😀" * length} for length in (50, 51)),
        {"branch": " " * 101},
        {"city": "é" * 51},
        *(
            {"balance": balance}
            for balance in (-MAX_AMOUNT, Decimal(10**13), Decimal(-(10**13)))
        ),
    ]
    return _make_dirty_intake(
        rng, [_make_account(rng, 0, "Savings") for _ in range(120)], faults
    )


def _make_txn_intake(rng: Random) -> list[dict]:
    txn_counts = {
        HOT_ACCOUNT_ID: 200,
        HOT_ACCOUNT_ID + 1: 8,
        1: 60,
        2: 60,
        31: 5,
        32: 10,
        77: 30,
        999: 5,
    }
    rows = [
        row
        for i, count in txn_counts.items()
        for row in _make_account_history(rng, i, "2026-01-12", count, 0.0)
    ]
    rows += [
        txn(0, 1, f"2025-12-31 23:59:59.{micros}") for micros in ("499999", "500000")
    ]
    for row in rows:
        lateness = rng.choice([0, 0, 5, 400, 90_000, 604_800, 604_800.000001, -3_000])
        row["received_at"] = row["txn_date"] + timedelta(seconds=lateness)
    faults = [
        *({field.name: None} for field in TRANSACTIONS.details),
        *({"merchant": "🛒" * length} for length in (150, 151, 5_000)),
        {"txn_type": "x" * 51},
        {"city": "x" * 101},
        *(
            {"amount": amount}
            for amount in (MAX_AMOUNT - 1, Decimal(10**13), Decimal(-(10**17)))
        ),
    ]
    return _make_dirty_intake(rng, rows, faults)


def _make_alert_intake(rng: Random, txn_ids: list[int]) -> list[dict]:
    timestamps = [
        "2026-01-31 23:59:59.5",
        "2024-03-10 01:59:59.7",
        "2026-01-02 10:00:00.499999",
    ]
    rows = [
        alert(0, rng.choice(txn_ids), rng.choice(_LABELS), rng.choice(timestamps))
        for _ in range(90)
    ]
    faults = [
        *({field.name: None} for field in ALERTS.details),
        *({"rule_triggered": "é" * length} for length in (255, 256)),
        {"txn_id": 12},
    ]
    return _make_dirty_intake(rng, rows, faults)


def _make_account_updates(rng: Random, transactions: list[dict]) -> list[dict]:
    update_keys = [
        (row["account_id"], row["txn_date"]) for row in rng.sample(transactions, 40)
    ]
    update_keys += [*update_keys[:10], (500, at("2025-05-05"))]
    rows = [
        {
            **_make_account(rng, account_id, "Savings"),
            "changed_at": timestamp,
            "update_id": i,
        }
        for i, (account_id, timestamp) in enumerate(update_keys)
    ]
    noop_update = {**account(30, account_type="Idle"), "changed_at": at("2025-02-02")}
    return _with_duplicates(rng, [*rows, {**noop_update, "update_id": 900}])


def _make_delete_requests(rng: Random, txn_ids: list[int]) -> list[dict]:
    targets = [
        (3, None),
        (4, txn_ids[0]),
        (77, None),
        (None, None),
        (None, 12),
        (12_345, None),
    ]
    targets += [(None, txn_id) for txn_id in rng.choices(txn_ids, k=150)]
    common_fields = {"requested_at": at("2026-01-09")}
    rows = [
        {"request_id": i, "account_id": account_id, "txn_id": txn_id, **common_fields}
        for i, (account_id, txn_id) in enumerate(targets)
    ]
    return _with_duplicates(rng, rows)


def _make_attempts(rng: Random, transactions: list[dict]) -> list[dict]:
    lead_seconds = [-0.000001, 0, 1, 400, 900, 900.000001]
    rows = [
        {
            "attempt_id": i,
            "account_id": rng.choice([row["account_id"]] * 9 + [None]),
            "attempted_at": row["txn_date"]
            - timedelta(seconds=rng.choice(lead_seconds)),
            "amount": rng.choice([row["amount"], None]),
            "status": rng.choice(
                ["declined", "DECLINED ", "timeout", "approved", None]
            ),
        }
        for i, row in enumerate(rng.sample(transactions, 60) * 4)
    ]
    return _with_duplicates(rng, rows)


def _make_legacy_tables(rng: Random) -> dict[Table, list[dict]]:
    """Build legacy tables from dirty intake rows, with duplicate, null and orphaned keys."""
    dirty_tables = {
        ACCOUNTS: _make_account_intake(rng),
        TRANSACTIONS: _make_txn_intake(rng),
        ALERTS: _make_alert_intake(rng, list(range(60))),
    }
    ids = [*range(50), HOT_ACCOUNT_ID, None]
    return {
        LEGACY_TABLES[table]: [
            {**row, "row_id": -i, table.key: rng.choice(ids)}
            for i, row in enumerate(rows)
        ]
        for table, rows in dirty_tables.items()
    }


def _make_messages(rng: Random) -> list[dict]:
    bodies = [
        *_make_message_bodies() * 2,
        *(_make_message_body(amount=f"{i}.5") for i in range(150)),
    ]
    return [
        {
            "delivery_id": 3 * i,
            "message_id": rng.randrange(200),
            "received_at": at("2026-01-05") + timedelta(hours=i),
            "account_id": rng.choice([HOT_ACCOUNT_ID] * 12 + [1, 77, None]),
            "body": body,
        }
        for i, body in enumerate(rng.sample(bodies, len(bodies)))
    ]


def _make_message_body(
    extra_json: str = "", without: str = "", **overrides: object
) -> str:
    """Build a JSON body from valid defaults, with optional overrides, omitted key or raw fields."""
    fields = {
        "txn_date": "2024-03-10 02:30:00",
        "amount": "12.5",
        "txn_type": "ATM",
        "city": "",
    }
    fields = {
        key: value for key, value in {**fields, **overrides}.items() if key != without
    }
    return json.dumps(fields)[:-1] + extra_json + "}"


def _make_message_bodies() -> list[str | None]:
    """Return edge-case message bodies, most of them deliberately corrupted."""
    valid = _make_message_body()
    dates = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-02",
        "0000-01-01",
        "1582-10-10",
        " 2025-01-02",
    ]
    time_suffixes = [
        " 24:00:00",
        " 10:00:60",
        "T10:00:00",
        " 10:00:00.5",
        " 10:00:00\n",
        "",
    ]
    amounts = [
        "-0",
        "007",
        "1.",
        ".5",
        "1.234",
        "+1",
        "1e3",
        "1,000",
        "₹5",
        "5\n",
        "٣",
        12.5,
        None,
    ]
    return [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{valid}]",
            "{}",
            valid[:-1],
            valid[:20],
        ),
        *(
            f" \n{valid}\t",
            f"{valid} x",
            f"{valid}{valid}",
            f"{valid},{valid}",
            f"{valid}]",
            f"{valid},",
        ),
        *(
            valid.replace('"', "'"),
            _make_message_body(","),
            _make_message_body(',"x":01'),
            _make_message_body(',"x":"\\q"'),
        ),
        *(
            _make_message_body(',"merchant":"a\nb"'),
            _make_message_body(',"x":NaN'),
            _make_message_body(',"seal":"1"'),
        ),
        *(
            _make_message_body(',"amount":"7"'),
            _make_message_body(',"amount":null'),
            _make_message_body(',"amount":"7"', amount=[1]),
        ),
        *(
            _make_message_body(',"x":{"amount":"1","k":1,"k":2}'),
            _make_message_body(',"merchant":{"k":1,"k":2}'),
        ),
        _make_message_body(',"city":{"x":{"k":1,"k":2}},"city":"ok"'),
        *(
            _make_message_body(',"is_flagged":null', is_flagged=1),
            _make_message_body(x='\\"$1' * 20_000),
        ),
        *(
            _make_message_body(',"merchant":{"a":1,"a":2},"merchant":"ok"'),
            _make_message_body(',"erchant":5,"scity":5'),
        ),
        *(
            _make_message_body(',"Merchant":5'),
            _make_message_body(',"cit\\u0079":"Agra"'),
            _make_message_body(',"x":' + "9" * 60),
        ),
        *(
            _make_message_body(without=key)
            for key in ("txn_date", "amount", "txn_type", "city")
        ),
        *(_make_message_body(txn_date=f"{date} 10:00:00") for date in dates),
        *(
            _make_message_body(txn_date=f"2025-01-02{suffix}")
            for suffix in time_suffixes
        ),
        *(
            _make_message_body(amount=amount)
            for amount in [*amounts, str(-MAX_AMOUNT), "1" + "0" * 13]
        ),
        *(
            _make_message_body(merchant=name)
            for name in (None, "", "null", ' 🛒\\"\n', 5, [], "🛒" * 150)
        ),
        *(
            _make_message_body(merchant="x" * 151),
            _make_message_body(txn_type="x" * 51),
            _make_message_body(city=True),
            _make_message_body(city=None),
        ),
        *(
            _make_message_body(is_flagged=flag)
            for flag in (0, 1, None, 2, -1, 0.5, "1", "null", True, [1])
        ),
    ]
