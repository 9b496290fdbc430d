"""Compare JSON message ingestion with a reference implementation using Python's JSON parser."""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import Decimal

from tests.support import assert_same_rows, rows_of, run_duckdb
from txnwatch.sources.messages import MESSAGE_QUARANTINE
from txnwatch.sources.store import Store
from txnwatch.streaming.ingest import stream_ingest_messages

NULL_VALUES = (None,) * 7


def read_message(account_id: int | None, body: str | None) -> tuple:
    """Parse and validate a message, returning its status and seven transaction fields."""
    try:
        fields = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return "malformed", *NULL_VALUES
    if not isinstance(fields, dict):
        return "malformed", *NULL_VALUES

    def match_field(key: str, pattern: str) -> str:
        return re.fullmatch(pattern, fields[key], re.ASCII | re.DOTALL)[0]

    try:
        time = datetime.fromisoformat(
            match_field("txn_date", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
        )
        amount = Decimal(match_field("amount", r"-?\d{1,13}(\.\d\d?)?")) + Decimal(
            "0.00"
        )
        txn_type = match_field("txn_type", ".{0,50}")
        city = match_field("city", ".{0,100}")
        merchant = (
            None
            if fields.get("merchant") is None
            else match_field("merchant", ".{0,150}")
        )
        flag = {"0": 0, "1": 1, "None": None}[repr(fields.get("is_flagged", 0))]
        return "ok", int(account_id), time, amount, txn_type, merchant, city, flag
    except (KeyError, TypeError, ValueError):
        return "invalid", *NULL_VALUES


def deliveries(source: str) -> list[tuple]:
    statement = """
        SELECT delivery_id, message_id, account_id, body,
               account_id IN (SELECT account_id FROM accounts)
        FROM txn_messages ORDER BY delivery_id
    """
    return rows_of(run_duckdb(source, statement))


def expected_ingest(source: str) -> tuple[list[tuple], list[tuple]]:
    """Return the expected deduplicated rows and quarantined (delivery_id, body) pairs."""
    accepted, rejected = {}, []
    for delivery_id, message_id, account_id, body, account_exists in deliveries(source):
        status, *values = read_message(account_id, body)
        if status == "ok" and account_exists:
            accepted.setdefault(message_id, (message_id, delivery_id, *values))
        else:
            rejected.append((delivery_id, body))
    return list(accepted.values()), rejected


def test_stream_deduplicates_messages_keeping_first_valid_delivery(
    spark, source, tmp_path
):
    accepted, rejected = expected_ingest(source)

    assert_same_rows(rows_of(stream_ingest_messages(spark, source, tmp_path)), accepted)

    quarantine = Store(spark, tmp_path).read(MESSAGE_QUARANTINE)
    assert_same_rows(rows_of(quarantine, "delivery_id", "body"), rejected)
