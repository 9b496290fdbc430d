"""Parse and validate JSON transaction messages in batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    substr,
    when,
    xxhash64,
)

from txnwatch.operators.constraints import first_value_violation
from txnwatch.schema import TIMESTAMP_NTZ, MONEY, TRANSACTIONS, TXN_MESSAGES

OK = "ok"
INVALID = "invalid"
MALFORMED = "malformed"

TXN_DETAILS = {field.name: field.type for field in TRANSACTIONS.details}
MESSAGE_QUARANTINE = TXN_MESSAGES.extended("message_quarantine", status="string")

# Required formats for timestamps and amounts.
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,13}([.][0-9]{1,2})?\z"

_BODY_KEYS = [name for name in TXN_DETAILS if name != "account_id"]
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add a `status` column and a typed `txn` struct, which is null unless the status is `OK`.

    A body is `MALFORMED` if it is not a single JSON object. It is `INVALID` if any value has the
    wrong JSON type or format, or violates the transaction table's constraints.
    """
    # All values are parsed as strings, so prefix each JSON string (including keys) with "s" to
    # distinguish it from other types. Prepend the default flag so an explicit value overrides it.
    prefixed_body = regexp_replace("body", _JSON_STRING, '"s$1"')
    body_with_default = regexp_replace(prefixed_body, r"\A\s*\{", '{"sis_flagged":0,')
    schema = ", ".join(f"s{key} string" for key in _BODY_KEYS)
    parsed = (
        messages.withColumn("is_object", _is_single_json_object("body"))
        .withColumn(
            "parsed", when(col("is_object"), from_json(body_with_default, schema))
        )
        .withColumns(
            {
                "txn_date": _extract_json_string("txn_date", _TIME_PATTERN).try_cast(
                    TIMESTAMP_NTZ
                ),
                "amount": _extract_json_string("amount", _AMOUNT_PATTERN).try_cast(
                    MONEY
                ),
                "txn_type": _extract_json_string("txn_type"),
                "merchant": _extract_json_string("merchant"),
                "city": _extract_json_string("city"),
                "is_flagged": col("parsed.sis_flagged").try_cast("tinyint"),
            }
        )
    )
    is_valid = (
        first_value_violation(TRANSACTIONS).isNull()
        & (isnull("parsed.smerchant") | isnotnull("merchant"))
        & coalesce(col("parsed.sis_flagged").isin("0", "1"), lit(True))
    )
    status = when(~col("is_object"), MALFORMED).when(is_valid, OK).otherwise(INVALID)
    txn = when(col("status") == OK, struct(*TXN_DETAILS))
    return parsed.withColumn("status", status).select(
        *messages.columns, "status", txn.alias("txn")
    )


def _extract_json_string(key: str, pattern: str | None = None) -> Column:
    """Return the value of `key` if it is a JSON string matching `pattern` (if given), else null."""
    value = col(f"parsed.s{key}")
    text = substr(value, lit(2))
    is_string = value.startswith("s")
    return when(is_string & text.rlike(pattern) if pattern else is_string, text)


def _is_single_json_object(body_col: str) -> Column:
    """Check that the column contains exactly one JSON object with no trailing content.

    Spark's parser ignores anything after the first value, so the body is wrapped in an array and
    followed by a sentinel element. The sentinel holds the body's hash, so the body cannot forge it.
    """
    body_hash = xxhash64(body_col).cast("string")
    json_array = concat(lit("["), body_col, lit(',{"seal":"'), body_hash, lit('"}]'))
    items = from_json(json_array, "array<struct<seal: string>>", _STRICT_JSON)
    hash_matches = get(items, 1)["seal"] == body_hash
    return (col(body_col).rlike(r"\A\s*\{") & hash_matches).eqNullSafe(True)
