"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from txnwatch.schema import SUPPLIED_TABLES, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(20,2)": pa.decimal128(20, 2),
}


def at(text: str | datetime) -> datetime:
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def account(account_id: int, **details) -> dict:
    return {
        "account_id": account_id,
        "customer_name": f"Holder {account_id}",
        "account_type": "Savings",
        "branch": "Main",
        "city": "Pune",
        "opened_date": date(2020, 1, 1),
        "balance": Decimal(0),
        **details,
    }


def txn(
    txn_id: int, account_id: int, time: str | datetime, amount="1", **details
) -> dict:
    return {
        "txn_id": txn_id,
        "account_id": account_id,
        "txn_date": at(time),
        "amount": Decimal(amount),
        "txn_type": "ATM",
        "merchant": None,
        "city": "Pune",
        "is_flagged": 0,
        **details,
    }


def alert(alert_id: int, txn_id: int, rule: str, time: str | datetime) -> dict:
    return {
        "alert_id": alert_id,
        "txn_id": txn_id,
        "rule_triggered": rule,
        "flagged_at": at(time),
    }


def write_table(path: Path, table: Table, rows: list[dict]) -> None:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_source(source_dir: Path, tables: Mapping[Table, list[dict]]) -> str:
    """Write the source tables as Parquet and return their directory. Omitted tables are empty."""
    for table in SUPPLIED_TABLES:
        write_table(source_dir / f"{table.name}.parquet", table, tables.get(table, []))
    return str(source_dir)


def run_duckdb(source: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SUPPLIED_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{source}/{table.name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as a list of tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def ids_of(df: DataFrame, column: str = "txn_id") -> list[int]:
    return sorted(value for (value,) in rows_of(df, column))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order unless `ordered`."""
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert left == right or all(
            _is_close(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, source: str, statement: str, ordered=False
) -> int:
    """Assert that the schema and rows match DuckDB's result, and return the row count."""
    actual = df.toArrow()
    expected = run_duckdb(source, statement)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(rows_of(actual), rows_of(expected), ordered)
    return actual.num_rows


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-6)
    return actual == expected
