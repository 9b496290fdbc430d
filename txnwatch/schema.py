"""Schemas, constraints and categorical values for the bank's tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(25,2)"
UNCHECKED_MONEY = "decimal(20,2)"
TIMESTAMP_NTZ = "timestamp_ntz"

# Values of the alerts table's `rule_triggered` column.
HIGH_VALUE = "High Value Single Transaction"
RAPID = "Rapid Successive Transactions"
OUT_OF_STATE = "Out of State Transaction"
UNUSUAL_MERCHANT = "Unusual Merchant Category"
LATE_NIGHT = "Late Night Large Transfer"
FAILED_ATTEMPTS = "Multiple Failed Attempts"
ROUND_AMOUNT = "Round Amount Suspicious"
RULE_LABELS = (
    HIGH_VALUE,
    RAPID,
    OUT_OF_STATE,
    UNUSUAL_MERCHANT,
    LATE_NIGHT,
    FAILED_ATTEMPTS,
    ROUND_AMOUNT,
)

# Common values of `account_type` and `txn_type`; both columns accept any string.
ACCOUNT_TYPES = ("Savings", "Checking", "Money Market", "Current", "Fixed Deposit")
TXN_TYPES = (
    "Withdrawal",
    "Deposit",
    "Transfer",
    "POS Purchase",
    "Online Payment",
    "ATM",
)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, `parent` is the referenced table."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    default: int | None = None
    parent: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    `partition` names an optional partition column derived from the date of `partition_time`.
    If `upsert_key` is set, a new row replaces any earlier row with the same key.
    Compaction sorts rows by `lookup_column`, defaulting to the primary key. `aliases` are
    alternative names used to locate the table and register its views.
    """

    name: str
    fields: tuple[Field, ...]
    row_name: str = "row"
    partition: str | None = None
    partition_time: str | None = None
    upsert_key: tuple[str, ...] = ()
    lookup_column: str | None = None
    aliases: tuple[str, ...] = ()

    @classmethod
    def of(cls, name: str, /, **types: str) -> Table:
        """Define an unconstrained table from column names and types."""
        fields = tuple(
            Field(column, dtype, required=False) for column, dtype in types.items()
        )
        return cls(name, fields)

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Define a table with the column names and types of `df`."""
        return cls.of(name, **dict(df.dtypes))

    def extended(self, name: str, /, **types: str) -> Table:
        """Define an unconstrained table with this table's columns plus those in `types`."""
        return Table.of(name, **self.types, **types)

    def keyed_by(self, *columns: str) -> Table:
        """Return a copy with `columns` as its upsert key, keeping the latest row per key."""
        return replace(self, upsert_key=columns)

    def looked_up_by(self, column: str) -> Table:
        """Return a copy that compaction sorts by `column`, so range scans can skip most files."""
        return replace(self, lookup_column=column)

    @property
    def names(self) -> tuple[str, ...]:
        return self.name, *self.aliases

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def details(self) -> tuple[Field, ...]:
        """All fields except the primary key."""
        return self.fields[1:]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def no_rows(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"cast(null AS {field.type}) AS `{field.name}`" for field in self.fields
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Add the date partition column if the table defines one and `df` lacks it."""
        if self.partition is None or self.partition in df.columns:
            return df
        return df.withColumn(self.partition, to_date(self.partition_time))

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast `df` to the declared schema, keeping the partition column if present.

        Missing optional columns are filled with their defaults; explicit nulls are preserved.
        """
        input_types = dict(df.dtypes)
        columns = []
        for field in self.fields:
            if input_types.get(field.name) == field.type:
                columns.append(field.name)
            elif field.name in input_types:
                columns.append(col(field.name).cast(field.type))
            elif field.required:
                raise ValueError(f"{self.name} needs the column {field.name}")
            else:
                columns.append(lit(field.default).cast(field.type).alias(field.name))
        if self.partition in input_types:
            columns.append(self.partition)
        return df.select(*columns)


def _make_intake_table(name: str, table: Table, **metadata: str) -> Table:
    """Define an unconstrained staging table for rows that have no id in `table` yet."""
    return Table.of(
        name, intake_id="bigint", **metadata, **_unchecked_column_types(table.details)
    )


def _unchecked_column_types(fields: tuple[Field, ...]) -> dict[str, str]:
    return {
        field.name: UNCHECKED_MONEY if field.type == MONEY else field.type
        for field in fields
    }


ACCOUNTS = Table(
    "accounts",
    (
        Field("account_id", "bigint"),
        Field("customer_name", "string", max_length=100),
        Field("account_type", "string", max_length=50),
        Field("branch", "string", max_length=100),
        Field("city", "string", max_length=100),
        Field("opened_date", "date"),
        Field("balance", MONEY),
    ),
    row_name="account",
)

TRANSACTIONS = Table(
    "bank_transactions",
    (
        Field("txn_id", "bigint"),
        Field("account_id", "bigint", parent=ACCOUNTS),
        Field("txn_date", TIMESTAMP_NTZ),
        Field("amount", MONEY),
        Field("txn_type", "string", max_length=50),
        Field("merchant", "string", required=False, max_length=150),
        Field("city", "string", max_length=100),
        Field("is_flagged", "tinyint", required=False, default=0),
    ),
    row_name="transaction",
    partition="txn_day",
    partition_time="txn_date",
    aliases=("transactions",),
)

ALERTS = Table(
    "alerts",
    (
        Field("alert_id", "bigint"),
        Field("txn_id", "bigint", parent=TRANSACTIONS),
        Field("rule_triggered", "string", max_length=255),
        Field("flagged_at", TIMESTAMP_NTZ),
    ),
    row_name="alert",
)

# In dependency order: parent tables precede the tables that reference them.
STORED_TABLES = (ACCOUNTS, TRANSACTIONS, ALERTS)

ACCOUNT_INTAKE = _make_intake_table("account_intake", ACCOUNTS)
TXN_INTAKE = _make_intake_table("txn_intake", TRANSACTIONS, received_at=TIMESTAMP_NTZ)
ALERT_INTAKE = _make_intake_table("alert_intake", ALERTS)
INTAKES = {ACCOUNTS: ACCOUNT_INTAKE, TRANSACTIONS: TXN_INTAKE, ALERTS: ALERT_INTAKE}

TXN_MESSAGES = Table.of(
    "txn_messages",
    delivery_id="bigint",
    message_id="bigint",
    received_at=TIMESTAMP_NTZ,
    account_id="bigint",
    body="string",
)

ACCOUNT_UPDATES = Table.of(
    "account_updates",
    update_id="bigint",
    account_id="bigint",
    changed_at=TIMESTAMP_NTZ,
    **{field.name: field.type for field in ACCOUNTS.details},
)

DELETE_REQUESTS = Table.of(
    "delete_requests",
    request_id="bigint",
    requested_at=TIMESTAMP_NTZ,
    account_id="bigint",
    txn_id="bigint",
)

PAYMENT_ATTEMPTS = Table.of(
    "payment_attempts",
    attempt_id="bigint",
    account_id="bigint",
    attempted_at=TIMESTAMP_NTZ,
    amount=MONEY,
    merchant="string",
    status="string",
)

# Tables dumped from a legacy database, which enforced no constraints and has its own id space.
LEGACY_TABLES = {
    table: Table.of(
        f"legacy_{table.row_name}s",
        row_id="bigint",
        **_unchecked_column_types(table.fields),
    )
    for table in STORED_TABLES
}

# Input tables that a source may provide. All other tables are created by jobs and start empty.
SUPPLIED_TABLES = (
    *STORED_TABLES,
    *INTAKES.values(),
    TXN_MESSAGES,
    ACCOUNT_UPDATES,
    DELETE_REQUESTS,
    PAYMENT_ATTEMPTS,
    *LEGACY_TABLES.values(),
)
