"""Validate rows against a table's declared constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from txnwatch.operators.joins import lookup, semi_join
from txnwatch.schema import MONEY, Field, Table

VALID = "loaded"

# Rejection reason for each constraint, in order of precedence.
_REJECTION_REASONS = {
    "not_null": "missing_value",
    "length": "too_long",
    "decimal_range": "out_of_range",
}


def first_value_violation(table: Table) -> Column:
    """Return the rejection reason for a row's first violated value constraint, or null if none."""
    checks = list(_value_checks(table.details))
    reasons = [
        when(is_violated, reason)
        for constraint, reason in _REJECTION_REASONS.items()
        for _, name, is_violated in checks
        if name == constraint
    ]
    return coalesce(*reasons)


def with_validation_status(
    df: DataFrame, key: str, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Validate rows against `table` and add `status`: the first rejection reason, or `VALID`.

    `key` is the column that uniquely identifies the rows of `df`.
    """
    columns = df.columns
    reasons = [first_value_violation(table)]
    for field in _foreign_keys(table):
        match_col = f"_found_{field.name}"
        matched_keys = semi_join(_parent_keys(field, parents), df, field.name)
        df = lookup(
            df, matched_keys.withColumn(match_col, lit(True)), field.name, key, "left"
        )
        reasons.append(
            when(col(match_col).isNull(), f"unknown_{field.parent.row_name}")
        )
    return df.select(*columns, coalesce(*reasons, lit(VALID)).alias("status"))


def violations(
    df: DataFrame, key: str, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return (`column_name`, `constraint_name`, `violations`) for each constraint, violated or not.

    `key` is the expected primary key of `df`. A row counts toward every constraint it violates.
    """
    checks = _value_checks((Field(key, "bigint"), *table.details))
    counts = [
        (column, name, count_if(is_violated)) for column, name, is_violated in checks
    ]
    distinct_keys = df.agg(count_distinct(key)).scalar()
    counts.append((key, "primary_key", F.count(key) - distinct_keys))
    for field in _foreign_keys(table):
        # Counting the matches lets Spark choose the smaller input as the join's build side.
        key_counts = df.groupBy(field.name).count()
        matched = key_counts.join(_parent_keys(field, parents), field.name).distinct()
        matched_count = matched.agg(zeroifnull(F.sum("count"))).scalar()
        counts.append((field.name, "foreign_key", F.count(field.name) - matched_count))
    violation_counts = array(*(_violation_struct(*count) for count in counts))
    return df.agg(violation_counts.alias("tallies")).select(inline("tallies"))


def _value_checks(fields: tuple[Field, ...]) -> Iterator[tuple[str, str, Column]]:
    for field in fields:
        value = col(field.name)
        if field.required:
            yield field.name, "not_null", value.isNull()
        if field.max_length is not None:
            yield field.name, "length", length(value) > field.max_length
        if field.type == MONEY:
            yield field.name, "decimal_range", value.isNotNull() & value.try_cast(
                MONEY
            ).isNull()


def _parent_keys(field: Field, parents: Mapping[Table, DataFrame]) -> DataFrame:
    return parents[field.parent].select(col(field.parent.key).alias(field.name))


def _foreign_keys(table: Table) -> list[Field]:
    return [field for field in table.fields if field.parent]


def _violation_struct(column: str, constraint: str, count: Column) -> Column:
    return struct(
        lit(column).alias("column_name"),
        lit(constraint).alias("constraint_name"),
        count.alias("violations"),
    )
