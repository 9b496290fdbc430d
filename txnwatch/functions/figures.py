"""Exact totals, means and percentages. Money stays decimal and is rounded once, at the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from txnwatch.schema import MONEY, MONEY_TOTAL


def cents(amount_col: str) -> Column:
    """Convert an amount to integer cents, which sort and group faster than a decimal."""
    return (col(amount_col) * 100).cast("bigint")


def money_total(amount: Column | str) -> Column:
    return F.sum(amount).cast(MONEY_TOTAL)


def money_mean(total: Column | str, count: Column | str) -> Column:
    """Return the mean rounded to the cent, with ties rounded away from zero.

    Spark's `avg` rounds to six decimal places first, which can cause a double-rounding error.
    """
    return F.round(try_divide(total, count), 2).cast(MONEY)


def percentage(part: Column, total: Column, scale: int) -> Column:
    """Return `part` as an exact percentage of `total`, rounded half up; null if `total` is zero."""
    return F.round(try_divide(part.cast("decimal(19,0)") * 100, total), scale)


def is_flagged() -> Column:
    """Return whether a transaction is flagged, treating null as unflagged."""
    return col("is_flagged").eqNullSafe(1)


def flagged_count() -> Column:
    return count_if(is_flagged())
