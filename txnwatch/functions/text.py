"""String comparison and formatting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, collate, concat, format_number, lit, lower, trim

from txnwatch.schema import TXN_TYPES

CURRENCY_SIGN = "₹"


def collate_ci_ai(column: Column | str) -> Column:
    """Apply a case- and accent-insensitive collation. Spaces remain significant."""
    return collate(column, "UNICODE_CI_AI")


def equals_ci_ai(left: str, right: str) -> Column:
    """Test equality ignoring case and accents. Identical values skip the slower collation."""
    return (col(left) == col(right)) | (collate_ci_ai(left) == collate_ci_ai(right))


def isin_ci_ai(column: str, *values: str) -> Column:
    """Return whether a column matches any of `values`, ignoring case and accents."""
    return collate_ci_ai(column).isin(*values)


def is_txn_type(*txn_types: str) -> Column:
    """Return whether `txn_type` is one of the given canonical types, ignoring case and accents.

    The collation is needed only for the few rows with a non-canonical spelling.
    """
    is_canonical = col("txn_type").isin(*TXN_TYPES)
    return col("txn_type").isin(*txn_types) | (
        ~is_canonical & isin_ci_ai("txn_type", *txn_types)
    )


def has_merchant() -> Column:
    """Return whether the merchant is non-null and non-empty after trimming spaces."""
    return trim("merchant") != ""


def merchant_key() -> Column:
    """Normalise the merchant for comparison: trim and lowercase it, preserving accents."""
    return lower(trim("merchant")).alias("merchant_key")


def format_money(amount_col: str) -> Column:
    """Format an amount for display, e.g. ₹1,234,567.50."""
    return concat(lit(CURRENCY_SIGN), format_number(amount_col, 2))
