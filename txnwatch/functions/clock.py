"""Time zone-independent arithmetic on TIMESTAMP_NTZ columns.

Stored timestamps have no time zone. Spark's `timestampdiff`, `date_trunc` and `unix_timestamp`
convert them via the session time zone, which shifts them around DST transitions. These helpers
avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    extract,
    floor,
    lit,
    make_dt_interval,
    to_date,
)

from txnwatch.schema import TIMESTAMP_NTZ

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Return a fixed-length interval literal, treating a day as 24 hours."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def add_interval(timestamp_col: str, duration: timedelta) -> Column:
    return col(timestamp_col) + interval(duration)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, truncating any fraction."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def epoch_microseconds(timestamp_col: str) -> Column:
    """Return the microseconds since 1970-01-01, without time zone conversion."""
    elapsed = col(timestamp_col) - timestamp_literal(EPOCH)
    seconds = elapsed.cast("bigint")
    fraction = elapsed - seconds.cast("interval second")
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("bigint")


def seconds_since_midnight(timestamp_col: str) -> Column:
    return seconds_between(to_date(timestamp_col).cast(TIMESTAMP_NTZ), timestamp_col)


def period_number(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the timestamp's fixed-length bucket, which never decreases with time."""
    elapsed = seconds_between(timestamp_literal(datetime.min), timestamp_col)
    return floor(elapsed / duration.total_seconds())


def round_to_second(timestamp_col: str) -> Column:
    """Round a timestamp half up to the nearest second."""
    seconds = extract(lit("SECOND"), timestamp_col)
    return col(timestamp_col) + make_dt_interval(secs=F.round(seconds) - seconds)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
