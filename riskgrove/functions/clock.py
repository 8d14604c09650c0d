"""UTC timestamp bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(timestamp: Column | str, period_us: int) -> Column:
    """Return epoch microseconds floor-divided by ``period_us``; negative before the epoch."""
    epoch_us = unix_micros(timestamp)
    return call_function(
        "div", epoch_us - pmod(epoch_us, lit(period_us)), lit(period_us)
    )


def period_start(timestamp: Column | str, period_us: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other period."""
    return timestamp_micros(period_number(timestamp, period_us) * period_us)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))
