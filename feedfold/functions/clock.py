"""Timestamp arithmetic in integer microseconds and UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def truncate_to_period(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period. Periods are aligned to the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the date of ``timestamp`` in UTC."""
    day = timedelta(days=1)
    return date_from_unix_date(
        (unix_seconds(truncate_to_period(timestamp, day)) / day.total_seconds()).cast(
            "int"
        )
    )
