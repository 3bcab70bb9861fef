"""Arithmetic on ``timestamp_ntz`` values. Results are independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, sequence, trunc, when

GRAINS = ("day", "week", "month")
MINUTES_PER_DAY = 1440
MICROS_PER_MINUTE = 60_000_000
_EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def exact_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(19, 6)")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (exact_seconds(timestamp_literal(_EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + lit(timedelta(microseconds=1)) * _to_column(
        micros
    )


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated to an integer."""
    return (_to_column(end) - _to_column(start)).cast("interval minute").cast("bigint")


def age_minutes(created_at: Column | str, as_of: datetime) -> Column:
    """Return the age in whole minutes at ``as_of``, or null if ``created_at`` is null or after ``as_of``."""
    as_of_ts = timestamp_literal(as_of)
    return when(_to_column(created_at) <= as_of_ts, whole_minutes(created_at, as_of_ts))


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the start date of its day, week or month. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    day = _to_column(timestamp).cast("date")
    return day if grain == "day" else trunc(day, grain)


def last_period(as_of: datetime, grain: str) -> Column:
    """Return the start date of the latest period that began strictly before ``as_of``."""
    return period_start(timestamp_literal(as_of - timedelta(microseconds=1)), grain)


def periods_between(start: Column, end: Column, grain: str) -> Column:
    """Return an array of period start dates from ``start`` to ``end`` inclusive, or null if the range is empty."""
    return when(start <= end, sequence(start, end, expr(f"INTERVAL 1 {grain}")))


def window_start(timestamp: Column | str, window_minutes: int) -> Column:
    """Return the start of the tumbling window that contains the timestamp. Windows are aligned to midnight."""
    midnight = _to_column(timestamp).cast("date").cast("timestamp_ntz")
    minute_of_day = whole_minutes(midnight, timestamp)
    return midnight + (minute_of_day - minute_of_day % window_minutes).cast(
        "interval minute"
    )
