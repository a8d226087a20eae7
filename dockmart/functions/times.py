"""Expressions for timestamps without a time zone (``timestamp_ntz``).

Source timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert them
through the session time zone, which shifts values in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    greatest,
    hour,
    lit,
    substring,
    weekday,
    when,
)

# Sentinels for a load's initial watermark and for a row with no change timestamp.
MIN_TIMESTAMP = datetime(1900, 1, 1)
NEVER_CHANGED = datetime(1900, 1, 1, 0, 0, 1)

# The ERP uses this date as a placeholder until the actual timestamp is known.
PLACEHOLDER_DATE = "0001-01-01"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert ``value`` to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def placeholder_as_null(timestamp: Column) -> Column:
    """Replace timestamps on the ERP's placeholder date with null."""
    return when(timestamp.cast("date") != lit(PLACEHOLDER_DATE).cast("date"), timestamp)


def latest_change(*timestamps: Column | str, floor: datetime = NEVER_CHANGED) -> Column:
    """Return the change timestamp of a row derived from several rows: the latest of ``timestamps`` and ``floor``."""
    return greatest(*timestamps, timestamp_ntz_literal(floor))


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add a whole number of hours, which may be negative, to ``timestamp``."""
    return timestamp + lit(hours).cast("interval hour")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), hour(timestamp))


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before ``timestamp``."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional minutes."""
    return seconds_between(start, end).cast("double") / 60


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, truncated to whole hours."""
    return (end - start).cast("interval hour").cast("int")


def format_datetime(timestamp: Column) -> Column:
    """Format ``timestamp`` as 'YYYY-MM-DD HH:MM'."""
    return substring(timestamp.cast("string"), 1, 16)


def format_time(timestamp: Column) -> Column:
    """Format the time of day as 'HH:MM'."""
    return substring(timestamp.cast("string"), 12, 5)
