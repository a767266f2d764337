"""Load timestamps and date arithmetic, in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LOAD_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
_LOAD_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def format_load_time(load_time: datetime) -> str:
    """Format the load timestamp for staged rows. A naive datetime is treated as UTC."""
    return (load_time.astimezone(UTC) if load_time.tzinfo else load_time).strftime(
        LOAD_TIME_FORMAT
    )


def parse_load_time(text: Column) -> Column:
    """Parse a 'yyyy-MM-dd HH:mm:ss' string as a UTC timestamp. Return null if invalid."""
    return F.when(
        text.rlike(_LOAD_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact ``duration`` to a timestamp, ignoring daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + _to_microseconds(duration))


def floor_timestamp(timestamp: Column, window_size: timedelta) -> Column:
    """Round a timestamp down to the start of its tumbling window."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(_to_microseconds(window_size)))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    midnight = F.unix_seconds(floor_timestamp(timestamp, timedelta(days=1)))
    return F.date_from_unix_date(
        (midnight / timedelta(days=1).total_seconds()).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(day, F.weekday(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end``, rounded down to whole seconds."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000)
