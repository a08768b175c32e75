"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Valid event times range from the Unix epoch to the end of the year 9999.
MAX_EPOCH_OFFSET = timedelta(seconds=253_402_300_800)
# Maximum delay between event time and arrival before a record is considered late.
ALLOWED_LATENESS = timedelta(seconds=60)

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, triggers and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def to_epoch(time: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from the Unix epoch to ``time``."""
    return floor_div(unix_micros(time), to_micros(unit))


def from_epoch(count: Column, unit: timedelta) -> Column:
    """Return the timestamp ``count`` units after the epoch, or null outside years 1970 to 9999."""
    return when(
        count.between(0, MAX_EPOCH_OFFSET // unit - 1),
        timestamp_micros(count * to_micros(unit)),
    )


def from_iso(text: Column) -> Column:
    """Parse a UTC timestamp formatted exactly like ``2024-01-31T23:59:59.250Z``.

    Returns null for other formats, invalid dates and timestamps before 1970.
    """
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN) & (text >= "1970"),
        text.try_cast("timestamp"),
    )


def shift_time(time: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``time``."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def floor_time(time: Column | str, step: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``step``."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(step))))


def ceil_time(time: Column | str, step: timedelta) -> Column:
    """Round ``time`` up to a multiple of ``step``."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros + pmod(-epoch_micros, lit(to_micros(step))))


def grid_points(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Return the multiples of ``step`` in [start, end] as epoch microseconds, or null if none."""
    start_micros = unix_micros(ceil_time(start, step))
    end_micros = unix_micros(end)
    return when(
        start_micros <= end_micros,
        sequence(start_micros, end_micros, lit(to_micros(step)).cast("long")),
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return date_from_unix_date(to_epoch(time, DAY).cast("int"))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def is_late(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether a row arrived more than ``allowed_lateness`` after its event time.

    The result is null if either timestamp is null.
    """
    return elapsed_micros("ts", "arrived_at") > to_micros(allowed_lateness)
