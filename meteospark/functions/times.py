"""Helpers for wall-clock timestamps (``timestamp_ntz``).

Timestamps are stored without a time zone. Spark's ``date_trunc``, ``date_format`` and ``timestamp_seconds`` use the
session time zone and shift times that fall in a DST gap, so these helpers use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Epoch seconds for the start of year 1, the end of year 9999 and the start of year 9999.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799
YEAR_9999_EPOCH_SECOND = 253_370_764_800

# Inclusive range of hours treated as daytime.
DAYTIME_HOURS = (6, 18)


def time_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Create a date literal."""
    return F.lit(day.isoformat()).cast("date")


def hours(count: Column | int) -> Column:
    """Create an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def epoch_to_time(seconds: Column, zone: str = "UTC") -> Column:
    """Convert epoch seconds to wall-clock time in ``zone``, returning null outside the years 1 to 9999."""
    in_range = seconds.between(FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND)
    utc_time = F.when(in_range, time_literal(EPOCH) + seconds.cast("interval second"))
    return (
        utc_time
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def to_epoch_hour(time: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(seconds_between(time_literal(EPOCH), time) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return time_literal(EPOCH) + hours(epoch_hour)


def to_calendar_date(time: Column) -> Column:
    """Return the date part of a timestamp."""
    return time.cast("date")


def start_of_day(day: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return day.cast("date").cast("timestamp_ntz")


def next_midnight(time: Column) -> Column:
    """Return the start of the following day."""
    return start_of_day(F.date_add(to_calendar_date(time), 1))


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(time) + hours(F.hour(time))


def day_night(is_day: Column) -> Column:
    """Return 'Day' if the condition is true, or 'Night' if it is false or null."""
    return F.when(is_day, "Day").otherwise("Night")


def is_daytime(hour: Column) -> Column:
    """Check whether the hour is in the daytime range, 06:00:00 through 18:59:59."""
    return hour.between(*DAYTIME_HOURS)


def time_text(time: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(time.cast("string"), ".", 1)


def precise_time_text(time: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    fraction = F.split_part(time.cast("string"), F.lit("."), F.lit(2))
    return F.concat(time_text(time), F.lit("."), F.rpad(fraction, 6, "0"))
