"""Time-of-day and time-zone expressions.

Bar times are wall-clock values (``timestamp_ntz``) in New York time. Vendor
files state times at a fixed UTC-5 offset, and arrival instants are UTC
``timestamp`` values. Every conversion here is a built-in Spark expression and
none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"
VENDOR_OFFSET = "-05:00"
MICROS_PER_SECOND = 1_000_000


def epoch_ntz() -> Column:
    """1970-01-01 00:00 as a wall-clock timestamp."""
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both wall clock), as bigint."""
    return F.timestamp_diff("SECOND", start, end)


def hours_since_epoch(ts: Column) -> Column:
    """Whole hours from 1970-01-01 00:00 to a wall-clock time."""
    return F.timestamp_diff("HOUR", epoch_ntz(), ts)


def new_york_from_vendor(wall_utc5: Column) -> Column:
    """Restate a fixed UTC-5 wall-clock time as New York wall clock.

    Adds one hour while New York observes daylight time at that instant, so in
    autumn two different inputs map to the same output.
    """
    return F.convert_timezone(F.lit(VENDOR_OFFSET), F.lit(NEW_YORK), wall_utc5)


def utc_wall_clock(instant: Column) -> Column:
    """A UTC ``timestamp`` instant as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch_ntz())


def new_york_wall_clock(instant: Column) -> Column:
    """A UTC ``timestamp`` instant as New York wall clock."""
    return F.convert_timezone(F.lit("UTC"), F.lit(NEW_YORK), utc_wall_clock(instant))


def vendor_instant(wall_utc5: Column) -> Column:
    """A fixed UTC-5 wall-clock time as a UTC ``timestamp`` instant."""
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), wall_utc5) + F.lit(5 * 3600 * MICROS_PER_SECOND)
    return F.timestamp_micros(micros)


def hour_start(ts: Column) -> Column:
    """Wall-clock time truncated to the hour, kept as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def at_time_of_day(ts: Column, hour: Column | int, minute: Column | int) -> Column:
    """True when ``ts`` is exactly ``hour:minute:00``."""
    hour = F.lit(hour) if isinstance(hour, int) else hour
    minute = F.lit(minute) if isinstance(minute, int) else minute
    return (F.hour(ts) == hour) & (F.minute(ts) == minute) & (F.second(ts) == 0)


def iso_weekday(ts: Column) -> Column:
    """Weekday of a wall-clock time, 1 = Monday ... 7 = Sunday."""
    return F.weekday(ts) + 1


def quarter_start(ts: Column) -> Column:
    """First day of the calendar quarter of ``ts``."""
    return F.make_date(F.year(ts), (F.quarter(ts) - 1) * 3 + 1, F.lit(1))
