"""Time arithmetic on epoch microseconds, independent of the session zone.

Slots are epoch-aligned and half-open: slot ``b`` of width ``w`` covers
``[b*w, (b+1)*w)`` microseconds since the epoch, UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
HOUR_US = 3600 * SECOND_US
DAY_US = 24 * HOUR_US


def floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def slot_of(time: Column, slot_us: int) -> Column:
    """The slot number of a timestamp."""
    return floor_div(F.unix_micros(time), slot_us)


def slot_end(slot: Column, slot_us: int) -> Column:
    """The timestamp at which a slot ends."""
    return F.timestamp_micros((slot + 1) * F.lit(slot_us))


def utc_day(time: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(time), DAY_US).cast("int"))


def truncate_to(time: Column, unit_us: int) -> Column:
    """A timestamp truncated to a multiple of ``unit_us`` since the epoch."""
    return F.timestamp_micros(slot_of(time, unit_us) * F.lit(unit_us))


def observation_time(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """The UTC timestamp of an observation hour, or null if the fields form no
    valid date-time (month 13, hour 24, 31 February)."""
    return F.try_make_timestamp(year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC"))


def parse_duration_us(duration: str | int | float) -> int:
    """Microseconds in a duration such as ``"2 seconds"``, ``"1 hour"`` or a
    number of seconds."""
    if isinstance(duration, (int, float)):
        return int(duration * SECOND_US)
    amount, unit = duration.strip().split()
    scale = {"millisecond": 1000, "second": SECOND_US, "minute": 60 * SECOND_US,
             "hour": HOUR_US, "day": DAY_US}[unit.lower().rstrip("s")]
    return int(float(amount) * scale)
