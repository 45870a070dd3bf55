"""Event-time helpers. Everything works on epoch microseconds, so results do
not depend on the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
# Exclusive upper bound of year 9999, in epoch microseconds.
_MAX_EVENT_MICROS = 253_402_300_800_000_000

_UNITS = {
    "microsecond": 1, "millisecond": 1_000, "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND, "hour": 3_600 * MICROS_PER_SECOND,
    "day": 86_400 * MICROS_PER_SECOND,
}


def duration_micros(duration) -> int:
    """Length of a duration such as ``"1 second"``, ``"5 minutes"`` or an int
    number of microseconds."""
    if isinstance(duration, int):
        return duration
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", duration.lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def event_time_from_micros(text: Column) -> Column:
    """Epoch microseconds given as JSON number or text -> timestamp.

    Null when the text is not a plain integer or lies outside years
    1970-9999 (a sentinel such as the largest bigint must not poison
    watermarks or window arithmetic)."""
    micros = F.when(text.rlike(r"^-?[0-9]{1,19}$"), text.try_cast("bigint"))
    return F.when(
        (micros >= 0) & (micros < F.lit(_MAX_EVENT_MICROS)), F.timestamp_micros(micros)
    )


def floor_time(ts: Column, width) -> Column:
    """Floor a timestamp to an epoch-aligned bucket of ``width``."""
    w = duration_micros(width)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(w)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds kept, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
