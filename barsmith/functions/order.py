"""Arrival-order keys and "last value" aggregates.

"Last" in a bar means last in arrival order, which for a topic is
(broker timestamp, partition, offset). A struct ordering key would force a
sort-based aggregate, so the three parts are packed into one
DECIMAL(38,0): 17 digits of microseconds, 6 of partition and 15 of offset.
Spark keeps ``max_by`` over a decimal on the hash-aggregate path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEY_TYPE = "decimal(38,0)"
_PART_DIGITS = 6
_OFFSET_DIGITS = 15
_TIME_LIMIT = 10 ** 17


def _dec(c: Column) -> Column:
    return c.cast(_KEY_TYPE)


def _pow10(n: int) -> Column:
    # Decimal literal built from text: 10**21 does not fit a bigint literal.
    return F.lit("1" + "0" * n).cast(_KEY_TYPE)


def arrival_key(ts: Column, tiebreak: Column, position: Column | None = None) -> Column:
    """Total order (ts, tiebreak[, position]) as one DECIMAL(38,0).

    With ``position`` the layout is ts | 6-digit tiebreak | 15-digit position
    (partition and offset of a topic record). Without it the tiebreak gets 21
    digits (a frame id). Values outside those bounds raise instead of
    silently mis-ordering."""
    us = F.unix_micros(ts)
    if position is None:
        ok = (us >= 0) & (us < _TIME_LIMIT) & (tiebreak >= 0)
        key = _dec(us) * _pow10(21) + _dec(tiebreak)
    else:
        ok = ((us >= 0) & (us < _TIME_LIMIT) & (tiebreak >= 0) & (tiebreak < 10 ** _PART_DIGITS)
              & (position >= 0) & (position < 10 ** _OFFSET_DIGITS))
        key = (_dec(us) * _pow10(_PART_DIGITS + _OFFSET_DIGITS)
               + _dec(tiebreak) * _pow10(_OFFSET_DIGITS) + _dec(position))
    return F.when(ok, key).otherwise(
        F.raise_error(F.lit("arrival order key out of range")).cast(_KEY_TYPE))


def last_non_null(value: Column, order: Column) -> Column:
    """Latest non-null ``value`` by ``order`` (nulls skipped, not returned)."""
    return F.max_by(value, F.when(value.isNotNull(), order))


def last_by(value: Column, order: Column) -> Column:
    """``value`` of the latest row by ``order``, even when it is null."""
    return F.max_by(value, order)


def split_arrival(key: Column) -> tuple[Column, Column, Column]:
    """(broker timestamp, partition, offset) back from an ``arrival_key``
    built with a position."""
    ts = F.floor(key / _pow10(_PART_DIGITS + _OFFSET_DIGITS)).cast("bigint")
    part = F.pmod(F.floor(key / _pow10(_OFFSET_DIGITS)), F.lit(10 ** _PART_DIGITS)).cast("int")
    offset = F.pmod(key, _pow10(_OFFSET_DIGITS)).cast("bigint")
    return F.timestamp_micros(ts), part, offset
