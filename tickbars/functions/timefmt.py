"""Time conversions that give the same answer in every session time zone.

Spark formats and parses ``TIMESTAMP`` values in the session zone, and
``date_format`` first converts even a ``TIMESTAMP_NTZ`` value to the session
zone (shifting wall-clock times that fall in a daylight-saving gap).  Wire
trades carry UTC wall-clock text without an offset, so text is made from a
whole-second ``TIMESTAMP_NTZ`` cast to string, and parsed with an explicit
``Z`` offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of trade times: UTC, whole seconds, no zone suffix.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"

# Epoch milliseconds of 0001-01-01T00:00:00Z and of 10000-01-01T00:00:00Z:
# trade times must fall in [MIN_EPOCH_MS, END_EPOCH_MS) to be calendar dates.
MIN_EPOCH_MS = -62_135_596_800_000
END_EPOCH_MS = 253_402_300_800_000

_MICROS_PER_DAY = 86_400_000_000


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _epoch_seconds_to_iso(seconds: Column) -> Column:
    # 'yyyy-MM-dd HH:mm:ss' for whole seconds in years 1-9999; the blank becomes 'T'.
    text = F.timestamp_add("SECOND", seconds, _ntz_epoch()).cast("string")
    return F.overlay(text, F.lit("T"), 11, 1)


def epoch_ms_to_iso(ms: Column) -> Column:
    """Epoch milliseconds to UTC text ``yyyy-MM-ddTHH:mm:ss``, truncated toward earlier time."""
    return _epoch_seconds_to_iso(F.floor(ms / F.lit(1000)))


def timestamp_to_iso(ts: Column) -> Column:
    """A ``TIMESTAMP`` to its UTC wall-clock text with whole seconds (truncated)."""
    return _epoch_seconds_to_iso(F.unix_seconds(ts))


def iso_to_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as a UTC instant; NULL for any other text."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(ISO_SECONDS + "X"))


def epoch_ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds to a ``TIMESTAMP`` truncated to the whole second (floor)."""
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
