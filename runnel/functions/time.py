"""Time helpers: epoch conversions and UTC calendar buckets.

Every helper gives the same result whatever the session's time zone: days and
hours are cut from epoch microseconds and text is parsed with an explicit UTC
offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps count microseconds in 64 bits.
MAX_MILLIS = (2 ** 63 - 1) // 1000 - 1000
# Some minutes short of the last timestamp, so that the window around it has an end.
MAX_SECONDS = (2 ** 63 - 1) // 1_000_000 - 800


def epoch_millis_to_second(col: Column) -> Column:
    """Timestamp of ``floor(ms / 1000)`` seconds: milliseconds are dropped,
    rounding down also before 1970. Values that no timestamp can hold give null."""
    return F.when(col.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_seconds(F.floor(col / F.lit(1000)).cast("long")))


def epoch_millis(col: Column) -> Column:
    """Timestamp of epoch milliseconds, keeping the milliseconds. Values that no
    timestamp can hold give null."""
    return F.when(col.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(col))


def utc_day(col: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def hour_start(col: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    us = F.unix_micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))


def tumbling(col: Column | str, seconds: int):
    """Epoch-aligned tumbling window of ``seconds`` (start included, end excluded)."""
    return F.window(col, f"{int(seconds)} seconds")


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse text with a datetime pattern as UTC; text that does not match is null."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
