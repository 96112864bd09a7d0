"""UTC calendar buckets computed from epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts: Column | str, width_micros: int) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of ``width_micros``."""
    m = F.unix_micros(_col(ts))
    return m - F.pmod(m, F.lit(width_micros))


def bucket_index(ts: Column | str, width_micros: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts`` (floor division of epoch micros)."""
    return (floor_micros(ts, width_micros) / F.lit(width_micros)).cast("bigint")


def utc_hour(ts: Column | str) -> Column:
    """``ts`` truncated to the UTC hour."""
    return F.timestamp_micros(floor_micros(ts, MICROS_PER_HOUR))


def utc_minute(ts: Column | str) -> Column:
    """``ts`` truncated to the UTC minute."""
    return F.timestamp_micros(floor_micros(ts, MICROS_PER_MINUTE))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(bucket_index(ts, MICROS_PER_DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """The instant 00:00 UTC starting a date."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("bigint") * F.lit(MICROS_PER_DAY))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, with microsecond precision, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
