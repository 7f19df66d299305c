"""Date and time helpers that are independent of the Spark session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_sub,
    dayofweek,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_millis,
    when,
    year,
)

from hitloom.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

TIME_UNITS = ("minute", "hour", "day", "month", "year")
_CLOCK_UNITS = {"second": SECOND, "minute": MINUTE, "hour": HOUR}

# Clients send unsigned 32-bit epoch seconds; an invalid value is either zero or in the wrong unit.
_MAX_EPOCH_SECONDS = 2**32 - 1
# The last millisecond of the year 9999.
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark time windows."""
    return f"{to_micros(duration)} microseconds"


def expand_dates(days: Iterable[date], start_offset: int, end_offset: int) -> set[date]:
    """Return all dates ``start_offset`` to ``end_offset`` days (inclusive) after any of ``days``."""
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(start_offset, end_offset + 1)
    }


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its UTC second, minute or hour."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to a later ``end``, truncating any fraction."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))


def to_local_time(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Convert ``timestamp`` to wall-clock time in ``time_zone``, as a ``TIMESTAMP_NTZ``."""
    shifted = (
        timestamp if time_zone == "UTC" else from_utc_timestamp(timestamp, time_zone)
    )
    epoch = expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(shifted), epoch)


def local_date(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the calendar date of ``timestamp`` in ``time_zone``."""
    return to_local_time(timestamp, time_zone).cast("date")


def time_bucket(timestamp: Column | str, unit: str, time_zone: str = "UTC") -> Column:
    """Return the local bucket start: a wall-clock timestamp for sub-day units, otherwise a date."""
    if unit in _CLOCK_UNITS:
        return to_local_time(
            floor_time(from_utc_timestamp(timestamp, time_zone), _CLOCK_UNITS[unit])
        )
    if unit not in TIME_UNITS:
        raise ValueError(f"Unknown time unit {unit!r}; choose one of {TIME_UNITS}.")
    day = local_date(timestamp, time_zone)
    return day if unit == "day" else trunc(day, unit)


def bucket_index(timestamp: Column | str, unit: str, time_zone: str = "UTC") -> Column:
    """Return an integer index for the :func:`time_bucket`; consecutive buckets differ by one."""
    if unit in _CLOCK_UNITS:
        local_micros = unix_micros(from_utc_timestamp(timestamp, time_zone))
        return floor_div(local_micros, to_micros(_CLOCK_UNITS[unit]))
    day = time_bucket(timestamp, unit, time_zone)
    if unit == "day":
        return unix_date(day)
    return year(day) * 12 + month(day) if unit == "month" else year(day)


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``."""
    return date_sub(day, dayofweek(day) - 1)


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``YYYY-MM-DD HH:MM:SS`` in UTC, truncating fractional seconds."""
    return substring_index(to_local_time(timestamp).cast("string"), ".", 1)


def format_iso8601(timestamp: Column | str, milliseconds: bool = False) -> Column:
    """Format ``timestamp`` as ``YYYY-MM-DDTHH:MM:SSZ``, optionally with milliseconds."""
    parts = [translate(format_utc(timestamp), " ", "T")]
    if milliseconds:
        fraction = pmod(unix_millis(timestamp), lit(1000)).cast("string")
        parts += [lit("."), lpad(fraction, 3, "0")]
    return concat(*parts, lit("Z"))


def sanitize_epoch_seconds(epoch_seconds: Column) -> Column:
    """Return client-supplied epoch seconds, or null if they are out of range."""
    return when(epoch_seconds.between(1, _MAX_EPOCH_SECONDS), epoch_seconds)


def from_epoch_millis(epoch_millis: Column) -> Column:
    """Convert client-supplied epoch milliseconds to a timestamp; null if out of range."""
    is_in_range = epoch_millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    return timestamp_millis(when(is_in_range, epoch_millis))
