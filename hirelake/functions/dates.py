"""UTC date arithmetic and strict ISO 8601 parsing.

Spark's casts accept a bare year, padding and a time without a date, and they use the session
time zone. Strings are therefore validated against a regex first, and timestamps are computed from
epoch microseconds.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
UNDATED = "undated"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_YEAR_PATTERN = r"(?!0000)\d{4}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_DATETIME_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((aware_dt - _EPOCH) // timedelta(microseconds=1)))


def micros_to_datetime(micros: int) -> datetime:
    """Convert a ``unix_micros`` value to a UTC datetime, regardless of the system time zone."""
    return _EPOCH + timedelta(microseconds=micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def _floor_micros(timestamp: Column | str, interval_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(interval_micros))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    days = F.call_function(
        "div", _floor_micros(timestamp, MICROS_PER_DAY), F.lit(MICROS_PER_DAY)
    )
    return F.date_from_unix_date(days.cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.weekday(day))


def year_month(day: Column | str) -> Column:
    """Format a date as year and month, e.g. '2026-03'."""
    return F.date_format(day, "yyyy-MM")


def year_quarter(day: Column | str) -> Column:
    """Format a date as year and quarter, e.g. '2026-Q1'."""
    return F.concat(F.lpad(F.year(day), 4, "0"), F.lit("-Q"), F.quarter(day))


def quarter_or_undated(day: Column | str) -> Column:
    return F.coalesce(year_quarter(day), F.lit(UNDATED))


def parse_iso_date(text: Column) -> Column:
    """Strictly parse an ISO date or datetime string to a date; return null if invalid."""
    return F.when(
        text.rlike(_ISO_DATETIME_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def wall_clock(text: Column) -> Column:
    """Return the local time as 'YYYY-MM-DD HH:MM:SS', dropping fractional seconds and the offset.

    Returns null if `parse_iso_date` rejects the string.
    """
    time = F.regexp_extract(text, r"\A.{11}(\d\d:\d\d(?::\d\d)?)", 1)
    padded_time = F.overlay(F.lit("00:00:00"), time, 1)
    return F.concat(parse_iso_date(text).cast("string"), F.lit(" "), padded_time)


def wall_clock_as_utc(text: Column) -> Column:
    """Interpret the string's `wall_clock` time as a UTC timestamp."""
    return F.concat(wall_clock(text), F.lit("Z")).cast("timestamp")


def iso_instant(text: Column) -> Column:
    """Parse an ISO string to a timestamp with microsecond precision, applying any UTC offset.

    The offset is subtracted manually because the JVM rejects offsets beyond 18 hours.
    """
    fraction_micros = F.rpad(F.regexp_extract(text, r"\.(\d+)", 1), 6, "0").cast(
        "bigint"
    )
    offset = F.regexp_extract(text, r"[+-]\d\d:\d\d\z", 0)
    minutes = F.substring(offset, 2, 2).try_cast("bigint") * 60 + F.substring(
        offset, 5, 2
    ).try_cast("bigint")
    offset_minutes = F.zeroifnull(
        F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    )
    local_micros = F.unix_micros(wall_clock_as_utc(text)) + fraction_micros
    return F.timestamp_micros(local_micros - offset_minutes * 60 * MICROS_PER_SECOND)


def parse_lenient_date(text: Column) -> Column:
    """Parse YYYY-MM-DD with optional zero padding of the month and day; return null if invalid."""
    return F.when(
        text.rlike(rf"\A{_YEAR_PATTERN}-\d\d?-\d\d?\z"), text.try_cast("date")
    )
