"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from wordweir.functions.sql import Sql

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Sql, divisor: int) -> Sql:
    """Divide integers exactly, rounding toward negative infinity."""
    return f"(({dividend} - pmod({dividend}, {divisor})) div {divisor})"


def time_bucket_index(timestamp: Sql, bucket_size: timedelta) -> Sql:
    """Return the index of the epoch-aligned time bucket that contains ``timestamp``."""
    return floor_div(f"unix_micros({timestamp})", to_micros(bucket_size))


def time_bucket_start(bucket_index: Sql, bucket_size: timedelta) -> Sql:
    """Return the start of the time bucket with the given ``time_bucket_index``."""
    return f"timestamp_micros(({bucket_index}) * {to_micros(bucket_size)})"


def slot_start(timestamp: Sql, bucket_size: timedelta) -> Sql:
    """Truncate ``timestamp`` to the start of its epoch-aligned time bucket."""
    return time_bucket_start(time_bucket_index(timestamp, bucket_size), bucket_size)


def add_interval(timestamp: Sql, interval: timedelta) -> Sql:
    """Add ``interval`` to ``timestamp``."""
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(interval)})"


def elapsed_units(start: Sql, end: Sql, unit: timedelta) -> Sql:
    """Count the whole units from ``start`` to ``end``, rounding down even when negative."""
    return floor_div(f"unix_micros({end}) - unix_micros({start})", to_micros(unit))


def format_utc(timestamp: Sql) -> Sql:
    """Format ``timestamp`` in UTC as ``yyyy-MM-dd HH:mm:ss:SSS``."""
    date_string = (
        f"string(date_from_unix_date(int({time_bucket_index(timestamp, DAY)})))"
    )
    units = [(HOUR, 24), (MINUTE, 60), (SECOND, 60), (MILLISECOND, 1000)]
    time_fields = ", ".join(
        f"pmod({time_bucket_index(timestamp, unit)}, {modulus})"
        for unit, modulus in units
    )
    return f"format_string('%s %02d:%02d:%02d:%03d', {date_string}, {time_fields})"


def timestamp_literal(timestamp: datetime) -> Sql:
    """Return a timestamp literal. Naive datetimes are UTC regardless of the session time zone."""
    return (
        f"TIMESTAMP '{timestamp.replace(tzinfo=timestamp.tzinfo or UTC).isoformat()}'"
    )
