"""Timestamp parsing and arithmetic.

Timestamps are ``timestamp_ntz`` values in UTC. Spark's ``date_trunc``, ``date_format`` and
``timestampdiff`` convert them through the session time zone, which shifts values that fall in a
daylight-saving gap. The expressions in this module avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    left,
    octet_length,
    timestamp_micros,
    trim,
    unix_micros,
    when,
    window,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark's initial watermark is the Unix epoch, so earlier events would be dropped. For watermarking,
# event times are therefore shifted forward by a multiple of the 400-year Gregorian cycle.
_WATERMARK_SHIFT_YEARS = 2000
WATERMARK_SHIFT_SECONDS = _WATERMARK_SHIFT_YEARS // 400 * 146_097 * 86_400

# Timestamp formats used in readings and window alerts.
READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ALERT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def exact_time(text: Column) -> Column:
    """Parse a timestamp strictly as ``yyyy-MM-dd HH:mm:ss``, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def lenient_time(text: Column) -> Column:
    """Trim and parse a date with optional time, fraction and zone, returning null if invalid."""
    text = trim(text)
    is_naive = text.rlike(
        rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_FRACTION_PATTERN})?\z"
    )
    is_zoned = text.rlike(
        rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}{_FRACTION_PATTERN}{_ZONE_PATTERN}\z"
    )
    return when(is_naive, text.try_cast("timestamp_ntz")).when(
        is_zoned, _parse_zoned_time(text)
    )


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset to UTC, returning null if invalid."""
    return when(
        text.rlike(
            rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_FRACTION_PATTERN}{_ZONE_PATTERN}\z"
        ),
        _parse_zoned_time(text),
    )


def micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return _interval_to_micros(time - _epoch())


def from_micros(epoch_micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + _microsecond() * epoch_micros


def to_instant(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware ``timestamp``."""
    return timestamp_micros(micros(time))


def from_instant(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_micros(unix_micros(instant))


def to_watermark_time(time: Column) -> Column:
    """Convert to a ``timestamp`` for watermarking, shifted so even year 1 is after the epoch."""
    return to_instant(time + seconds_interval(WATERMARK_SHIFT_SECONDS))


def from_watermark_time(instant: Column) -> Column:
    """Convert a shifted watermark timestamp back to the original event time."""
    return from_instant(instant) - seconds_interval(WATERMARK_SHIFT_SECONDS)


def parse_reported_watermark(text: str) -> datetime | None:
    """Parse a stream's watermark and undo the shift. Return ``None`` if it has not advanced yet."""
    year, _, rest = text.removesuffix("Z").partition("-")
    year = int(year) - _WATERMARK_SHIFT_YEARS
    return datetime.fromisoformat(f"{year:04d}-{rest}") if year > 0 else None


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return _interval_to_micros(end - start) / SECOND


def epoch_hour(time: Column) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor(micros(time) / HOUR)


def period_start(time: Column | str, duration: str) -> Column:
    """Return the start of a timestamp's tumbling window, for a duration such as ``"1 minute"``.

    Rows with a null timestamp are dropped, and Spark allows only one window per projection.
    """
    return window(time, duration)["start"]


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def _interval_to_micros(interval: Column) -> Column:
    return call_function("div", interval, _microsecond())


def _parse_zoned_time(text: Column) -> Column:
    already_utc = left(text, octet_length(text) - 1).try_cast("timestamp_ntz")
    converted = from_instant(text.try_cast("timestamp_ltz"))
    return when(text.endswith("Z"), already_utc).otherwise(converted)
