"""Parsing and conversion of feed dates and times.

Local times are ``TIMESTAMP_NTZ`` values. Conversions use only interval arithmetic, because Spark's
formatting and truncation functions apply the session time zone and would shift a time that falls
in a daylight-saving gap.
"""

from __future__ import annotations

MINUTE = 60
HOUR = 3600
DAY = 86400

_ORIGIN = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# The feed uses day/month/year and hour:minute:second; leading zeros are optional.
_DATE = r"(\d\d?)/(\d\d?)/(\d{4})"
_TIME = r"((?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)"


def _parse_with_pattern(
    text: str, pattern: str, iso_template: str, data_type: str
) -> str:
    """Rewrite ``text`` in ISO format and cast it. Malformed input falls through to ``.*`` and casts to null."""
    iso_text = rf"regexp_replace({text}, r'(?s)\A(?:{pattern}\z|.*)', '{iso_template}')"
    return f"try_cast({iso_text} AS {data_type})"


def parse_date(text: str) -> str:
    """Parse a date in the feed's format, returning null if it is malformed or not a valid calendar date."""
    return _parse_with_pattern(text, _DATE, "$3-$2-$1", "DATE")


def is_time(text: str) -> str:
    """Check whether ``text`` is a time of day in the feed's format."""
    return rf"({text} RLIKE r'\A{_TIME}\z')"


def parse_local(date_text: str, time_text: str) -> str:
    """Parse date and time strings into a local timestamp, returning null if either is null or invalid."""
    datetime_text = f"concat({date_text}, ' ', {time_text})"
    return _parse_with_pattern(
        datetime_text, f"{_DATE} {_TIME}", "$3-$2-$1 $4", "TIMESTAMP_NTZ"
    )


def to_seconds(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since 1970-01-01, without time zone adjustment."""
    return f"CAST({timestamp} - {_ORIGIN} AS BIGINT)"


def from_seconds(seconds: str) -> str:
    """Convert seconds to a timestamp (the inverse of :func:`to_seconds`). Unix epoch seconds yield UTC time."""
    return f"({_ORIGIN} + ({seconds}) * INTERVAL 1 SECOND)"


def to_epoch(local_time: str, utc_offset: int) -> str:
    return f"({to_seconds(local_time)} - {utc_offset})"


def to_local(epoch: str, utc_offset: int) -> str:
    return from_seconds(f"{epoch} + {utc_offset}")


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in seconds, truncating each to whole seconds first."""
    return f"({to_seconds(end)} - {to_seconds(start)})"


def floor_to(seconds: str, step: int) -> str:
    """Round ``seconds`` down to a multiple of ``step``."""
    return f"({seconds} - pmod({seconds}, {step}))"


def truncate_timestamp(timestamp: str, step: int) -> str:
    """Truncate ``timestamp`` to a multiple of ``step`` seconds, for example to the hour."""
    return from_seconds(floor_to(to_seconds(timestamp), step))


def descending_time_key(timestamp: str) -> str:
    """Build a sort key that reverses timestamp order, for descending fields in ``min(struct(...))``."""
    return f"({_ORIGIN} - {timestamp})"
