"""Conversions between epoch milliseconds, zone-less UTC timestamps and text."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from modelyard.errors import InvalidInput
from modelyard.functions.numbers import floor_to_multiple, integer_divide

MICROSECOND = timedelta(microseconds=1)

SECOND_MILLIS = 1000
MINUTE_MILLIS = 60 * SECOND_MILLIS
HOUR_MILLIS = 60 * MINUTE_MILLIS
DAY_MILLIS = 24 * HOUR_MILLIS

# The start of the year 9999.
EVENT_TIME_LIMIT_MILLIS = 253_370_764_800_000

# A timestamp is 64 bits of microseconds.
_MAX_MILLIS = (2**63 - 1) // 1000


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def parse_millis(iso_time: str) -> int:
    """Epoch milliseconds of an ISO date or time, which is read as UTC unless it has an offset."""
    moment = datetime.fromisoformat(iso_time)
    moment = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        milliseconds=1
    )


def from_millis(millis: Column) -> Column:
    """Epoch milliseconds as a zone-less UTC timestamp; 0 is the start of 1970, and what doesn't fit is null."""
    return F.timestamp_add("MICROSECOND", F.try_multiply(millis, F.lit(1000)), _epoch())


def nullify_unset_millis(millis: Column) -> Column:
    """Null in place of 0, which the tracking and job services send for a time that isn't set."""
    return F.when(millis != 0, millis)


def is_valid_event_time(millis: Column) -> Column:
    """Whether a time is set and before the year 9999, so that a stream's clock may go by it."""
    return (millis > 0) & (millis < EVENT_TIME_LIMIT_MILLIS)


def from_known_millis(millis: Column) -> Column:
    """Epoch milliseconds as a zone-less UTC timestamp; 0 is null."""
    return from_millis(nullify_unset_millis(millis))


def utc_day(millis: Column) -> Column:
    """The UTC date of epoch milliseconds; null for a time that fits no timestamp, such as one in nanoseconds."""
    days = integer_divide(floor_to_multiple(millis, DAY_MILLIS), F.lit(DAY_MILLIS))
    return F.when(
        millis.between(-_MAX_MILLIS, _MAX_MILLIS),
        F.date_from_unix_date(days.cast("int")),
    )


def to_millis(timestamp: Column) -> Column:
    """A zone-less UTC timestamp as epoch milliseconds, rounded down.

    It is subtracted from the epoch because ``timestamp_diff`` goes through the session's time zone.
    """
    seconds = (timestamp - _epoch()).cast("decimal(19, 6)")
    return F.floor(seconds * SECOND_MILLIS).cast("bigint")


def to_micros(time: Column, kind: DataType) -> Column:
    """A timestamp, a date or epoch milliseconds as epoch microseconds; what doesn't fit is null. No zone means UTC."""
    if isinstance(kind, IntegralType):
        return F.try_multiply(time.cast("bigint"), F.lit(1000))
    if isinstance(kind, TimestampType):
        return F.unix_micros(time)
    if isinstance(kind, (DateType, TimestampNTZType)):
        return integer_divide(
            time.cast("timestamp_ntz") - _epoch(), F.expr("INTERVAL '0.000001' SECOND")
        )
    raise InvalidInput(
        f"a time must be a timestamp, a date or epoch milliseconds, not {kind.simpleString()}"
    )


def seconds_between(start_millis: Column, end_millis: Column) -> Column:
    """End minus start in fractional seconds; null unless both times are set."""
    return (
        nullify_unset_millis(end_millis) - nullify_unset_millis(start_millis)
    ) / SECOND_MILLIS


def display_time(millis: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, or ``N/A`` for null.

    A cast is used because ``date_format`` goes through the session's time zone and moves times
    that fall into a daylight-saving gap there.
    """
    return F.coalesce(
        from_millis(floor_to_multiple(millis, SECOND_MILLIS)).cast("string"),
        F.lit("N/A"),
    )


def format_year_month(day_or_time: Column) -> Column:
    """``yyyy-MM`` of a date or a zone-less timestamp."""
    return F.date_format(day_or_time.cast("date"), "yyyy-MM")
