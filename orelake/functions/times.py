"""Arithmetic on timezone-naive UTC timestamps.

`date_trunc`, `unix_micros` and `timestampdiff` convert such timestamps through the session time
zone, which shifts values that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from orelake.schemas import TIME


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be UTC."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal independent of the Python and session time zones."""
    return F.lit(as_utc(dt).isoformat()).cast(TIME)


def add_minutes(timestamp: Column | str, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), timestamp)


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_add("HOUR", F.hour(timestamp), F.to_date(timestamp).cast(TIME))


def minute_of_day(timestamp: Column | str) -> Column:
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from column `start` to column `end`, exact to the microsecond."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)")
