"""Instant and calendar-day expressions. Jobs run with the session time zone set to UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def parse_instant(value) -> dt.datetime:
    """Accept a datetime or ISO text (``Z`` allowed) and return an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant(value) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(parse_instant(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def wallclock_utc(col: Column) -> Column:
    """A zone-less UTC wall-clock value as an instant (``paid_at`` is stored this way)."""
    return col.cast("timestamp")


def as_wallclock_utc(col: Column) -> Column:
    """An instant as a zone-less UTC wall-clock value."""
    return col.cast("timestamp_ntz")


def utc_day(col: Column) -> Column:
    return F.to_date(col)


def local_day(col: Column, tz: str) -> Column:
    """Calendar date of an instant in the IANA zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(col, tz))
