"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    unix_micros,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month as YYYY-MM."""
    return date_format(utc_date(timestamp), "yyyy-MM")


def try_parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string, returning null if it is not a valid date."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def exceeds_duration(duration: timedelta, start: Column, end: Column) -> Column:
    """Check whether the time from `start` to `end` exceeds `duration`."""
    return unix_micros(end) - unix_micros(start) > duration // timedelta(microseconds=1)
