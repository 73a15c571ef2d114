"""Convert epoch seconds to UTC calendar periods, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, when, year

SECONDS_PER_DAY = 86_400
_LAST_SECOND_OF_9999 = 253_402_300_799


def utc_date(seconds: Column) -> Column:
    """Return the UTC date, or null outside the years 1970-9999 (e.g. for epoch milliseconds)."""
    days = floor(seconds / SECONDS_PER_DAY).cast("int")
    return when(seconds.between(0, _LAST_SECOND_OF_9999), date_from_unix_date(days))


def utc_year(seconds: Column) -> Column:
    """Return the year of :func:`utc_date`."""
    return year(utc_date(seconds))


def utc_month(seconds: Column) -> Column:
    """Truncate :func:`utc_date` to the first day of the month."""
    return trunc(utc_date(seconds), "month")


def utc_week(seconds: Column) -> Column:
    """Truncate :func:`utc_date` to the start of the week (Monday)."""
    return trunc(utc_date(seconds), "week")
