"""Helpers for deriving calendar dates from strings and timestamps."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def written_date(text: Column | str) -> Column:
    """Parse the leading yyyy-MM-dd date in ``text``, or return null if it is missing or invalid.

    No time zone conversion is applied. Casting via a timestamp would shift a reading at
    ``2024-01-02T00:30:00+02:00`` to the previous day.
    """
    date_prefix = F.substring(text, 1, 10)
    return F.when(
        date_prefix.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"), date_prefix.try_cast("date")
    )


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def within_utc_day(timestamp: Column, day: date) -> Column:
    """Express ``utc_day(timestamp) == day`` as a range filter, which allows Parquet predicate pushdown."""
    start_seconds = F.unix_date(date_literal(day)).cast("long") * SECONDS_PER_DAY
    return (timestamp >= F.timestamp_seconds(start_seconds)) & (
        timestamp < F.timestamp_seconds(start_seconds + SECONDS_PER_DAY)
    )


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def day_of_week(day: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    return day_of_week(day) >= 6
