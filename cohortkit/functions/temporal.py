"""Epoch-based time arithmetic, unaffected by time zones and daylight saving time."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
_DAY_MICROS = DAY_SECONDS * 1_000_000


def epoch_seconds(moment: datetime) -> int:
    """Convert a datetime to Unix epoch seconds. Naive datetimes are treated as UTC."""
    return int((moment if moment.tzinfo else moment.replace(tzinfo=UTC)).timestamp())


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_seconds(F.lit(epoch_seconds(moment)))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed 24-hour days, rounded down: one second before ``start`` is day -1.

    ``datediff`` counts calendar boundaries instead, and would move events between periods.
    """
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / _DAY_MICROS)


def add_days(timestamp: Column | str, days: int) -> Column:
    """Add a number of fixed 24-hour days to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + days * _DAY_MICROS)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * DAY_SECONDS)


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def month_label(month: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, for example ``2026-05``."""
    month = F.col(month) if isinstance(month, str) else month
    return F.substring(month.cast("string"), 1, 7)
