"""Calendar arithmetic.

Months and days are integer offsets from January 1970, so they are easy to add, compare and group.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    make_interval,
    month,
    unix_seconds,
    year,
)

from runrate.functions import ColumnOrName

_EPOCH = date(1970, 1, 1)
_EPOCH_MONTHS = _EPOCH.year * 12 + _EPOCH.month


def month_number(day: ColumnOrName) -> Column:
    """Return the month of ``day`` as months since the epoch. Every multiple of 12 is a January."""
    return year(day) * 12 + month(day) - _EPOCH_MONTHS


def date_to_month_number(day: date) -> int:
    """Return the ``month_number`` of a Python date."""
    return day.year * 12 + day.month - _EPOCH_MONTHS


def first_open_month(day: ColumnOrName) -> Column:
    """Return the number of the first month whose last day is after ``day``."""
    return month_number(date_add(day, 1))


def month_start(month_num: ColumnOrName) -> Column:
    """Convert a month number to the first day of that month."""
    return add_months(lit(_EPOCH), month_num)


def date_month(month_num: ColumnOrName = "period") -> Column:
    """Convert a month number to its start date, aliased as ``date_month`` for reports."""
    return month_start(month_num).alias("date_month")


def is_active_on(day: Column | date) -> Column:
    """Return whether ``day`` is between a subscription's start and end dates, inclusive."""
    return lit(day).between(col("start_date"), col("end_date"))


def seconds_interval(duration: timedelta) -> Column:
    """Convert a duration to a whole-second interval for timestamp arithmetic in any time zone."""
    return make_interval(secs=lit(int(duration.total_seconds())))


def time_bucket(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def utc_day_number(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's epoch day in UTC, regardless of the session time zone."""
    return time_bucket(timestamp, timedelta(days=1)).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's date in UTC, regardless of the session time zone."""
    return date_from_unix_date(utc_day_number(timestamp))
