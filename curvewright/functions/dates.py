"""Calendar expressions. Business days are Monday to Friday; no holiday calendar is applied."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    hour,
    least,
    lit,
    make_dt_interval,
    minute,
    sequence,
    trunc,
    unix_date,
    weekday,
)

from curvewright.functions.numeric import ColumnOrName, as_column


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def time_bucket_start(timestamp: ColumnOrName, minutes: int) -> Column:
    """Floor a timestamp to the start of its ``minutes``-wide bucket, aligned to midnight."""
    timestamp = as_column(timestamp)
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def business_days(start: date, end: date) -> Column:
    """Return an array of the business days from ``start`` to ``end`` inclusive."""
    days = sequence(lit(start), lit(max(start, end)))
    return F.filter(days, lambda day: (weekday(day) < 5) & (day <= lit(end)))


def count_business_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the business days from ``start`` (exclusive) to ``end`` (inclusive)."""
    return _business_day_number(end) - _business_day_number(start)


def _business_day_number(day: ColumnOrName) -> Column:
    # The Unix epoch is a Thursday, so add three days to align weeks to Monday.
    weeks = floor((unix_date(day) + 3) / 7)
    return weeks * 5 + least(weekday(day), lit(4))
