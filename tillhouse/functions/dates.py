"""Calendar arithmetic on date and `timestamp_ntz` columns.

These expressions avoid Spark's `date_trunc`, `timestamp_diff` and `unix_timestamp`, which convert through the session
time zone and shift timestamps that fall in a daylight-saving gap.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.values import ColumnOrName, as_column, literal

SUNDAY, SATURDAY = 1, 7
UNDATED_MONTH = 0


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def cast_to_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def in_date_range(timestamp: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls in an inclusive date range. Supports Parquet predicate pushdown."""
    timestamp = as_column(timestamp)
    return (timestamp >= literal(start_of_day(start_date))) & (
        timestamp < literal(start_of_day(end_date) + timedelta(days=1))
    )


def is_after_watermark(timestamp: ColumnOrName, watermark: datetime | None) -> Column:
    """Return true if a timestamp is strictly after the watermark or no watermark is set. Null timestamps yield null."""
    timestamp = as_column(timestamp)
    return (
        F.when(timestamp.isNotNull(), True)
        if watermark is None
        else timestamp > literal(watermark)
    )


def month_key(day: ColumnOrName) -> Column:
    """Return the month as a yyyymm integer, or `UNDATED_MONTH` for a null date."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(UNDATED_MONTH))


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a yyyymmdd integer."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def day_name(day: ColumnOrName) -> Column:
    return F.date_format(day, "EEEE")


def month_name(day: ColumnOrName) -> Column:
    return F.date_format(day, "MMMM")


def is_weekend(day: ColumnOrName) -> Column:
    return F.dayofweek(day).isin(SATURDAY, SUNDAY)


def add_days(timestamp: ColumnOrName, days: int) -> Column:
    """Add `days` to a timestamp, preserving the time of day."""
    return as_column(timestamp) + F.make_dt_interval(days=F.lit(days))


def at_time(day: ColumnOrName, hour: Column | int, minute: Column | int = 0) -> Column:
    """Build a timestamp from the date part of `day` and the given hour and minute."""
    return cast_to_date(day).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(hour), mins=F.lit(minute)
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    return at_time(timestamp, F.hour(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact, signed number of seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
