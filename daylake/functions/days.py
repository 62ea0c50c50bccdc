"""Column expressions for day keys, date strings and TIMESTAMP_NTZ values."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    hour,
    lit,
    make_date,
    make_dt_interval,
    month,
    regexp_replace,
    replace,
    right,
    trim,
    when,
    year,
)

from daylake.days import DAY_COLUMN, LOAD_HOUR, shift, to_date


def key_to_date(key: Column) -> Column:
    """Convert a yyyyMMdd key to a date. The key must represent a valid date."""
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def date_to_key(day: Column) -> Column:
    return month_key(day) * 100 + dayofmonth(day)


def month_key(day: Column) -> Column:
    return year(day) * 100 + month(day)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. Plain `lit` would interpret the value in the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def midnight(timestamp: Column) -> Column:
    """Truncate to the start of the day. `date_trunc` would convert through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    return midnight(timestamp) + make_dt_interval(lit(0), hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two TIMESTAMP_NTZ values, as a decimal."""
    return (end - start).cast("decimal(19,6)")


def epoch_micros(timestamp: Column) -> Column:
    return (
        seconds_between(timestamp_ntz_lit(datetime(1970, 1, 1)), timestamp) * 1_000_000
    ).cast("long")


def within_days(timestamp: Column, start_day: int, end_day: int) -> Column:
    """Check whether `timestamp` falls on a day from `start_day` to `end_day`, inclusive.

    Comparing the raw timestamp allows Parquet predicate pushdown; truncating it to a date would not.
    """
    start, end = (
        timestamp_ntz_lit(datetime.combine(to_date(day), time()))
        for day in (start_day, shift(end_day, 1))
    )
    return (timestamp >= start) & (timestamp < end)


def scheduled_load_time(days_after: int = 1) -> Column:
    """Return the time of the scheduled morning load `days_after` days after the row's partition date."""
    day_start = key_to_date(col(DAY_COLUMN)).cast("timestamp_ntz")
    return day_start + make_dt_interval(lit(days_after), lit(LOAD_HOUR))


def is_late_arrival() -> Column:
    """Check whether a feed row arrived too late for its day's first load. False if the arrival time is null."""
    return coalesce(col("processed_timestamp") >= scheduled_load_time(), lit(False))


def text_to_key(text: Column) -> Column:
    """Parse eight digits, ignoring dashes, as an integer key; null if malformed. Doesn't validate the date."""
    digits = replace(trim(text), lit("-"))
    return when(digits.rlike(r"\A[0-9]{8}\z"), digits.cast("int"))


def text_to_date(text: Column) -> Column:
    """Parse a yyyyMMdd or yyyy-MM-dd date in the years 1 to 9999; null if invalid."""
    pattern = r"\A(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})\z"
    trimmed = trim(text)
    iso_date = regexp_replace(trimmed, pattern, "$1-$3-$4")
    return when(trimmed.rlike(pattern), iso_date.try_cast("date"))


def extract_date_suffix(name: Column) -> Column:
    """Extract the eight-digit suffix after the last underscore in an object name; null if absent."""
    return when(name.rlike(r"_[0-9]{8}\z"), right(name, lit(8)))
