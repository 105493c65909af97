"""Calendar arithmetic on ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    dayofweek,
    dayofyear,
    floor,
    hour,
    minute,
    substring_index,
    timestamp_add,
    weekday,
    when,
)

from tallyworks.functions.numeric import as_column

# Ordered to match Spark's weekday(), where Monday is 0.
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def to_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def bin_start(timestamp: Column | str, minutes: int) -> Column:
    """Floor `timestamp` to the start of its clock-aligned interval. `minutes` must divide a day evenly."""
    if minutes <= 0 or 1440 % minutes:
        raise ValueError(f"A day cannot be cut into intervals of {minutes} minutes.")
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)


def week_ending_sunday(timestamp: Column | str) -> Column:
    """Return 00:00 on the Sunday of the Monday-to-Sunday week containing `timestamp`."""
    day = to_date(timestamp)
    return date_add(day, 6 - weekday(day)).cast("timestamp_ntz")


def sunday_week_number(timestamp: Column | str) -> Column:
    """Return the week of the year, where week 1 starts on the first Sunday and earlier days are week 0."""
    day = to_date(timestamp)
    return floor((dayofyear(day) + 7 - dayofweek(day)) / 7).cast("int")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp as 'yyyy-MM-dd HH:mm:ss', truncating fractional seconds."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict 'yyyy-MM-dd' format, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a timestamp in strict 'yyyy-MM-dd HH:mm:ss' format, returning null for invalid input."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
