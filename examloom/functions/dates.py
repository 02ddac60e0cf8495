"""Date and time expressions in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# yyyy-MM-dd, yyyy/MM/dd or yyyyMMdd.
BIRTHDAY_PATTERN = r"\A([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})\z"
EARLIEST_BIRTH_YEAR = 1900


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        epoch_period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def parse_birth_date(text: Column | str = "birthday") -> Column:
    """Parse a user-entered birthday. Returns null unless it is a valid date from 1900 on in a supported format."""
    trimmed = F.trim(text)
    birth_date = F.regexp_replace(trimmed, BIRTHDAY_PATTERN, "$1-$3-$4").try_cast(
        "date"
    )
    return F.when(
        trimmed.rlike(BIRTHDAY_PATTERN) & (F.year(birth_date) >= EARLIEST_BIRTH_YEAR),
        birth_date,
    )


def age_in_years(birth_date: Column, as_of_date: date) -> Column:
    """Return the age in completed years on `as_of_date`, counting a birthday that falls on that date."""
    is_before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of_date.month * 100 + as_of_date.day
    )
    return as_of_date.year - F.year(birth_date) - is_before_birthday.cast("int")
