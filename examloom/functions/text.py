"""Parsing of user-entered text: comma-separated lists, frequencies and missing labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
ALL = "all"

LIST_SEPARATOR = "[,，]"
FREQUENCY_PATTERN = r"\Aevery ([1-9][0-9]{0,2}) (month|year)s?\z"
MONTHS_PER_YEAR = 12


def parse_comma_list(text: Column | str) -> Column:
    """Parse a list into a sorted array of distinct, trimmed, lower-case, non-empty entries. Null yields `[]`."""
    tokens = F.split(F.lower(F.coalesce(text, F.lit(""))), LIST_SEPARATOR)
    return F.sort_array(
        F.array_distinct(
            F.array_remove(F.transform(tokens, lambda token: F.trim(token)), "")
        )
    )


def parse_interval_months(frequency: Column | str = "frequency") -> Column:
    """Parse 'every N months' or 'every N years' into the months between exams. Returns null for any other format."""
    interval = F.regexp_extract(frequency, FREQUENCY_PATTERN, 1).try_cast("int")
    return interval * F.when(
        F.contains(frequency, F.lit("year")), MONTHS_PER_YEAR
    ).otherwise(1)


def fill_unknown(column_name: str) -> Column:
    """Replace nulls and empty strings in a column with 'unknown'."""
    return F.when(F.col(column_name) != "", F.col(column_name)).otherwise(UNKNOWN)
