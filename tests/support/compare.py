"""Helpers for comparing tables as multisets of rows."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame


def rows_of(table):
    """Convert a DataFrame, an Arrow table or an iterable of rows to a list of dicts."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def values(table, *columns):
    """Return the selected columns as tuples sorted by `repr`, unwrapped to scalars for a single column."""
    projected_rows = [tuple(row[name] for name in columns) for row in rows_of(table)]
    return [
        row if len(columns) > 1 else row[0] for row in sorted(projected_rows, key=repr)
    ]


def assert_same_rows(actual, expected):
    """Assert that two tables have the same rows, duplicate counts and column names, ignoring order."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows_of(table))) for table in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if extra or missing:
        raise AssertionError(
            f"{extra.total()} unexpected rows, such as {sorted(extra, key=repr)[:2]}\n"
            f"{missing.total()} of {expected_counts.total()} rows missing, such as {sorted(missing, key=repr)[:2]}"
        )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value
