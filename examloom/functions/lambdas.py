"""Helpers for higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    The optimizer may otherwise inline a column's expression into a lambda and re-evaluate it for every array element.
    """
    return F.transform(F.array(value), func)[0]
