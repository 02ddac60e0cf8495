"""Conditional and keyed updates of DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(rows: DataFrame, condition: Column, **updates: object) -> DataFrame:
    """Update columns where `condition` is true. The condition and new values are evaluated on the original row."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def add_membership_flag(
    rows: DataFrame, keys: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether `join_key` is in `keys`, which must be one column of distinct values."""
    flagged_keys = keys.toDF(join_key).withColumn(flag_col, F.lit(True))
    return rows.join(flagged_keys, join_key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
