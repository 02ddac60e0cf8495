"""General-purpose DataFrame utilities."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from examloom.session import get_parallelism


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_for_explode(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition by a unique key to spread rows across all tasks before an explode or other fan-out.

    Adaptive query execution (AQE) would size partitions by the small input rather than the much larger output.
    """
    return df.repartition(get_parallelism(df.sparkSession), *key_columns)


def prepare_for_skewed_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance the result of a join on user before joining it to data that may be skewed on the same key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. Without the
    rebalance, the second join would reuse the first join's partitioning and process the hot key in a single task.
    """
    return lookup_df.hint("rebalance")
