"""Pairwise co-occurrence counts, computed without exploding rows into pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examloom.rules.conditions import explode_true_slots


def count_cooccurrences(df: DataFrame, slot_count: int, *group_cols: str) -> DataFrame:
    """Count co-occurrences in the boolean array `outcomes`, returning a `together` array per group and `slot`.

    Identical rows are first collapsed into one weighted row. Each task then aggregates a partial co-occurrence
    matrix, so the size of the final shuffle depends on the matrix size rather than the row count.
    """
    weighted_outcomes = df.groupBy(*group_cols, "outcomes").agg(
        F.count("*").alias("weight")
    )
    sums_sql = ", ".join(
        f"sum(if(outcomes[{other_slot}], weight, 0))"
        for other_slot in range(slot_count)
    )
    counts = F.expr(f"CAST(array({sums_sql}) AS array<bigint>)").alias("together")
    return (
        explode_true_slots(weighted_outcomes, *group_cols, "outcomes", "weight")
        .groupBy(*group_cols, "slot")
        .agg(counts)
    )
