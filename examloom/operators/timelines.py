"""Skew-resistant windows over user edit histories, spreading high-volume users across multiple tasks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from examloom.session import get_parallelism
from examloom.sources.small import MAX_SMALL_ROWS, broadcast_if_small

SLICES_PER_TASK = 4

# Window partition key. `split` is determined by `user_id`, but is included so that a filter on it
# can be pushed down through a window or an aggregate to the scan.
SLICE_KEY = ("user_id", "split", "slice")


def slice_timelines(edits: DataFrame, *order_cols: str) -> DataFrame:
    """Split user timelines into contiguous slices of similar size, adding `slice` and `split`.

    Boundaries are the rows with the smallest hashes, which form a uniform, deterministic sample. A user with a third
    of the rows gets about a third of the boundaries, regardless of their distribution over time; most users get none.
    """
    boundary_count = min(
        SLICES_PER_TASK * get_parallelism(edits.sparkSession), MAX_SMALL_ROWS
    )
    sort_key = F.struct(*order_cols)
    boundaries = (
        edits.select("user_id", sort_key.alias("cut"))
        .orderBy(F.xxhash64("user_id", "cut"))
        .limit(boundary_count)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("cut")).alias("cuts"))
    )
    is_split = F.col("cuts").isNotNull()
    return (
        edits.join(broadcast_if_small(boundaries), "user_id", "left")
        .withColumns(
            {
                "split": is_split,
                "slice": F.when(
                    is_split, _count_boundaries_up_to(sort_key, boundary_count)
                ).otherwise(0),
            }
        )
        .drop("cuts")
    )


def add_lead_in_rows(sliced: DataFrame, *order_cols: str) -> DataFrame:
    """Copy each slice's last row into the next slice, flagged `lead_in`, so that `lag` works across boundaries."""
    value_cols = [
        name for name in sliced.columns if name not in (*SLICE_KEY, *order_cols)
    ]
    last_rows = (
        sliced.filter("split")
        .groupBy(*SLICE_KEY)
        .agg(F.max(F.struct(*order_cols, *value_cols)).alias("last"))
    )
    shifted_rows = last_rows.withColumn(
        "slice", F.lead("slice").over(user_slices_window())
    ).filter("slice IS NOT NULL")
    lead_in_rows = shifted_rows.select(
        *SLICE_KEY, "last.*", F.lit(True).alias("lead_in")
    )
    return sliced.withColumn("lead_in", F.lit(False)).unionByName(lead_in_rows)


def slice_window(*order_cols: str) -> WindowSpec:
    """Return a window partitioned by slice and ordered by `order_cols`."""
    return Window.partitionBy(*SLICE_KEY).orderBy(*order_cols)


def user_slices_window() -> WindowSpec:
    """Return a window over each user's slices, for tables with one row per slice."""
    return Window.partitionBy("user_id").orderBy("slice")


def _count_boundaries_up_to(sort_key: Column, max_boundaries: int) -> Column:
    """Count the boundaries at or before `sort_key` by binary search over the sorted `cuts` array."""
    strides = F.lit(
        [2**power for power in reversed(range(max_boundaries.bit_length()))]
    )

    def advance(offset: Column, stride: Column) -> Column:
        return F.when(
            F.get("cuts", offset + stride - 1) <= sort_key, offset + stride
        ).otherwise(offset)

    return F.aggregate(strides, F.lit(0), advance)
