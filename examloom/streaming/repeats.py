"""Skew-resistant streaming deduplication that scales to a billion duplicates of one row.

A streaming `dropDuplicates` shuffles every duplicate of a row to the one task that holds its state, whereas a
streaming count partially aggregates before the shuffle. The stream is therefore unioned with a running count per
key, and a row is new if its count in the micro-batch equals its running count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DeduplicationSpec:
    """A deduplication key, made up of the first-arrival `time` column and the `identity` columns."""

    time: str
    identity: tuple[str, ...]

    def track(self, stream_df: DataFrame) -> DataFrame:
        """Union a stream with its running counts. State is never evicted: a first delivery may be arbitrarily late."""
        counts_df = stream_df.groupBy(self.time, *self.identity).agg(
            F.count("*").alias("copies_ever")
        )
        return stream_df.unionByName(counts_df, allowMissingColumns=True)

    def collapse(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate a tracked micro-batch, adding each row's count in this batch (`copies`) and an `is_new` flag."""
        key_columns = (self.time, *self.identity)
        is_data_row = F.col("copies_ever").isNull()
        payload = F.struct(
            *(
                name
                for name in batch_df.columns
                if name not in (*key_columns, "copies_ever")
            )
        )
        deduplicated_df = batch_df.groupBy(*key_columns).agg(
            F.first(F.when(is_data_row, payload), ignorenulls=True).alias("content"),
            F.count_if(is_data_row).alias("copies"),
            F.count_if(is_data_row).eqNullSafe(F.max("copies_ever")).alias("is_new"),
        )
        return deduplicated_df.select(*key_columns, "content.*", "copies", "is_new")


EDIT_DEDUPLICATION = DeduplicationSpec("receivedon", ("edit_id",))
