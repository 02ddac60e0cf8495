"""Data quality checks on the edit feed: missed late-arriving edits and heavy-hitter accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.dates import utc_date
from examloom.operators.edits import APPLIED_FIELDS
from examloom.schemas import EDITED_FIELDS, EDITS, PROFILES
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.store import TableStore

# The sketch's count error is under 0.1% of a day's rows. A 0.75% threshold therefore reports every user with at
# least 1% and none with less than 0.5%, and at most 133 users can reach it.
MAX_TRACKED_USERS = 4_000
HEAVY_HITTER_SHARE = 0.0075
MAX_HEAVY_HITTERS = 200


def missed_edits(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List late-arriving edits, received after the user's last evaluation but timestamped at or before it.

    Change detection compares timestamps, so these edits never trigger an evaluation. `differing_fields` lists the
    fields that the edit would change in the stored profile.
    """
    store = TableStore(spark, source, settings)
    profiles_df = store[PROFILES].select(
        "user_id", "lastevaluatedon", F.struct(*APPLIED_FIELDS).alias("stored")
    )
    field_diff_sql = ", ".join(
        f"if({name} <=> stored.{name}, NULL, '{name}')"
        for name in sorted(EDITED_FIELDS)
    )
    return (
        store[EDITS]
        .filter("lastmodifiedon < receivedon")
        .join(profiles_df, "user_id")
        .filter("receivedon > lastevaluatedon AND lastmodifiedon <= lastevaluatedon")
        .selectExpr(
            "edit_id",
            "user_id",
            "receivedon",
            "lastmodifiedon",
            "lastmodifiedon > stored.lastmodifiedon AS newer_than_profile",
            f"array_compact(array({field_diff_sql})) AS differing_fields",
        )
        .dropDuplicates(["edit_id"])
    )


def approx_heavy_editors(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the accounts that produce about one percent or more of a day's edits.

    Each task shuffles one frequent-items sketch per day instead of a count for every user.
    """
    edits_df = TableStore(spark, source, settings)[EDITS]
    top_users = F.expr(
        f"approx_top_k(user_id, {MAX_HEAVY_HITTERS}, {MAX_TRACKED_USERS})"
    )
    return (
        edits_df.filter("user_id IS NOT NULL")
        .groupBy(utc_date("receivedon").alias("received_day"))
        .agg(F.count("*").alias("day_rows"), top_users.alias("heaviest"))
        .select(
            "received_day",
            "day_rows",
            F.inline("heaviest").alias("user_id", "row_estimate"),
        )
        .filter(F.col("row_estimate") >= HEAVY_HITTER_SHARE * F.col("day_rows"))
        .select("received_day", "user_id", "day_rows", "row_estimate")
    )
