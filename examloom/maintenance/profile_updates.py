"""Jobs that update profiles so the next cycle picks up the users who need new recommendations."""

from datetime import UTC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.dates import parse_birth_date, age_in_years
from examloom.functions.status import is_changed
from examloom.operators.edits import (
    QUARANTINED_EDITS,
    apply_newer_edits,
    edit_defect,
    newest_edits,
)
from examloom.operators.mutations import update_where
from examloom.schemas import EDITED_FIELDS, EDITS, PROFILES
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.store import Patch, TableStore


def upsert_profile_edits(profiles: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert each user's latest edit into the profiles, adding an `action` column: 'updated', 'kept' or 'inserted'."""
    latest_edits = materialize(newest_edits(edits))
    existing = apply_newer_edits(profiles, latest_edits)
    existing = existing.withColumn(
        "action", F.when(F.col("updated"), "updated").otherwise("kept")
    ).drop("updated")
    new_profiles = PROFILES.with_defaults(
        latest_edits.join(profiles.select("user_id"), "user_id", "left_anti")
    )
    return existing.unionByName(new_profiles.withColumn("action", F.lit("inserted")))


@scratch_scope()
def merge_profile_edits(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the edit feed into the profiles, applying each user's latest edit if it is newer than the profile.

    Missing profiles are inserted. Edits without a user ID or timestamp are written to `quarantined_edits`. Returns
    the merged profiles' health fields, the `action` taken and whether each profile is now flagged as `changed`.
    """
    store = TableStore(spark, source, settings)
    txn = store.begin("merge_profile_edits")
    edits = store[EDITS]
    merged = txn.write(PROFILES, upsert_profile_edits(store[PROFILES], edits))
    invalid_edits = (
        edits.withColumn("outcome", edit_defect())
        .filter("outcome IS NOT NULL")
        .distinct()
    )
    txn.commit({PROFILES: merged, QUARANTINED_EDITS: Patch(invalid_edits, "edit_id")})
    return merged.select(
        "user_id",
        "action",
        "sex",
        *EDITED_FIELDS,
        "lastmodifiedon",
        "lastevaluatedon",
        is_changed().alias("changed")
    )


def refresh_ages(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute ages from birth dates and mark corrected profiles as modified, so age-based rules fire on time.

    Returns the corrected profiles; `newly_changed` flags those that weren't already queued for the Prepare stage.
    """
    store = TableStore(spark, source, settings)
    settings = settings.pinned()
    today = settings.now.astimezone(UTC).date()
    birth_date = F.col("born")
    profiles = store[PROFILES].withColumns(
        {
            "born": parse_birth_date(),
            "old_age": F.col("age"),
            "was_changed": is_changed(),
        }
    )
    profiles = profiles.withColumn(
        "true_age", F.when(birth_date <= today, age_in_years(birth_date, today))
    )
    is_stale = F.col("true_age").isNotNull() & ~F.col("true_age").eqNullSafe(
        F.col("old_age")
    )
    refreshed = update_where(
        profiles,
        is_stale,
        age=F.col("true_age"),
        lastmodifiedon=F.greatest("lastmodifiedon", F.lit(settings.now)),
    ).withColumns(
        {"corrected": is_stale, "newly_changed": is_changed() & ~F.col("was_changed")}
    )

    txn = store.begin("refresh_ages")
    staged_profiles = txn.write(
        PROFILES, refreshed.drop("born", "true_age", "was_changed")
    )
    txn.commit({PROFILES: staged_profiles})
    return staged_profiles.filter("corrected").select(
        "user_id", "old_age", "age", "lastmodifiedon", "newly_changed"
    )
