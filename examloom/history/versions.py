"""Profile and risk history, rebuilt from the edit feed because the profile table stores only the latest state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.frames import repartition_for_explode
from examloom.operators.catalog import Catalog
from examloom.operators.edits import EDIT_ORDER, edited_profiles, usable_edits
from examloom.operators.timelines import (
    SLICE_KEY,
    user_slices_window,
    slice_timelines,
    add_lead_in_rows,
    slice_window,
)
from examloom.rules.conditions import explode_outcomes, holds
from examloom.schemas import EDITED_FIELDS, EDITS, PROFILES, Table
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.small import broadcast_if_small
from examloom.sources.store import TableStore

PROFILE_VERSIONS = Table(
    "profile_versions",
    """user_id string, version int, edit_id bigint, valid_from timestamp, valid_to timestamp, height int, weight int,
    age int, suffereddiseases string, inheritdiseases string, concerndiseases string, tags string""",
)


def build_profile_versions(edits_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a version number and validity period for each edit that changed a field."""
    tracked_fields = F.struct(*EDITED_FIELDS)
    window = slice_window("valid_from")
    deduplicated_df = (
        slice_timelines(usable_edits(edits_df), "lastmodifiedon")
        .groupBy(*SLICE_KEY, F.col("lastmodifiedon").alias("valid_from"))
        .agg(F.max(F.struct("edit_id", *EDITED_FIELDS)).alias("last_save"))
        .select(*SLICE_KEY, "valid_from", "last_save.*")
    )
    versions_df = materialize(
        add_lead_in_rows(deduplicated_df, "valid_from")
        .withColumn(
            "differs", ~tracked_fields.eqNullSafe(F.lag(tracked_fields).over(window))
        )
        .filter("differs AND NOT lead_in")
        .withColumns(
            {
                "version": F.row_number().over(window),
                "valid_to": F.lead("valid_from").over(window),
            }
        )
    )
    # `version` and `valid_to` are still local to each slice. Adjust them for split users from one summary row per slice.
    slice_stats_df = (
        versions_df.filter("split")
        .groupBy(*SLICE_KEY)
        .agg(F.count("*").alias("own"), F.min("valid_from").alias("start"))
    )
    slice_offsets_df = slice_stats_df.select(
        *SLICE_KEY,
        (F.sum("own").over(user_slices_window()) - F.col("own")).alias("earlier"),
        F.lead("start").over(user_slices_window()).alias("next_start"),
    )
    history_df = versions_df.join(
        broadcast_if_small(slice_offsets_df), list(SLICE_KEY), "left"
    ).withColumns(
        {
            "version": F.col("version") + F.zeroifnull("earlier"),
            "valid_to": F.coalesce("valid_to", "next_start"),
        }
    )
    return PROFILE_VERSIONS.conform(history_df)


@scratch_scope()
def profile_history(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the version history of each profile's health fields from the edit feed, stored as `profile_versions`."""
    store = TableStore(spark, source, settings)
    store.commit(
        "profile_history", {PROFILE_VERSIONS: build_profile_versions(store[EDITS])}
    )
    return store[PROFILE_VERSIONS]


def verdict_transitions(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay edits against the published rules and list those where the user 'entered' or 'left' a risk group.

    Outcomes stay in arrays while consecutive edits are paired, so rows are exploded by rule only after the last shuffle.
    """
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, settings)
    sliced_edits_df = slice_timelines(
        usable_edits(store[EDITS]).drop("receivedon"), *EDIT_ORDER
    ).distinct()
    evaluated_df = catalog.evaluate(
        edited_profiles(add_lead_in_rows(sliced_edits_df, *EDIT_ORDER), store[PROFILES])
    )
    outcome_pairs_df = (
        # Repartition, or the window would reuse the join's partitioning and put all of a user's slices in one task.
        repartition_for_explode(evaluated_df, "user_id", "slice").withColumn(
            "before", F.lag("outcomes").over(slice_window(*EDIT_ORDER))
        )
        # Drop each user's first edit and the lead-in rows, which have no previous row.
        .filter("before IS NOT NULL")
    )
    return (
        explode_outcomes(
            outcome_pairs_df,
            "edit_id",
            "user_id",
            "lastmodifiedon",
            "outcomes",
            "before",
        )
        .filter(holds() != holds(outcomes="before"))
        .join(catalog.slotted_rules, "slot")
        .withColumn("transition", F.when(holds(), "entered").otherwise("left"))
        .select(
            "edit_id",
            "guideline_id",
            "risktype",
            "user_id",
            "lastmodifiedon",
            "transition",
        )
    )
