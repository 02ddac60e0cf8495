"""Streaming jobs for the edit feed: ingestion, change tracking, sessionization and load metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examloom.functions.dates import (
    epoch_period_index,
    seconds_between,
    utc_date,
    utc_hour,
)
from examloom.operators.catalog import Catalog
from examloom.operators.edits import (
    ACCEPTED,
    QUARANTINED_EDITS,
    fresh_profiles,
    newest_edits,
    usable_edits,
    with_outcome,
)
from examloom.schemas import EDITS, PROFILES, Table
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.feeds import Feed
from examloom.sources.store import Patch, TableStore
from examloom.streaming.repeats import EDIT_DEDUPLICATION, DeduplicationSpec
from examloom.streaming.runner import Batch, Outputs, StreamJob

SESSION_GAP_SECONDS = 600
LATE_THRESHOLD_SECONDS = 3_600

LANDED_EDITS = Feed(
    Table("landed_edits", f"{EDITS.ddl}, received_day date"),
    partition_column="received_day",
)
EDIT_QUARANTINE = Feed(QUARANTINED_EDITS)

CHANGED_USERS = Table(
    "changed_users",
    """user_id string, checkuppackage_id string, edit_id bigint, lastmodifiedon timestamp, height int, weight int,
    age int, suffereddiseases string, inheritdiseases string, concerndiseases string, tags string""",
)
EDIT_SESSIONS = Table(
    "edit_sessions",
    "user_id string, session_start timestamp, session_end timestamp, edit_count bigint, last_edit_id bigint",
    owner="user_id",
)
HOURLY_LOAD = Table(
    "hourly_edit_load",
    "hour_start timestamp, delivery_count bigint, edit_count bigint, user_count bigint, late_count bigint",
)


def _ingest_edits(batch: Batch) -> Outputs:
    classified_df = with_outcome(batch.new_rows, batch.profiles())
    accepted_df = classified_df.filter(F.col("outcome") == ACCEPTED).withColumn(
        "received_day", utc_date("receivedon")
    )
    # Rebalancing keeps the file count per day low while still splitting a day that is too large for one task.
    return {
        LANDED_EDITS: accepted_df.hint("rebalance", "received_day"),
        EDIT_QUARANTINE: classified_df.filter(F.col("outcome") != ACCEPTED),
    }


INGEST_EDITS_JOB = StreamJob(
    "ingest_edits", EDITS, _ingest_edits, repeats=EDIT_DEDUPLICATION
)


def stream_ingest_edits(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest each edit exactly once: valid edits into `landed_edits` by arrival date, others into `quarantined_edits`.

    Returns every edit, read back from both feeds, with its `outcome` and arrival delay.
    """
    store = TableStore(spark, source, settings)
    INGEST_EDITS_JOB.run(store, settings)
    landed_df = LANDED_EDITS.read(store).withColumn("outcome", F.lit(ACCEPTED))
    quarantined_df = EDIT_QUARANTINE.read(store).withColumn(
        "received_day", utc_date("receivedon")
    )
    delay_seconds = F.floor(seconds_between("lastmodifiedon", "receivedon")).alias(
        "delay_seconds"
    )
    return landed_df.unionByName(quarantined_df).select(
        "edit_id", "user_id", "lastmodifiedon", "received_day", delay_seconds, "outcome"
    )


def _upsert_changed_users(batch: Batch) -> Outputs:
    changed_profiles_df = fresh_profiles(batch.rows, batch.store[PROFILES])
    return {
        CHANGED_USERS: Patch(
            changed_profiles_df.withColumn("checkuppackage_id", F.col("user_id")),
            "user_id",
        )
    }


# A user has a fresh edit if and only if their latest edit is fresh, so one state row per user is enough.
CHANGED_USERS_JOB = StreamJob(
    "changed_users", EDITS, _upsert_changed_users, upstream=newest_edits
)


def stream_changed_users(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert each user's latest edit into `changed_users` if it is newer than their stored profile."""
    store = TableStore(spark, source, settings)
    CHANGED_USERS_JOB.run(store, settings)
    return store[CHANGED_USERS]


def extend_sessions(sessions_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the sessions updated with new, deduplicated edits, which may extend or merge existing sessions.

    Edits in the same tumbling window of one session gap always share a session, so they are pre-aggregated. The
    window function then processes only a few rows per user and period, regardless of the user's edit count.
    """
    single_edit_sessions_df = usable_edits(edits).selectExpr(
        "user_id",
        "lastmodifiedon AS session_start",
        "lastmodifiedon AS session_end",
        "1L AS edit_count",
        "edit_id AS last_edit_id",
    )
    partial_sessions_df = _merge_sessions(
        single_edit_sessions_df,
        epoch_period_index("session_start", SESSION_GAP_SECONDS),
    ).unionByName(sessions_df)
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_sessions_df.withColumn(
        "opens",
        seconds_between(max_previous_end, "session_start") > SESSION_GAP_SECONDS,
    )
    return _merge_sessions(flagged_df, F.count_if("opens").over(user_window))


def _merge_sessions(sessions_df: DataFrame, group_key: Column) -> DataFrame:
    merged_df = (
        sessions_df.withColumn("group", group_key)
        .groupBy("user_id", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.sum("edit_count").alias("edit_count"),
            F.max(F.struct("session_end", "last_edit_id")).alias("last"),
        )
    )
    return merged_df.select(
        "user_id",
        "session_start",
        "last.session_end",
        "edit_count",
        "last.last_edit_id",
    )


def _update_sessions(batch: Batch) -> Outputs:
    return {
        EDIT_SESSIONS: Patch(
            extend_sessions(batch.stored(EDIT_SESSIONS), batch.new_rows), "user_id"
        )
    }


EDIT_SESSIONS_JOB = StreamJob(
    "edit_sessions", EDITS, _update_sessions, repeats=EDIT_DEDUPLICATION
)


def stream_edit_sessions(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sessionize each user's edits into `edit_sessions`, using a ten-minute inactivity gap.

    Sessions are stored in a table instead of a watermarked window, so edits that are weeks late still join their session.
    """
    store = TableStore(spark, source, settings)
    EDIT_SESSIONS_JOB.run(store, settings)
    return store[EDIT_SESSIONS]


def _explode_hourly_keys(edits: DataFrame) -> DataFrame:
    """Emit an edit key row and a user key row per delivery, so that one stateful operator deduplicates both."""
    is_late = seconds_between("lastmodifiedon", "receivedon") > LATE_THRESHOLD_SECONDS
    stacked_keys = F.expr(
        "stack(2, true, string(edit_id), false, user_id) AS (is_edit, id)"
    )
    return edits.select(
        utc_hour("receivedon").alias("hour_start"), is_late.alias("late"), stacked_keys
    ).dropna(subset="id")


def _update_hourly_load(batch: Batch) -> Outputs:
    increments_df = batch.rows.groupBy("hour_start").agg(
        F.expr("sum(if(is_edit, copies, 0)) AS delivery_count"),
        F.expr("count_if(is_new AND is_edit) AS edit_count"),
        F.expr("count_if(is_new AND NOT is_edit) AS user_count"),
        F.expr("count_if(is_new AND is_edit AND late) AS late_count"),
    )
    existing_df = batch.store.lookup(HOURLY_LOAD, increments_df.select("hour_start"))
    sum_exprs = (F.sum(name).alias(name) for name in HOURLY_LOAD.columns[1:])
    return {
        HOURLY_LOAD: Patch(
            existing_df.unionByName(increments_df)
            .groupBy("hour_start")
            .agg(*sum_exprs),
            "hour_start",
        )
    }


HOURLY_LOAD_JOB = StreamJob(
    "edit_load",
    EDITS,
    _update_hourly_load,
    upstream=_explode_hourly_keys,
    repeats=DeduplicationSpec("hour_start", ("is_edit", "id")),
)


def stream_edit_load(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain hourly counts of deliveries, distinct edits, distinct users and late edits in `hourly_edit_load`.

    `rule_evaluations` is the number of evaluations needed to run every rule once for each of the hour's users.
    """
    store = TableStore(spark, source, settings)
    HOURLY_LOAD_JOB.run(store, settings)
    return store[HOURLY_LOAD].withColumn(
        "rule_evaluations", F.col("user_count") * len(Catalog(store, settings).rules)
    )
