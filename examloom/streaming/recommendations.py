"""Streaming jobs that evaluate each fresh edit against the catalog without modifying the state tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.keys import item_key
from examloom.operators.catalog import Catalog
from examloom.operators.counters import add_matches, count_matches, store_readiness
from examloom.operators.edits import fresh_profiles
from examloom.rules.conditions import holds
from examloom.schemas import EDITS, PROFILES, Table
from examloom.session import get_parallelism
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.feeds import Feed
from examloom.sources.store import Patch, TableStore
from examloom.states import HIGH
from examloom.streaming.repeats import EDIT_DEDUPLICATION
from examloom.streaming.runner import Batch, Outputs, StreamJob

RECOMMENDED_ITEMS = Feed(
    Table(
        "recommended_items",
        """edit_id bigint, solution_id string, user_id string, checkupitem_id string, risktype string, name string,
        frequency string""",
    )
)
TRACED_ITEMS = Feed(
    Table(
        "traced_items",
        f"{RECOMMENDED_ITEMS.table.ddl}, guideline_id string, catalog_version string",
    )
)
RUNNING_COUNTERS = Table(
    "running_rule_counters",
    "checkuppackage_id string, matchedrules bigint, generatedrules bigint, status string",
    owner="checkuppackage_id",
)
ALERTS = Table(
    "high_risk_alerts",
    "user_id string, guideline_id string, disease_id string, edit_id bigint, alerted_at timestamp",
    owner="user_id",
)


def evaluate_fresh_edits(
    edits_df: DataFrame, profiles_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the edited profile for each fresh edit, with the catalog's evaluation results."""
    # The join puts all of a hot user's edits in one partition, so repartition before the expensive evaluation. Range
    # partitioning removes the skew but keeps a user's edits adjacent, so their repeated items compress well.
    repartitioned_df = fresh_profiles(edits_df, profiles_df).repartitionByRange(
        get_parallelism(edits_df.sparkSession), "user_id", "edit_id"
    )
    return catalog.evaluate(repartitioned_df.sortWithinPartitions("user_id"))


def _recommend_items(batch: Batch) -> DataFrame:
    catalog = batch.catalog
    evaluated_df = evaluate_fresh_edits(batch.new_rows, batch.store[PROFILES], catalog)
    recommendations_df = catalog.recommendations(
        evaluated_df, "edit_id", "user_id", solutions=catalog.named_solutions
    )
    return recommendations_df.withColumn("checkupitem_id", item_key())


RECOMMENDATIONS_JOB = StreamJob(
    "recommendations",
    EDITS,
    lambda batch: {RECOMMENDED_ITEMS: _recommend_items(batch)},
    repeats=EDIT_DEDUPLICATION,
)


def stream_recommendations(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append the items recommended for every fresh edit to the `recommended_items` feed, and return that feed."""
    store = TableStore(spark, source, settings)
    RECOMMENDATIONS_JOB.run(store, settings)
    return RECOMMENDED_ITEMS.read(store)


def _recommend_traced_items(batch: Batch) -> Outputs:
    return {
        TRACED_ITEMS: _recommend_items(batch).withColumn(
            "catalog_version", F.lit(batch.catalog.version)
        )
    }


RELOADING_RECOMMENDATIONS_JOB = replace(
    RECOMMENDATIONS_JOB,
    name="reloading_recommendations",
    step=_recommend_traced_items,
    reloads_catalog=True,
)


def stream_catalog_reload(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend items for fresh edits, reloading the catalog for each micro-batch without a restart.

    Appends to the `traced_items` feed and returns it. `catalog_version` is a digest of the rules that were used.
    """
    store = TableStore(spark, source, settings)
    RELOADING_RECOMMENDATIONS_JOB.run(store, settings)
    return TRACED_ITEMS.read(store)


def _update_rule_counters(batch: Batch) -> Outputs:
    evaluated_df = evaluate_fresh_edits(
        batch.new_rows, batch.store[PROFILES], batch.catalog
    )
    match_counts_df = count_matches(batch.catalog.matches(evaluated_df, "user_id"))
    counters_df = add_matches(
        batch.stored(RUNNING_COUNTERS, RUNNING_COUNTERS.key), match_counts_df
    )
    return {RUNNING_COUNTERS: Patch(store_readiness(counters_df), RUNNING_COUNTERS.key)}


RULE_COUNTERS_JOB = StreamJob(
    "rule_counters", EDITS, _update_rule_counters, repeats=EDIT_DEDUPLICATION
)


def stream_rule_counters(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain each package's running count of rule matches across all its fresh edits in `running_rule_counters`.

    Counters are committed atomically with the batch ID, so neither redelivery nor a restart double-counts.
    """
    store = TableStore(spark, source, settings)
    RULE_COUNTERS_JOB.run(store, settings)
    return store[RUNNING_COUNTERS]


def _upsert_alerts(batch: Batch) -> Outputs:
    catalog = batch.catalog
    baseline_df = catalog.conditions.evaluate(batch.profiles(), "before")
    evaluated_df = evaluate_fresh_edits(batch.rows.distinct(), baseline_df, catalog)
    new_alerts_df = (
        catalog.matches(
            evaluated_df,
            "user_id",
            "edit_id",
            F.col("lastmodifiedon").alias("alerted_at"),
            "before",
        )
        .filter(~holds(outcomes="before"))
        .select(ALERTS.columns)
    )
    earliest_alerts_df = (
        new_alerts_df.unionByName(batch.stored(ALERTS))
        .groupBy("user_id", "guideline_id")
        .agg(F.min(F.struct("alerted_at", "edit_id", "disease_id")).alias("earliest"))
        .select("user_id", "guideline_id", "earliest.*")
    )
    return {ALERTS: Patch(earliest_alerts_df, "user_id")}


# Keeping the earliest edit is idempotent, so this stream needs no deduplication state.
HIGH_RISK_ALERTS_JOB = StreamJob(
    "high_risk_alerts", EDITS, _upsert_alerts, catalog_rules=f"risktype = '{HIGH}'"
)


def stream_high_risk_alerts(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain `high_risk_alerts` with the earliest edit that newly matches a high-risk rule, per user and guideline.

    A late-arriving earlier edit corrects the alert; alerts are never retracted.
    """
    store = TableStore(spark, source, settings)
    HIGH_RISK_ALERTS_JOB.run(store, settings)
    return store[ALERTS]
