"""Guideline version history: when each version was in effect and which users it matched."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examloom.frames import repartition_for_explode
from examloom.functions.status import is_outside_age_range
from examloom.operators.catalog import Catalog, unpivot_risk_rules
from examloom.operators.edits import edited_profiles
from examloom.rules.conditions import (
    NO_MATCH_SLOT,
    ConditionSet,
    holds,
    explode_true_slots,
)
from examloom.schemas import EDITS, GUIDELINE_VERSIONS, GUIDELINES, PROFILES
from examloom.settings import DEFAULT_SETTINGS, PRODUCTION, Settings
from examloom.sources.small import broadcast_if_small, collect_small
from examloom.sources.store import TableStore

_VALIDITY_COLUMNS = ("version_id", "validfrom", "validto")


def get_guidelines_as_of(versions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of `guidelines`, excluding those whose first version starts after `as_of`."""
    return GUIDELINES.conform(
        _add_validity_periods(versions_df).filter(_is_valid_at(F.lit(as_of)))
    )


def recommendations_on_arrival(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each edit's recommendations under the guideline versions in effect when it arrived, for audits.

    Returns one row per edit and recommended solution, with the `version_id` that produced it. Redelivered edits are
    deduplicated, and edits without a timestamp or a profile are dropped. Solutions are not versioned, so the current
    ones are used.
    """
    store = TableStore(spark, source, settings)
    rules_df, conditions = _build_versioned_rules(store[GUIDELINE_VERSIONS], settings)
    rule_solutions_df = broadcast_if_small(
        rules_df.join(Catalog(store, settings).solutions, ["guideline_id", "risktype"])
    )
    edited_profiles_df = repartition_for_explode(
        edited_profiles(store[EDITS].distinct(), store[PROFILES]), "edit_id"
    )
    return (
        explode_true_slots(
            conditions.evaluate(edited_profiles_df),
            "edit_id",
            "user_id",
            "receivedon",
            "age",
        )
        .join(rule_solutions_df, "slot")
        .filter(_is_valid_at(F.col("receivedon")) & ~is_outside_age_range())
        .select(
            "edit_id",
            "solution_id",
            "user_id",
            "receivedon",
            "guideline_id",
            "risktype",
            "version_id",
        )
    )


def guideline_version_reach(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the profiles matched by each rule version, and those gained and lost since the previous version.

    All versions, including future ones, are evaluated against the current profiles in one scan, so differences come
    only from catalog changes. An unpublished, null or invalid rule matches no profiles; `reason` explains why an
    active rule is invalid.
    """
    store = TableStore(spark, source, settings)
    rules_df, conditions = _build_versioned_rules(store[GUIDELINE_VERSIONS], settings)
    version_window = Window.partitionBy("guideline_id", "risktype").orderBy("validfrom")
    transitions_df = rules_df.withColumn(
        "slot_before", F.lag("slot", default=NO_MATCH_SLOT).over(version_window)
    )
    match_counts_df = (
        explode_true_slots(conditions.evaluate(store[PROFILES]), "outcomes")
        .join(
            broadcast_if_small(transitions_df.select("slot", "slot_before").distinct()),
            "slot",
        )
        .groupBy("slot", "slot_before")
        .agg(
            F.count("*").alias("matched"),
            F.count_if(holds("slot_before")).alias("kept"),
        )
    )
    reach_df = transitions_df.join(
        match_counts_df, ["slot", "slot_before"], "left"
    ).fillna(0, ["matched", "kept"])
    return reach_df.select(
        *(
            "guideline_id",
            "risktype",
            *_VALIDITY_COLUMNS,
            "published",
            "reason",
            "matched",
        ),
        (F.col("matched") - F.col("kept")).alias("gained"),
        (F.lag("matched", default=0).over(version_window) - F.col("kept")).alias(
            "lost"
        ),
    )


def _add_validity_periods(versions_df: DataFrame) -> DataFrame:
    """Add `validto`, null for a guideline's latest version. Ties on `validfrom` keep the highest `version_id`."""
    version_window = Window.partitionBy(GUIDELINES.key).orderBy(
        "validfrom", "version_id"
    )
    periods_df = versions_df.withColumn(
        "validto", F.lead("validfrom").over(version_window)
    )
    return periods_df.filter("validto IS DISTINCT FROM validfrom")


def _is_valid_at(timestamp: Column) -> Column:
    return (F.col("validfrom") <= timestamp) & (
        F.col("validto").isNull() | (timestamp < F.col("validto"))
    )


def _build_versioned_rules(
    versions_df: DataFrame, settings: Settings
) -> tuple[DataFrame, ConditionSet]:
    """Return each version's two risk rules with validity period and `slot`, and the condition set for all versions."""
    is_active = F.col("published") | F.lit(settings.mode.lower() != PRODUCTION)
    rules_df = unpivot_risk_rules(
        _add_validity_periods(versions_df), *_VALIDITY_COLUMNS
    ).select(
        *("guideline_id", "risktype", *_VALIDITY_COLUMNS, "published"),
        F.when(is_active, F.col("ruleexpression")).alias("ruleexpression"),
    )
    expression_rows = collect_small(
        rules_df.select("ruleexpression").distinct(),
        "expressions in the catalog's history",
    )
    conditions = ConditionSet(
        versions_df.sparkSession,
        (row.ruleexpression for row in expression_rows),
        settings.dialect,
    )
    return conditions.attach(rules_df).drop("ruleexpression"), conditions
