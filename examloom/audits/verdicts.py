"""Audit stored verdicts against the current profiles and catalog."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examloom.frames import union_all
from examloom.functions.status import is_changed, stored_verdict, verdict
from examloom.operators.catalog import Catalog
from examloom.operators.user_rules import has_generated_rule_id
from examloom.rules.conditions import build_condition_passes, evaluate_rules, holds
from examloom.schemas import PROFILES, USER_RULES
from examloom.settings import DEBUG, DEFAULT_SETTINGS, Settings
from examloom.sources.store import TableStore

SAMPLE_SIZE = 20


def stale_verdicts(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List stored verdicts that are inconsistent with the current profile but not due for re-evaluation.

    They result from edits that didn't update the profile's change marker, so no cycle will correct them.
    """
    store = TableStore(spark, source, settings)
    decided_rules = store[USER_RULES].filter(stored_verdict().isNotNull())
    unchanged_profiles = store[PROFILES].filter(~is_changed())
    return (
        evaluate_rules(
            decided_rules,
            unchanged_profiles,
            build_condition_passes(decided_rules, settings.dialect),
        )
        .withColumn("current_verdict", verdict(F.col("holds")))
        .filter(F.col("has_profile") & (F.col("current_verdict") != stored_verdict()))
        .selectExpr(
            "rule_id",
            "user_id",
            "guideline_id",
            "risktype",
            "status AS stored_status",
            "current_verdict",
        )
    )


def guideline_edit_impact(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count, per edited catalog rule, the users who would gain, lose or keep a match if stored rules were refreshed."""
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, replace(settings, mode=DEBUG))
    current_rules = catalog.slotted_rules.selectExpr(
        "guideline_id",
        "risktype",
        "ruleexpression AS new_expression",
        "slot AS new_slot",
    )
    outdated = (
        store[USER_RULES]
        .filter(has_generated_rule_id())
        .join(current_rules, ["guideline_id", "risktype"])
        .filter("ruleexpression IS DISTINCT FROM new_expression")
        .drop("new_expression")
    )
    profiles = catalog.evaluate(store[PROFILES])
    evaluated = union_all(
        old.attach(outdated).join(
            old.evaluate(profiles, "before").select("user_id", "before", "outcomes"),
            "user_id",
        )
        for old in build_condition_passes(outdated, settings.dialect)
    )
    old_match = holds(outcomes="before")
    new_match = holds("new_slot")
    metrics = {
        "rule_count": F.lit(True),
        "gained": new_match & ~old_match,
        "lost": old_match & ~new_match,
        "kept": old_match & new_match,
    }
    return (
        evaluated.groupBy("guideline_id", "risktype", "ruleexpression")
        .agg(*(F.count_if(cond).alias(name) for name, cond in metrics.items()))
        .groupBy("guideline_id", "risktype")
        .agg(
            F.count("*").alias("old_versions"),
            *(F.sum(name).alias(name) for name in metrics)
        )
        .join(current_rules, ["guideline_id", "risktype"])
        .select("guideline_id", "risktype", "new_expression", "old_versions", *metrics)
    )


def sample_verdicts_for_review(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Draw a stratified sample of up to twenty matches and twenty non-matches per catalog rule for doctors to review.

    Rows are ordered by the hash of the rule id, so the sample is deterministic. Each task keeps only its first twenty
    rows per stratum before the shuffle, regardless of the stratum's size.
    """
    store = TableStore(spark, source, settings)
    stratum_cols = ["guideline_id", "risktype", "verdict"]
    decided_rules = (
        store[USER_RULES]
        .withColumn("verdict", stored_verdict())
        .dropna(subset=stratum_cols)
    )
    eligible = decided_rules.join(
        store[PROFILES].select("user_id", "age", "sex", "tags"), "user_id"
    )
    stratum_sizes = eligible.groupBy(stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    rank = F.row_number().over(
        Window.partitionBy(stratum_cols).orderBy(F.md5("rule_id"), "rule_id")
    )
    return (
        eligible.withColumn("position", rank)
        .filter(F.col("position") <= SAMPLE_SIZE)
        .join(stratum_sizes, stratum_cols)
        .select(
            "rule_id",
            *stratum_cols,
            "position",
            "stratum_size",
            "user_id",
            "age",
            "sex",
            "tags"
        )
    )
