"""Reports for rule authors on the profiles that catalog rules match. Each report scans the profiles once."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examloom.functions.status import is_outside_age_range
from examloom.operators.catalog import Catalog
from examloom.operators.cooccurrence import count_cooccurrences
from examloom.rules.conditions import explode_outcomes, holds
from examloom.schemas import PROFILES
from examloom.settings import DEBUG, DEFAULT_SETTINGS, Settings
from examloom.sources.small import create_lookup_df, create_local_df
from examloom.sources.store import TableStore
from examloom.states import HIGH, LOW


def rule_match_rates(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate every catalog rule, including drafts, against all profiles.

    Counts the profiles that match, that evaluate to null because of missing data, and that match both of the
    guideline's rules. Metrics are null for invalid rules.
    """
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, replace(settings, mode=DEBUG))
    conditions = catalog.conditions
    opposite_risk = {HIGH: LOW, LOW: HIGH}
    slots = {
        (rule.guideline_id, rule.risktype): conditions.slot(rule.ruleexpression)
        for rule in catalog.rules
    }
    rule_rows, slot_rows = [], []
    for rule_index, rule in enumerate(catalog.rules):
        is_valid = rule.ruleexpression not in conditions.reasons
        rule_rows.append(
            (rule_index, rule.guideline_id, rule.risktype, rule.published, is_valid)
        )
        other_slot = slots[rule.guideline_id, opposite_risk[rule.risktype]]
        slot_rows.append((rule_index, conditions.slot(rule.ruleexpression), other_slot))

    outcome = F.col("outcome")
    metrics = {
        "match_count": outcome,
        "unknown_count": outcome.isNull(),
        "both_count": outcome & holds("other_slot"),
    }
    rule_counts = (
        explode_outcomes(catalog.evaluate(store[PROFILES]), "outcomes")
        .join(
            create_lookup_df(spark, slot_rows, "number int, slot int, other_slot int"),
            "slot",
        )
        .groupBy("number")
        .agg(
            F.count("*").alias("profiles"),
            *(F.count_if(cond).alias(name) for name, cond in metrics.items())
        )
    )
    rules = create_local_df(
        spark,
        rule_rows,
        "number int, guideline_id string, risktype string, published boolean, valid boolean",
    )
    return (
        rules.join(rule_counts, "number", "left")
        .withColumns(
            {name: F.when(F.col("valid"), F.zeroifnull(name)) for name in metrics}
        )
        .withColumn("match_rate", F.try_divide("match_count", "profiles"))
        .drop("number", "profiles")
    )


def rule_overlap(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List pairs of published rules that match common profiles, to detect redundant and nested guidelines."""
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, settings)
    rule_names = catalog.slotted_rules.select(
        "slot", F.concat_ws("_", "guideline_id", "risktype")
    )
    shared_count = F.col("shared_count")
    count_a = F.col("count_a")
    count_b = F.col("count_b")
    relation = (
        F.when((shared_count == count_a) & (shared_count == count_b), "same")
        .when(shared_count == count_a, "a_within_b")
        .when(shared_count == count_b, "b_within_a")
        .otherwise("partial")
    )
    return (
        count_cooccurrences(
            catalog.evaluate(store[PROFILES]), catalog.conditions.slot_count
        )
        .selectExpr(
            "slot",
            "together[slot] AS count_a",
            "posexplode(together) AS (other_slot, shared_count)",
        )
        .filter(shared_count > 0)
        # A rule's largest overlap is with itself, so the maximum equals its own match count.
        .withColumn(
            "count_b", F.max(shared_count).over(Window.partitionBy("other_slot"))
        )
        .join(rule_names.toDF("slot", "rule_a"), "slot")
        .join(rule_names.toDF("other_slot", "rule_b"), "other_slot")
        .filter("rule_a < rule_b")
        .select(
            "rule_a",
            "rule_b",
            count_a,
            count_b,
            shared_count,
            (shared_count / (count_a + count_b - shared_count)).alias("jaccard"),
            relation.alias("relation"),
        )
    )


def estimate_draft_reach(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of profiles that each unpublished rule would match, and the share that would get an item.

    Only draft expressions are evaluated and only per-age counts are shuffled, which is cheap enough to compute
    exact shares.
    """
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, replace(settings, mode=DEBUG), only="NOT published")
    rule_key = ["guideline_id", "risktype"]
    counts_by_age = (
        explode_outcomes(catalog.evaluate(store[PROFILES]), "age")
        .groupBy("slot", "age")
        .agg(F.count("*").alias("profiles"), F.count_if("outcome").alias("matches"))
    )
    ranges = catalog.solutions.groupBy(rule_key).agg(
        F.collect_set(F.struct("startage", "endage")).alias("ranges")
    )
    in_age_range = F.exists(
        "ranges",
        lambda bounds: ~is_outside_age_range(bounds["startage"], bounds["endage"]),
    )
    shares = (
        counts_by_age.join(catalog.slotted_rules, "slot")
        .join(ranges, rule_key, "left")
        .groupBy(rule_key)
        .agg(
            (F.sum("matches") / F.sum("profiles")).alias("match_share"),
            (F.sum(F.when(in_age_range, F.col("matches"))) / F.sum("profiles")).alias(
                "served_share"
            ),
        )
    )
    drafts = [(draft.guideline_id, draft.risktype) for draft in catalog.rules]
    return (
        create_local_df(spark, drafts, "guideline_id string, risktype string")
        .join(shares, rule_key, "left")
        .fillna(0.0)
    )
