"""Disease risk reports by user and by cohort."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.profile import age_band, sex_group
from examloom.functions.text import ALL
from examloom.operators.catalog import Catalog
from examloom.rules.conditions import (
    any_true_per_group,
    explode_outcomes,
    holds,
    explode_true_slots,
)
from examloom.schemas import PROFILES
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.small import create_lookup_df
from examloom.sources.store import TableStore
from examloom.states import HIGH, LOW


def _group_slots_by_disease(catalog: Catalog) -> dict[str, list[int]]:
    slots = defaultdict(list)
    for rule in catalog.rules:
        slots[rule.disease_id].append(catalog.conditions.slot(rule.ruleexpression))
    return slots


def disease_risk_by_user(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute one risk level per user and disease across all published guidelines. Requires no shuffle.

    A guideline rates a user high if its high-risk rule matches, otherwise low if its low-risk rule matches. The
    highest rating takes precedence, and `disputed` flags rows with both high and low ratings.
    """
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, settings, only="disease_id IS NOT NULL")
    slots = _group_slots_by_disease(catalog)
    guidelines = defaultdict(dict)
    for rule in catalog.rules:
        guideline = guidelines[rule.disease_id].setdefault(
            rule.guideline_id, {"id": rule.guideline_id}
        )
        guideline[rule.risktype] = catalog.conditions.slot(rule.ruleexpression)
    disease_lookup = create_lookup_df(
        spark,
        [
            (slot, disease_id, list(guidelines[disease_id].values()))
            for slot, disease_id in enumerate(slots)
        ],
        f"slot int, disease_id string, guidelines array<struct<id: string, {HIGH}: int, {LOW}: int>>",
    )
    ratings = (
        explode_true_slots(
            catalog.evaluate(store[PROFILES]),
            "user_id",
            "outcomes",
            outcomes=any_true_per_group(slots.values()),
        )
        .join(disease_lookup, "slot")
        .withColumn(
            "ratings",
            F.filter(
                "guidelines", lambda rules: holds(rules[HIGH]) | holds(rules[LOW])
            ),
        )
        .withColumn(
            "high_ratings",
            F.size(F.filter("ratings", lambda rules: holds(rules[HIGH]))),
        )
    )
    return catalog.with_disease_names(ratings).selectExpr(
        "user_id",
        "disease_id",
        "disease_name",
        f"if(high_ratings > 0, '{HIGH}', '{LOW}') AS risk",
        "ratings.id AS guideline_ids",
        "high_ratings > 0 AND high_ratings < size(ratings) AS disputed",
    )


def risk_prevalence_by_cohort(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the share of users at high risk of each disease by sex and age band, with subtotals labeled 'all'.

    Subtotals are rolled up from the finest-grained cohorts, so each profile is counted only once.
    """
    store = TableStore(spark, source, settings)
    catalog = Catalog(
        store, settings, only=f"disease_id IS NOT NULL AND risktype = '{HIGH}'"
    )
    slots = _group_slots_by_disease(catalog)
    cohorts = catalog.evaluate(store[PROFILES]).select(
        sex_group(), age_band(), "outcomes"
    )
    grouping_sets = [
        ["slot", *cols]
        for cols in (["sex_group", "age_band"], ["sex_group"], ["age_band"], [])
    ]
    return (
        explode_outcomes(
            cohorts,
            "sex_group",
            "age_band",
            outcomes=any_true_per_group(slots.values()),
        )
        .groupBy("slot", "sex_group", "age_band")
        .agg(F.count("*").alias("profiles"), F.count_if("outcome").alias("at_risk"))
        .groupingSets(grouping_sets, "slot", "sex_group", "age_band")
        .agg(
            F.sum("profiles").alias("profile_count"),
            F.sum("at_risk").alias("high_risk_count"),
        )
        .fillna(ALL)
        .join(
            create_lookup_df(
                spark, list(enumerate(slots)), "slot int, disease_id string"
            ),
            "slot",
        )
        .select(
            "disease_id", "sex_group", "age_band", "profile_count", "high_risk_count"
        )
        .withColumn("prevalence", F.col("high_risk_count") / F.col("profile_count"))
    )
