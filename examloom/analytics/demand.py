"""Exam demand and uptake reports for capacity and campaign planning."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from examloom.functions.profile import age_band, sex_group
from examloom.functions.status import is_selected
from examloom.functions.text import (
    ALL,
    MONTHS_PER_YEAR,
    parse_interval_months,
    fill_unknown,
)
from examloom.operators.catalog import Catalog
from examloom.schemas import ITEMS, PROFILES
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.small import create_local_df
from examloom.sources.store import TableStore
from examloom.states import HIGH

TOP_EXAM_COUNT = 5
MAX_CAMPAIGN_EXAMS = 10

# 2 ** 14 registers give distinct counts a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def exam_demand_by_place(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate yearly visits per exam and location, assuming all users follow their recommendations.

    Users with the same location, age and rule outcomes get the same exams, so they are pre-aggregated before the
    fan-out to solutions, and the expanded rows are never shuffled.
    """
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, settings)
    segments = (
        catalog.evaluate(store[PROFILES])
        .groupBy(fill_unknown("liveplace").alias("liveplace"), "age", "outcomes")
        .agg(F.count("*").alias("users"))
    )
    solutions = catalog.named_solutions.filter("examitem_id IS NOT NULL").withColumn(
        "months", parse_interval_months()
    )
    user_count = F.col("users")
    return (
        catalog.recommendations(
            segments, "liveplace", "outcomes", "users", solutions=solutions
        )
        .groupBy("liveplace", "age", "outcomes", "users", "examitem_id")
        .agg(
            F.bool_or(F.col("risktype") == HIGH).alias("high_risk"),
            F.min("months").alias("months"),
        )
        .groupBy("liveplace", "examitem_id")
        .agg(
            F.sum(user_count).alias("user_count"),
            F.sum(F.when(F.col("high_risk"), user_count).otherwise(0)).alias(
                "high_risk_users"
            ),
            F.sum(F.zeroifnull(user_count * MONTHS_PER_YEAR / F.col("months"))).alias(
                "yearly_visits"
            ),
        )
    )


def top_selected_exams(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the five most selected exams per sex and age band, with their uptake rates."""
    store = TableStore(spark, source, settings)
    cohort_cols = ["sex_group", "age_band"]
    rank = F.row_number().over(
        Window.partitionBy(cohort_cols).orderBy(F.desc("selected_users"), "name")
    )
    return (
        store[ITEMS]
        .filter("name IS NOT NULL")
        .groupBy("user_id", "name")
        .agg(F.bool_or(is_selected()).alias("selected"))
        .join(store[PROFILES].select("user_id", sex_group(), age_band()), "user_id")
        .groupBy(*cohort_cols, "name")
        .agg(
            F.count("*").alias("offered_users"),
            F.count_if("selected").alias("selected_users"),
        )
        .filter("selected_users > 0")
        .select(
            *cohort_cols,
            rank.alias("position"),
            "name",
            "offered_users",
            "selected_users",
        )
        .filter(F.col("position") <= TOP_EXAM_COUNT)
        .withColumn("uptake", F.col("selected_users") / F.col("offered_users"))
    )


def approx_exam_reach(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct users of the stored items per (disease, exam) pair, per exam, per disease and overall.

    HLL sketches are built once per pair and merged for the coarser levels.
    """
    items = TableStore(spark, source, settings)[ITEMS]
    level = F.lit(["pair", "disease", "exam", "total"])[F.grouping_id()]
    return (
        items.dropna(subset=["user_id", "name"])
        .groupBy(fill_unknown("disease_name").alias("disease_name"), "name")
        .agg(
            F.count("*").alias("items"),
            F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_CONFIG_K).alias("users"),
        )
        .cube("disease_name", "name")
        .agg(
            level.alias("level"),
            F.sum("items").alias("item_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_estimate"),
        )
        .fillna(ALL)
        .select("level", "disease_name", "name", "item_count", "user_estimate")
    )


@scratch_scope()
def campaign_exam_choice(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select up to ten exams that together reach the most high-risk users, using greedy maximum coverage.

    Profiles are scanned once and grouped by their set of recommended exams; each iteration aggregates over those sets.
    """
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, settings, only=f"risktype = '{HIGH}'")
    exam_sets = catalog.recommended(
        catalog.evaluate(store[PROFILES]), "examitem_id", "user_id"
    )
    exam_sets = materialize(
        exam_sets.groupBy(F.col("ids").alias("exams")).agg(F.count("*").alias("users"))
    )

    selected = []
    total_users = 0
    is_covered = F.lit(False)
    while len(selected) < MAX_CAMPAIGN_EXAMS and (
        best := _find_max_gain_exam(exam_sets, is_covered)
    ):
        total_users += best.gain
        selected.append(
            (len(selected) + 1, best.exam, best.reach, best.gain, total_users)
        )
        is_covered |= F.array_contains("exams", best.exam)
    schema = "position int, examitem_id string, exam_users bigint, new_users bigint, total_users bigint"
    return create_local_df(spark, selected, schema)


def _find_max_gain_exam(exam_sets: DataFrame, is_covered: Column) -> Row | None:
    """Return the `exam` with the largest `gain` in covered users and its total `reach`, or None if none adds users."""
    candidates = exam_sets.withColumns(
        {"exam": F.explode("exams"), "new": F.when(~is_covered, F.col("users"))}
    )
    gains = candidates.groupBy("exam").agg(
        F.sum("users").alias("reach"), F.sum("new").alias("gain")
    )
    return gains.filter("gain > 0").orderBy(F.desc("gain"), "exam").first()
