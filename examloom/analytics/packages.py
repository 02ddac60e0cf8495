"""Per-user package summaries that are easier to act on than the raw item list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.lambdas import evaluate_once
from examloom.functions.profile import is_plausible
from examloom.functions.status import is_outside_age_range, is_selected
from examloom.functions.text import parse_interval_months
from examloom.operators.catalog import Catalog
from examloom.rules.conditions import explode_outcomes, holds
from examloom.schemas import ITEMS, PROFILES
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.store import TableStore
from examloom.states import HIGH

_COVER_STEPS_TYPE = (
    "array<struct<name: string, newly_covered: bigint, still_uncovered: bigint>>"
)


def consolidate_package_exams(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate items to one row per user and exam. The lead item is the one with the shortest interval."""
    items = TableStore(spark, source, settings)[ITEMS]
    sort_key = F.struct(F.col("months").isNull(), "months", "checkupitem_id")
    return (
        items.dropna(subset=["user_id", "name"])
        .withColumn("months", parse_interval_months())
        .groupBy("user_id", "name")
        .agg(
            F.count("*").alias("item_count"),
            F.bool_or(F.col("risktype").eqNullSafe(HIGH)).alias("high_risk"),
            F.bool_or(is_selected()).alias("selected"),
            F.min("months").alias("interval_months"),
            F.min(sort_key)["checkupitem_id"].alias("lead_item_id"),
            F.sort_array(F.collect_set(F.nullif("disease_name", F.lit("")))).alias(
                "disease_names"
            ),
        )
    )


def minimal_exam_cover(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reduce each package to a small set of exams that covers all its diseases, using greedy set cover.

    A user's row holds each (exam, disease) pair once, so its size is bounded by the catalog, not by the item count.
    """
    items = TableStore(spark, source, settings)[ITEMS]
    return (
        items.filter("user_id IS NOT NULL AND name IS NOT NULL AND disease_name != ''")
        .groupBy("user_id", "name")
        .agg(F.collect_set("disease_name").alias("diseases"))
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("name", "diseases")).alias("exams"))
        .select(
            "user_id",
            F.posexplode_outer(_greedy_set_cover(F.col("exams"))).alias(
                "index", "choice"
            ),
        )
        .selectExpr("user_id", "index + 1 AS position", "choice.*")
    )


def _greedy_set_cover(exams: Column) -> Column:
    """Repeatedly select the exam that covers the most uncovered diseases, breaking ties by ascending name."""
    diseases = F.array_distinct(F.flatten(exams["diseases"]))

    def build_state(uncovered: Column, steps: Column) -> Column:
        return F.struct(
            uncovered.alias("left"), steps.cast(_COVER_STEPS_TYPE).alias("chosen")
        )

    def select_next_exam(acc: Column, _: Column) -> Column:
        uncovered = acc["left"]

        def score_exam(exam: Column) -> Column:
            remaining_count = F.size(F.array_except(uncovered, exam["diseases"]))
            return F.struct(remaining_count.alias("remaining"), exam.alias("exam"))

        def update_state(best: Column) -> Column:
            step = F.struct(
                best["exam"]["name"],
                F.size(uncovered) - best["remaining"],
                best["remaining"],
            )
            steps = F.concat(acc["chosen"], F.array(step).cast(_COVER_STEPS_TYPE))
            return build_state(
                F.array_except(uncovered, best["exam"]["diseases"]), steps
            )

        next_state = evaluate_once(
            F.array_min(F.transform(exams, score_exam)), update_state
        )
        return F.when(F.size(uncovered) > 0, next_state).otherwise(acc)

    return F.aggregate(diseases, build_state(diseases, F.array()), select_next_exam)[
        "chosen"
    ]


def next_birthday_changes(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the exam recommendations that start or end at each user's next birthday. Requires no shuffle."""
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, settings)
    current_profiles = catalog.evaluate(store[PROFILES].filter(is_plausible("age")))
    next_year_profiles = current_profiles.withColumns(
        {"age_today": F.col("age"), "age": F.col("age") + 1}
    )
    evaluated = catalog.conditions.evaluate(next_year_profiles, "next_outcomes")
    matches_today = holds()
    matches_next = holds(outcomes="next_outcomes")
    due_today = matches_today & ~is_outside_age_range(age="age_today")
    due_next = matches_next & ~is_outside_age_range()
    return (
        explode_outcomes(
            evaluated, "user_id", "age_today", "age", "outcomes", "next_outcomes"
        )
        .filter(matches_today | matches_next)
        .join(catalog.slotted_rules, "slot")
        .join(catalog.named_solutions, ["guideline_id", "risktype"])
        .filter(due_today != due_next)
        .withColumn("change", F.when(due_next, "starts").otherwise("ends"))
        .selectExpr("user_id", "solution_id", "age AS next_age", "change", "name")
    )
