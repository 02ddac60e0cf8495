"""Suggest additional exams based on what users with the same selections also selected."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examloom.frames import prepare_for_skewed_join, repartition_for_explode, union_all
from examloom.functions.status import is_selected
from examloom.schemas import ITEMS
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.store import TableStore

NUM_SUGGESTIONS = 5
MIN_SELECTIONS_FOR_HOLDOUT = 3

# Co-occurrence rates are smoothed with a prior of this many average users, which stabilises scores for rare exams.
SMOOTHING_PRIOR_USERS = 5
# Selections are paired in blocks of about this size, so a user with very many is spread across tasks to avoid skew.
BLOCK_SELECTIONS = 256


def get_training_selections(items: DataFrame) -> DataFrame:
    """Return the distinct selected (`user_id`, `name`) pairs, with each user's count of training `selections`.

    Users with three or more selections have one held out for model evaluation.
    """
    selected = materialize(
        items.filter(is_selected()).select("user_id", "name").dropna().distinct()
    )
    holdout_exam = F.min(F.struct(F.md5(F.concat_ws("-", "user_id", "name")), "name"))[
        "name"
    ]
    has_holdout = F.count("*") >= MIN_SELECTIONS_FOR_HOLDOUT
    users = selected.groupBy("user_id").agg(
        F.when(has_holdout, holdout_exam).alias("hidden"),
        (F.count("*") - has_holdout.cast("int")).alias("selections"),
    )
    return (
        selected.join(prepare_for_skewed_join(users), "user_id")
        .filter("NOT name <=> hidden")
        .drop("hidden")
    )


def count_exam_cooccurrences(selections: DataFrame) -> DataFrame:
    """For each ordered pair of distinct exams (`name`, `other`), count the users who selected both as `together`."""
    num_blocks = F.ceil(F.col("selections") / BLOCK_SELECTIONS)
    blocks = selections.groupBy(
        "user_id", F.pmod(F.xxhash64("name"), num_blocks).alias("block")
    )
    blocks = blocks.agg(F.collect_list("name").alias("others"))
    replicated = repartition_for_explode(selections, "user_id", "name").withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    pairs = replicated.join(blocks, ["user_id", "block"]).select(
        "name", F.explode("others").alias("other")
    )
    return (
        pairs.filter("name != other")
        .groupBy("name", "other")
        .agg(F.count("*").alias("together"))
    )


def suggest_exams(selections: DataFrame) -> DataFrame:
    """Return the top five exams each user has not selected, out of those selected by any user.

    An exam's score is its smoothed conditional probability given a selected exam, averaged over the user's selections.
    This is computed from its co-occurrence `support` plus its popularity times the user's `smoothing`. Exams without
    support rank by popularity alone, so only the most popular of them need scoring.
    """
    user_count = selections.select("user_id").distinct().count()
    exams = selections.groupBy("name").agg(F.count("*").alias("choosers"))
    exams = materialize(
        exams.withColumn(
            "rank", F.row_number().over(Window.orderBy(F.desc("choosers"), "name"))
        )
    )
    weights = exams.select(
        "name", (1 / (F.col("choosers") + SMOOTHING_PRIOR_USERS)).alias("weight")
    )
    pair_support = count_exam_cooccurrences(selections).join(weights, "name")
    pair_support = materialize(
        pair_support.selectExpr("name", "other", "together * weight AS support")
    )
    smoothing = (SMOOTHING_PRIOR_USERS * F.sum("weight")).alias("smoothing")
    users = materialize(
        selections.join(weights, "name").groupBy("user_id", "selections").agg(smoothing)
    )

    top_ranks = F.explode(
        F.sequence(F.lit(1), F.col("selections") + NUM_SUGGESTIONS)
    ).alias("rank")
    candidate_sources = (
        repartition_for_explode(selections, "user_id", "name")
        .join(pair_support, "name")
        .selectExpr("user_id", "other", "support", "false"),
        users.select("user_id", top_ranks)
        .join(exams, "rank")
        .selectExpr("user_id", "name", "0D", "false"),
        selections.selectExpr("user_id", "name", "0D", "true"),
    )
    candidates = (
        union_all(
            df.toDF("user_id", "name", "support", "is_held") for df in candidate_sources
        )
        .groupBy("user_id", "name")
        .agg(F.sum("support").alias("support"), F.bool_or("is_held").alias("is_held"))
        .filter("NOT is_held")
    )
    score = (
        F.col("support") + F.col("smoothing") * F.col("choosers") / user_count
    ) / F.col("selections")
    position = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "rank")
    )
    # Round so that floating-point summation order doesn't affect tie-breaking.
    scored = (
        candidates.join(exams, "name")
        .join(users, "user_id")
        .withColumn("score", F.round(score, 12))
    )
    return scored.select("user_id", position.alias("position"), "name", "score").filter(
        F.col("position") <= NUM_SUGGESTIONS
    )


@scratch_scope()
def suggest_exams_from_selections(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest five additional exams to every user with a selection, using item-based collaborative filtering."""
    store = TableStore(spark, source, settings)
    suggestions = suggest_exams(materialize(get_training_selections(store[ITEMS])))
    return store.keep_result("suggest_exams_from_selections", suggestions)
