"""Pipeline monitoring: queue backlogs, stage latency and users with empty packages."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.dates import seconds_between, utc_date
from examloom.functions.status import (
    is_pending_generate,
    is_pending_match,
    is_in_state,
    is_changed,
)
from examloom.operators.queues import union_queues, scan_changed_users
from examloom.schemas import COUNTERS, ITEMS, PACKAGES, PROFILES, USER_RULES
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.store import TableStore
from examloom.states import (
    DISMATCH,
    DONE,
    MATCH,
    NEVER_EDITED_TIMESTAMP,
    STAGE_TIMESTAMP_COLUMNS,
    TO_GENERATE,
    TO_RELEASE,
)

STUCK_THRESHOLD = timedelta(days=7)

TIMED_STAGES = ("prepare", "match", "generate", "release")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def work_queues(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the pending work that the five stages would process if they ran now. Requires no shuffle."""
    store = TableStore(spark, source, settings)
    rules = store[USER_RULES]
    return union_queues(
        scan_changed_users(store[PROFILES]), rules, rules, store[ITEMS], store[COUNTERS]
    )


def queue_backlog(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the Match and Generate backlog per guideline, including how many rules have been pending for over a week.

    Rules in a non-terminal state that no stage consumes are reported under the 'stranded' queue.
    """
    store = TableStore(spark, source, settings)
    settings = settings.pinned()
    is_finished = (
        is_in_state(TO_GENERATE, DISMATCH)
        | is_in_state(TO_RELEASE, MATCH)
        | is_in_state(TO_RELEASE, DONE)
    )
    queue = (
        F.when(is_pending_match(), "match")
        .when(is_pending_generate(), "generate")
        .otherwise("stranded")
    )
    return (
        store[USER_RULES]
        .filter(~is_finished)
        .groupBy(queue.alias("queue"), "guideline_id")
        .agg(
            F.count("*").alias("rule_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.min("modifiedon").alias("oldest"),
            F.count_if(F.col("modifiedon") < settings.now - STUCK_THRESHOLD).alias(
                "stuck_count"
            ),
        )
    )


def empty_package_reasons(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the stage at which each user with no items dropped out, based only on stored state."""
    store = TableStore(spark, source, settings)
    checks = {
        "awaiting_generate": is_pending_generate(),
        "awaiting_match": is_pending_match(),
        "items_removed": F.col("status") == DONE,
        "no_solution": F.col("status") == MATCH,
    }
    first_reason = F.coalesce(
        *(F.when(F.bool_or(cond), reason) for reason, cond in checks.items()),
        F.lit("no_match"),
    )
    reasons = (
        store[USER_RULES]
        .groupBy("user_id")
        .agg(first_reason.alias("reason"), F.count("*").alias("rule_count"))
    )
    packages = store[PACKAGES].selectExpr(
        f"{PACKAGES.key} AS user_id", "status AS package_status"
    )
    return (
        store[PROFILES]
        .join(store[ITEMS].select("user_id").distinct(), "user_id", "left_anti")
        .join(reasons, "user_id", "left")
        .join(packages, "user_id", "left")
        .select(
            "user_id",
            F.when(is_changed(), "awaiting_prepare")
            .otherwise(F.coalesce("reason", F.lit("no_rules")))
            .alias("reason"),
            F.zeroifnull("rule_count").alias("rule_count"),
            "package_status",
        )
    )


def approx_stage_latency(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate median and tail latency in seconds per stage and month, using mergeable quantile sketches."""
    store = TableStore(spark, source, settings)
    stage_bounds = zip(
        TIMED_STAGES,
        pairwise(("lastmodifiedon", *STAGE_TIMESTAMP_COLUMNS.values())),
        strict=True,
    )
    stack_args = ", ".join(
        f"'{stage}', {start}, {end}" for stage, (start, end) in stage_bounds
    )
    latency = F.percentile_approx(
        seconds_between("began", "ended"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        store[PROFILES]
        .selectExpr(
            f"stack({len(TIMED_STAGES)}, {stack_args}) AS (stage, began, ended)"
        )
        .filter(
            (F.col("began") > NEVER_EDITED_TIMESTAMP)
            & (F.col("ended") >= F.col("began"))
        )
        .groupBy("stage", F.trunc(utc_date("ended"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("profile_count"),
            *(latency[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
