"""Crash recovery for tables written without transactions, where work can be marked as claimed but never completed."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.status import is_in_state
from examloom.operators.catalog import Catalog
from examloom.operators.items import (
    delete_out_of_age_items,
    finalize_items,
    join_item_age,
    join_rule_solutions,
    project_items,
)
from examloom.operators.mutations import add_membership_flag, update_where
from examloom.plans.release import release
from examloom.schemas import COUNTERS, ITEMS, PACKAGES, PROFILES, USER_RULES, Table
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.store import Patch, TableStore
from examloom.states import DONE, MATCH, NEVER_TIMESTAMP, TO_RELEASE

REPAIRS = Table(
    "repairs",
    "user_id string, change_requeued boolean, rules_completed bigint, items_inserted bigint, counter_raised_by bigint",
)


@scratch_scope()
def recover_lost_work(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recover work that was claimed but never completed, which no stage would otherwise retry.

    Profiles that were evaluated but never prepared are requeued. Matched rules that Generate dequeued but didn't
    complete get their missing items without being counted twice. Lagging `generatedrules` counters are raised. Release
    runs for users with either of the last two repairs. The commit is atomic, so an interrupted run changes nothing.

    Returns one row per repaired user, with their package status. The repairs are also written to the `repairs` table.
    """
    store = TableStore(spark, source, settings)
    settings = settings.pinned()
    solutions = Catalog(store, settings).named_solutions
    txn = store.begin("recover_lost_work")

    evaluated_at = F.col("lastevaluatedon")
    needs_requeue = (
        (evaluated_at > NEVER_TIMESTAMP)
        & (evaluated_at > F.col("lastpreparedon"))
        & (evaluated_at >= F.col("lastmodifiedon"))
    )
    claimed_rules = store[USER_RULES].filter(is_in_state(TO_RELEASE, MATCH))
    incomplete_rules = materialize(
        claimed_rules.join(solutions, ["guideline_id", "risktype"], "left_semi")
    )
    candidate_items = join_item_age(
        project_items(join_rule_solutions(incomplete_rules, solutions), settings.now),
        store[PROFILES],
    )
    eligible_items = delete_out_of_age_items(
        candidate_items, settings.selected_status, settings.null_as_zero
    )
    new_items = materialize(
        ITEMS.conform(eligible_items.join(store[ITEMS], ITEMS.key, "left_anti"))
    )

    repairs = txn.write(
        REPAIRS,
        _summarize_repairs(
            store[PROFILES].filter(needs_requeue),
            incomplete_rules,
            new_items,
            store[COUNTERS],
        ),
    )
    release_keys = repairs.filter(
        "rules_completed > 0 OR counter_raised_by > 0"
    ).selectExpr(f"user_id AS {COUNTERS.key}")
    counters = store[COUNTERS].join(release_keys, COUNTERS.key, "left_semi")
    repaired_tables = {
        COUNTERS: counters.withColumn(
            "generatedrules", F.greatest("matchedrules", "generatedrules")
        ),
        PROFILES: update_where(
            store[PROFILES], needs_requeue, lastevaluatedon=NEVER_TIMESTAMP
        ),
    }
    release_changes = release(ChainMap(repaired_tables, store), settings)
    finalized_items = finalize_items(
        add_membership_flag(
            new_items, counters.select(COUNTERS.key), "user_id", "counted"
        ),
        F.col("counted"),
    )
    patches = {
        USER_RULES: incomplete_rules.withColumn("status", F.lit(DONE)),
        ITEMS: release_changes[ITEMS].rows.unionByName(finalized_items.drop("counted")),
        COUNTERS: release_changes[COUNTERS],
    }
    txn.commit(
        release_changes
        | {table: Patch(df, table.key) for table, df in patches.items()}
        | {REPAIRS: repairs}
    )
    packages = store[PACKAGES].selectExpr(
        f"{PACKAGES.key} AS user_id", "status AS package_status"
    )
    return repairs.join(packages, "user_id", "left")


def _summarize_repairs(
    requeued_profiles: DataFrame,
    incomplete_rules: DataFrame,
    new_items: DataFrame,
    counters: DataFrame,
) -> DataFrame:
    lagging_counters = counters.filter("generatedrules < matchedrules")
    repairs = (
        requeued_profiles.selectExpr("user_id", "true", "0L", "0L", "0L")
        .toDF(*REPAIRS.columns)
        .union(incomplete_rules.selectExpr("user_id", "false", "1", "0", "0"))
        .union(new_items.selectExpr("user_id", "false", "0", "1", "0"))
        .union(
            lagging_counters.selectExpr(
                COUNTERS.key, "false", "0", "0", "bigint(matchedrules) - generatedrules"
            )
        )
    )
    totals = (F.sum(name).alias(name) for name in REPAIRS.columns[2:])
    return repairs.groupBy("user_id").agg(
        F.bool_or("change_requeued").alias("change_requeued"), *totals
    )
