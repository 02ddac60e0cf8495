"""Jobs that propagate catalog changes to users. The pipeline stages don't, since only profile edits trigger them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.status import is_true, is_unselected, verdict
from examloom.operators.catalog import Catalog, filter_published_guidelines
from examloom.operators.mutations import add_membership_flag, update_where
from examloom.operators.user_rules import (
    COPIED_COLUMNS,
    apply_match_verdicts,
    has_generated_rule_id,
    join_catalog_rules,
    build_missing_rules,
)
from examloom.rules.conditions import holds
from examloom.schemas import GUIDELINES, ITEMS, PROFILES, USER_RULES
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.small import broadcast_if_small
from examloom.sources.store import Append, TableStore
from examloom.states import PENDING, TO_MATCH


def refresh_stored_rules(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Copy edited guideline text and expressions into the stored rules derived from them, without a shuffle.

    Rules whose expression changed are `requeued` for the Match stage. Returns the stale rules with their new values.
    """
    store = TableStore(spark, source, settings)
    settings = settings.pinned()
    joined_rules = join_catalog_rules(store[USER_RULES], Catalog(store, settings))
    is_stale = has_generated_rule_id() & is_true(
        F.col("current") != F.struct(*COPIED_COLUMNS)
    )
    needs_requeue = is_stale & ~F.col("ruleexpression").eqNullSafe(
        F.col("current.ruleexpression")
    )
    catalog_values = {name: F.col(f"current.{name}") for name in COPIED_COLUMNS}
    rules = joined_rules.withColumns({"stale": is_stale, "requeued": needs_requeue})
    rules = update_where(
        rules, F.col("stale"), modifiedon=settings.now, **catalog_values
    )
    rules = update_where(rules, F.col("requeued"), status=PENDING, sysflag=TO_MATCH)

    txn = store.begin("refresh_stored_rules")
    staged_rules = txn.write(
        USER_RULES, rules.selectExpr(*USER_RULES.columns, "stale", "requeued")
    )
    txn.commit({USER_RULES: staged_rules})
    return staged_rules.filter("stale").drop("stale")


def backfill_missing_rules(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill and evaluate each profile's missing published rules, without waiting for a profile edit.

    Rules with an invalid expression are added as pending. Returns the added rules and their states.
    """
    store = TableStore(spark, source, settings)
    settings = settings.pinned()
    catalog = Catalog(store, settings)
    catalog.warn_of_invalid()
    users = catalog.evaluate(store[PROFILES]).select("user_id", "outcomes")
    joined_rules = join_catalog_rules(store[USER_RULES], catalog)
    new_rules = catalog.conditions.attach(
        build_missing_rules(joined_rules, users, catalog, settings.now)
    )
    new_rules = USER_RULES.conform(
        apply_match_verdicts(
            new_rules, F.when(F.col("reason").isNull(), verdict(holds()))
        )
    )

    txn = store.begin("backfill_missing_rules")
    staged_rules = txn.write(USER_RULES, new_rules)
    txn.commit({USER_RULES: Append(staged_rules)})
    return staged_rules.select(
        "rule_id", "user_id", "guideline_id", "risktype", "status", "sysflag"
    )


def retire_withdrawn_rules(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Delete the rules and unselected items of guidelines that are unpublished or no longer exist.

    Returns the counts of deleted rules, deleted items and retained items per user and withdrawn guideline.
    """
    store = TableStore(spark, source, settings)
    published_ids = broadcast_if_small(
        filter_published_guidelines(store[GUIDELINES]).select(GUIDELINES.key)
    )
    solutions = Catalog(store, settings).solutions.select("solution_id", "guideline_id")
    rules = add_membership_flag(
        store[USER_RULES], published_ids, "guideline_id", "published"
    )
    items = add_membership_flag(
        store[ITEMS].join(solutions, "solution_id", "left"),
        published_ids,
        "guideline_id",
        "published",
    )
    is_retired = F.expr(
        "user_id IS NOT NULL AND guideline_id IS NOT NULL AND NOT published"
    )
    retained = {
        USER_RULES: rules.filter("published"),
        ITEMS: items.filter(~(is_retired & is_unselected())),
    }
    store.commit("retire_withdrawn_rules", retained)

    item_action = F.when(is_unselected(), "items_deleted").otherwise("items_kept")
    actions = rules.filter("NOT published").select(
        "user_id", "guideline_id", F.lit("rules_deleted").alias("fate")
    )
    actions = actions.unionByName(
        items.filter(is_retired).select(
            "user_id", "guideline_id", item_action.alias("fate")
        )
    )
    return actions.groupBy("user_id", "guideline_id").agg(
        *(
            F.count_if(F.col("fate") == action).alias(action)
            for action in ("rules_deleted", "items_deleted", "items_kept")
        )
    )
