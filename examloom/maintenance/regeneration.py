"""Package regeneration that preserves user selections, unlike the purge in the Prepare stage."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.keys import item_key, rule_key
from examloom.functions.status import is_changed, is_selected
from examloom.narrowing import bloom_semi_join
from examloom.operators.catalog import Catalog
from examloom.operators.items import project_items
from examloom.operators.mutations import add_membership_flag, update_where
from examloom.schemas import ITEMS, PROFILES, Table
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.store import Patch, TableStore
from examloom.states import READY

log = logging.getLogger(__name__)

INSERTED = "inserted"
RENEWED = "renewed"
KEPT = "kept"
DELETED = "deleted"
CONFLICT = "conflict"

ITEM_ACTIONS = Table(
    "item_actions",
    "user_id string, checkupitem_id string, solution_id string, action string, status string, revision int",
)
ITEM_CONFLICTS = Table(
    "item_conflicts", "user_id string, checkupitem_id string, solution_id string"
)


def plan_item_actions(
    profiles: DataFrame, items: DataFrame, catalog: Catalog
) -> DataFrame:
    """Diff the profiles' recommended items against their existing items by key only, and assign each an action."""
    recommended_items = catalog.recommendations(
        catalog.evaluate(profiles), "user_id"
    ).select(
        "user_id",
        item_key().alias("checkupitem_id"),
        F.col("solution_id").alias("wanted"),
    )
    existing_items = items.join(
        profiles.select("user_id"), "user_id", "left_semi"
    ).withColumn("held", F.lit(True))
    action = (
        F.when(F.col("held").isNull(), INSERTED)
        .when(F.col("wanted").isNotNull(), RENEWED)
        .when(is_selected(), KEPT)
        .otherwise(DELETED)
    )
    diff = recommended_items.join(
        existing_items, ["user_id", "checkupitem_id"], "full"
    ).withColumn("action", action)
    diff = update_where(
        diff,
        _has_action(INSERTED),
        solution_id=F.col("wanted"),
        status=READY,
        revision=1,
    )
    actions = materialize(ITEM_ACTIONS.conform(_bump_renewed_revisions(diff)))

    retained_keys = items.select(ITEMS.key).join(
        actions.filter(_has_action(DELETED)), ITEMS.key, "left_anti"
    )
    actions = add_membership_flag(actions, retained_keys, ITEMS.key, "is_taken")
    with_conflicts = update_where(
        actions,
        _has_action(INSERTED) & F.col("is_taken"),
        action=CONFLICT,
        status=None,
        revision=None,
    )
    return ITEM_ACTIONS.conform(with_conflicts)


@scratch_scope()
def regenerate_keeping_selections(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge each changed user's current recommendations into their items, preserving their selections.

    Returns one row per item of those users with the action taken: 'inserted', 'renewed' (still recommended),
    'kept' (no longer recommended but selected) or 'deleted'. A recommended item can't be inserted if its ID collides
    with a retained row that has a different or null user. Such a 'conflict' is logged and written to `item_conflicts`.
    """
    store = TableStore(spark, source, settings)
    settings = settings.pinned()
    catalog = Catalog(store, settings)
    items = store[ITEMS]
    changed_profiles = store[PROFILES].filter(is_changed())
    txn = store.begin("regenerate_keeping_selections")
    actions = txn.write(
        ITEM_ACTIONS, plan_item_actions(changed_profiles, items, catalog)
    )

    to_renew = actions.filter(_has_action(RENEWED)).select(ITEMS.key, "action")
    renewed_items = _bump_renewed_revisions(
        bloom_semi_join(items, to_renew.select(ITEMS.key)).join(to_renew, ITEMS.key)
    ).drop("action")
    new_items = (
        actions.filter(_has_action(INSERTED))
        .select("user_id", "solution_id", F.col("revision").alias("arrivals"))
        .join(catalog.named_solutions, "solution_id")
        .join(catalog.named_rules, ["guideline_id", "risktype"])
        .withColumn("rule_id", rule_key())
    )
    upserts = renewed_items.unionByName(
        ITEMS.conform(project_items(new_items, settings.now))
    )
    patch = Patch(
        upserts,
        ITEMS.key,
        cleared=actions.filter(_has_action(RENEWED) | _has_action(DELETED)),
    )
    txn.commit(
        {
            ITEMS: patch,
            ITEM_ACTIONS: actions,
            ITEM_CONFLICTS: actions.filter(_has_action(CONFLICT)),
        }
    )
    if conflict_count := store[ITEM_CONFLICTS].count():
        log.warning(
            "%d recommended items weren't inserted, as other rows have their ids",
            conflict_count,
        )
    return actions


def _has_action(action: str) -> Column:
    return F.col("action").eqNullSafe(action)


def _bump_renewed_revisions(items: DataFrame) -> DataFrame:
    return update_where(items, _has_action(RENEWED), revision=F.col("revision") + 1)
