"""Operators to create, upsert, delete and finalize check-up items."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examloom.functions.keys import item_key, subgroup_key
from examloom.functions.status import is_outside_age_range, is_true, is_unselected
from examloom.narrowing import bloom_semi_join
from examloom.operators.mutations import update_where
from examloom.operators.user_rules import has_generated_rule_id
from examloom.schemas import ITEMS, RULE_TEXT_COLUMNS
from examloom.sources.scratch import materialize
from examloom.states import DONE, PENDING, READY, ROBOT, SELECTED

# Deduplication key: user rules that share these columns generate the same items.
USER_RULE_KEY = ["user_id", "guideline_id", "risktype"]


def join_rule_solutions(
    matched_rules: DataFrame, solutions: DataFrame, *keep_cols: str
) -> DataFrame:
    """Join matched rules to solutions, returning one row per user and solution with the user-level `keep_cols`.

    `arrivals` counts the contributing rules, and text columns come from the rule with the smallest id. Rules are
    deduplicated before the join fans out, which minimizes the shuffle and combines a user's duplicates map-side.
    The output is clustered by user, so the repeated user id compresses well.
    """

    def deduplicate(rules: DataFrame) -> DataFrame:
        aggregates = F.sum("arrivals").alias("arrivals"), F.min("first_rule").alias(
            "first_rule"
        )
        return rules.groupBy(USER_RULE_KEY).agg(*aggregates)

    rule_cols = (
        *USER_RULE_KEY,
        F.lit(1).alias("arrivals"),
        F.struct("rule_id", *RULE_TEXT_COLUMNS, *keep_cols).alias("first_rule"),
    )
    # Only manually assigned ids can give a user many copies of a rule, so only those rules are pre-aggregated.
    generated = matched_rules.filter(has_generated_rule_id()).select(*rule_cols)
    manual = matched_rules.filter(~has_generated_rule_id()).select(*rule_cols)
    deduplicated = deduplicate(
        generated.unionByName(deduplicate(manual)).repartition("user_id")
    )
    return (
        deduplicated.select("*", "first_rule.*")
        .drop("first_rule")
        .join(solutions, ["guideline_id", "risktype"])
    )


def project_items(rule_solutions: DataFrame, now: datetime) -> DataFrame:
    """Build new items from the output of `join_rule_solutions`. Items have no package until they are released."""
    defaults = {
        "status": READY,
        "worker": ROBOT,
        "sysflag": PENDING,
        "generatedtime": now,
    }
    derived_cols = {
        "checkupitem_id": item_key(),
        "subgroup": subgroup_key(),
        "revision": F.col("arrivals").cast("int"),
        "checkuppackage_id": F.lit(None).cast("string"),
    }
    return rule_solutions.withColumns(
        derived_cols | {name: F.lit(value) for name, value in defaults.items()}
    )


def may_have_id_collision(solutions: DataFrame) -> Column:
    """Check whether a stored item's id could collide with another user's item for any of `solutions`.

    A collision is impossible if the id is derived from the item's own user and solution, and every solution id has
    the same dash count as the item's. Otherwise user `a-b` with solution `c` could collide with `a` and `b-c`.
    """
    dash_count = F.regexp_count("solution_id", F.lit("-"))
    min_dashes, max_dashes = solutions.agg(
        F.min(F.zeroifnull(dash_count)), F.max(dash_count)
    ).first()
    return ~is_true(
        (F.col(ITEMS.key) == item_key())
        & (dash_count == min_dashes)
        & (dash_count == max_dashes)
    )


def find_existing_items(items: DataFrame, new_items: DataFrame) -> DataFrame:
    """Return the keys and `arrivals` of the `project_items` rows whose id already exists in `items`."""
    incoming_keys = new_items.select(ITEMS.key, "arrivals", "solution_id", "user_id")
    return materialize(bloom_semi_join(incoming_keys, items.select(ITEMS.key)))


def upsert_items(
    items: DataFrame,
    new_items: DataFrame,
    only_changed: bool = False,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert the output of `project_items`. Existing items get `arrivals` added to their revision and are requeued.

    Matching ids are computed first, unless `existing_keys` from `find_existing_items` is passed. They are removed from
    the new items by joining on the partition key, so the new items are never shuffled. With `only_changed`, stored
    items with no incoming match are omitted from the result.
    """
    existing_keys = (
        find_existing_items(items, new_items)
        if existing_keys is None
        else existing_keys
    )
    target_items = (
        bloom_semi_join(items, existing_keys.select(ITEMS.key))
        if only_changed
        else items
    )
    updated = increment_revisions(
        target_items.join(
            existing_keys.select(ITEMS.key, "arrivals"), ITEMS.key, "left"
        )
    )
    existing_solutions = existing_keys.groupBy("user_id").agg(
        F.collect_list("solution_id").alias("held")
    )
    inserted = new_items.join(existing_solutions, "user_id", "left").filter(
        "array_contains(held, solution_id) IS NOT TRUE"
    )
    return updated.selectExpr(*items.columns).union(inserted.selectExpr(*items.columns))


def increment_revisions(items: DataFrame) -> DataFrame:
    """Add non-null `arrivals` to the revision and requeue those items for the Release stage."""
    increment = F.col("arrivals")
    return update_where(
        items,
        increment.isNotNull(),
        revision=F.col("revision") + increment,
        sysflag=PENDING,
    )


def select_items_to_purge(items: DataFrame, users: DataFrame) -> DataFrame:
    """Return all items belonging to the given users, including selected items."""
    return items.join(users.select("user_id"), "user_id", "left_semi")


def join_item_age(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the `age` of each item's user, null if the user has no profile."""
    return items.join(profiles.select("user_id", "age"), "user_id", "left")


def is_out_of_age(
    selected_status: str = SELECTED, null_as_zero: bool = False
) -> Column:
    """Check whether an item should be deleted: it is unselected and the user's `age` is outside its age range."""
    age_cols = [
        F.zeroifnull(name) if null_as_zero else name
        for name in ("startage", "endage", "age")
    ]
    return is_unselected(selected_status) & is_outside_age_range(*age_cols)


def delete_out_of_age_items(
    items: DataFrame, selected_status: str = SELECTED, null_as_zero: bool = False
) -> DataFrame:
    """Delete unselected items whose age range excludes the user's `age`."""
    return items.filter(~is_out_of_age(selected_status, null_as_zero))


def is_finalized() -> Column:
    """Check whether an item already has the values that `finalize_items` sets."""
    return F.col("checkuppackage_id").eqNullSafe(F.col("user_id")) & F.col(
        "sysflag"
    ).eqNullSafe(DONE)


def finalize_items(items: DataFrame, condition: Column) -> DataFrame:
    """Assign items matching `condition` to their user's package, overwriting any previous one, and mark them done."""
    return update_where(
        items, condition, checkuppackage_id=F.col("user_id"), sysflag=DONE
    )
