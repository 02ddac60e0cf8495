"""Operators that update the user rules table.

This is the largest table and it has long text columns, so it is only joined to tables that have one row per
user or are catalog-sized. The catalog's text columns are joined in after the last shuffle.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examloom.frames import repartition_for_explode
from examloom.functions.keys import rule_key
from examloom.functions.status import is_pending_generate, is_true
from examloom.narrowing import flag_matching_rows
from examloom.operators.catalog import Catalog
from examloom.operators.mutations import update_where
from examloom.schemas import RULE_TEXT_COLUMNS, USER_RULES
from examloom.states import DONE, HIGH, LOW, PENDING, TO_GENERATE, TO_MATCH, TO_RELEASE

# Columns denormalized from the catalog into each stored rule.
COPIED_COLUMNS = (*RULE_TEXT_COLUMNS, "ruleexpression")

_RULE_ID_OWNER_PATTERN = rf"(?s)\A(.*?)-(?:{HIGH}|{LOW})-"
_WORD_BITS = 64


def has_generated_rule_id() -> Column:
    """Check whether a rule's id is derived from its user, risk type and guideline rather than manually assigned."""
    return F.col("rule_id").eqNullSafe(rule_key())


def join_catalog_rules(user_rules: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse the `owner` from each rule id, and join on the id suffix to add the catalog's `position` and `current`.

    Both catalog columns are null if the id doesn't reference an active rule.
    """
    owner = F.when(has_generated_rule_id(), F.col("user_id")).otherwise(
        F.regexp_extract("rule_id", _RULE_ID_OWNER_PATTERN, 1)
    )
    return (
        user_rules.withColumn("owner", owner)
        .withColumn("id_ending", F.substr("rule_id", F.length("owner") + 1))
        .join(_current_catalog_values(catalog), "id_ending", "left")
        .drop("id_ending")
    )


def build_missing_rules(
    stored_rules: DataFrame, users: DataFrame, catalog: Catalog, now: datetime
) -> DataFrame:
    """Build a pending rule for each catalog rule a user is missing, passing through the other columns of `users`.

    `stored_rules` comes from `join_catalog_rules`. Each user's existing rules are shuffled as a bitmap with one bit
    per catalog rule, so only the missing rules are materialized as rows.
    """
    word_index = F.expr(f"position div {_WORD_BITS}").alias("word")
    bitmask = F.expr(f"shiftleft(1L, position % {_WORD_BITS})")
    rule_bitmaps = (
        stored_rules.filter("position IS NOT NULL")
        .groupBy(F.col("owner").alias("user_id"), word_index)
        .agg(F.bit_or(bitmask).alias("held"))
    )
    word_count = max(math.ceil(len(catalog.rules) / _WORD_BITS), 1)
    missing_rules = (
        repartition_for_explode(
            users.withColumn(
                "word", F.expr(f"explode(sequence(0L, {word_count - 1}L))")
            ),
            "user_id",
            "word",
        )
        .join(rule_bitmaps, ["user_id", "word"], "left")
        .join(catalog.named_rules.select("*", word_index), "word")
        .filter(F.coalesce("held", F.lit(0)).bitwiseAND(bitmask) == 0)
    )
    defaults = {
        "status": PENDING,
        "sysflag": TO_MATCH,
        "createdon": now,
        "modifiedon": now,
    }
    return missing_rules.withColumns(
        {"rule_id": rule_key(), "worker": F.lit(None).cast("string")}
        | {name: F.lit(value) for name, value in defaults.items()}
    ).selectExpr(*USER_RULES.columns, *_non_key_columns(users))


def flag_due_rules(
    user_rules: DataFrame,
    changed_users: DataFrame,
    catalog: Catalog,
    all_changed: bool = False,
) -> DataFrame:
    """Flag as `due` the rules that the Prepare stage requeues: those whose id references a changed user and active rule.

    The id takes precedence in the rare rows where `user_id` disagrees. Text that matches the catalog is dropped,
    which makes most rows several times smaller; `restore_rule_texts` adds it back. Set `all_changed` only if every
    rule's `user_id` is in `changed_users`; the join is then limited to rules with manually assigned ids.
    """
    stored_values = F.struct(*COPIED_COLUMNS)
    compact_rules = (
        join_catalog_rules(user_rules, catalog)
        .withColumn(
            "own", F.when(~stored_values.eqNullSafe(F.col("current")), stored_values)
        )
        .drop("current", *COPIED_COLUMNS)
    )
    # Use the rule id as the join key when it references no active rule, to avoid skew on an empty owner.
    is_active = F.col("position").isNotNull()
    keyed_rules = compact_rules.withColumn(
        "owner", F.when(is_active, F.col("owner")).otherwise(F.col("rule_id"))
    )
    changed_owners = changed_users.select(F.col("user_id").alias("owner"))
    if all_changed:
        manual_rules = keyed_rules.filter(~has_generated_rule_id()).join(
            changed_owners.withColumn("due", F.lit(True)), "owner", "left"
        )
        flagged_rules = (
            keyed_rules.filter(has_generated_rule_id())
            .withColumn("due", F.lit(True))
            .unionByName(manual_rules)
        )
    else:
        flagged_rules = flag_matching_rows(keyed_rules, changed_owners, "due")
    return flagged_rules.withColumn("due", is_true("due") & is_active)


def restore_rule_texts(flagged_rules: DataFrame, catalog: Catalog) -> DataFrame:
    """Restore the text and expression columns dropped by `flag_due_rules`."""
    restored = flagged_rules.join(
        _current_catalog_values(catalog), "position", "left"
    ).withColumn("copied", F.coalesce("own", "current"))
    return restored.select("*", "copied.*")


def upsert_user_rules(
    flagged_rules: DataFrame,
    users: DataFrame,
    catalog: Catalog,
    now: datetime,
    refresh: bool = False,
) -> DataFrame:
    """Queue every catalog rule for the changed users, updating stored rules and inserting missing ones.

    `flagged_rules` must include all due rows from `flag_due_rules`. `users` has `user_id` and `changed`; any other
    columns are passed through to that user's rules. A stored rule keeps its expression and text unless `refresh` is set.
    """
    text_reset = {"own": None} if refresh else {}
    queued_rules = update_where(
        flagged_rules,
        F.col("due"),
        status=PENDING,
        sysflag=TO_MATCH,
        modifiedon=now,
        **text_reset,
    )
    if passthrough_cols := _non_key_columns(users.drop("changed")):
        queued_rules = queued_rules.join(users, "user_id", "left")
    new_rules = build_missing_rules(
        flagged_rules,
        users.filter("changed").withColumnRenamed("changed", "due"),
        catalog,
        now,
    )
    return (
        restore_rule_texts(queued_rules, catalog)
        .selectExpr(*USER_RULES.columns, "due", *passthrough_cols)
        .unionByName(new_rules)
    )


def apply_match_verdicts(user_rules: DataFrame, verdict: Column) -> DataFrame:
    """Write each non-null verdict to `status` and advance the rule to the Generate stage, even if it didn't match."""
    return update_where(
        user_rules, verdict.isNotNull(), status=verdict, sysflag=TO_GENERATE
    )


def with_solution_count(
    user_rules: DataFrame, solutions: DataFrame, join_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Add `solution_count`, the number of solutions per `join_keys` (guideline and risk type by default)."""
    key_cols = list(join_keys or ("guideline_id", "risktype"))
    counts = solutions.groupBy(key_cols).agg(F.count("*").alias("solution_count"))
    return user_rules.join(counts, key_cols, "left").fillna(0, "solution_count")


def finalize_matched_rules(user_rules: DataFrame) -> DataFrame:
    """Remove matched rules from the Generate queue, marking those with a positive `solution_count` as done."""
    status = F.when(F.col("solution_count") > 0, DONE).otherwise(F.col("status"))
    return update_where(
        user_rules, is_pending_generate(), status=status, sysflag=TO_RELEASE
    )


def _current_catalog_values(catalog: Catalog) -> DataFrame:
    return catalog.named_rules.select(
        "position",
        rule_key(F.lit("")).alias("id_ending"),
        F.struct(*COPIED_COLUMNS).alias("current"),
    )


def _non_key_columns(users: DataFrame) -> list[str]:
    return [name for name in users.columns if name != "user_id"]
