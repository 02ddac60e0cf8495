"""Work queues for the five stages. Each is a filter on a state table, so it is pushed down to the scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examloom.frames import union_all
from examloom.functions.status import (
    is_in_state,
    is_changed,
    is_unselected,
    package_readiness,
)
from examloom.states import MATCH, PENDING, SELECTED, TO_GENERATE, TO_MATCH


def scan_changed_users(profiles: DataFrame) -> DataFrame:
    """Return the Prepare queue: the `user_id` of every profile modified since its last evaluation."""
    return profiles.filter(is_changed()).select("user_id")


def scan_pending_rules(user_rules: DataFrame, status: str = PENDING) -> DataFrame:
    """Return the Match queue: rules pending evaluation."""
    return user_rules.filter(is_in_state(TO_MATCH, status))


def scan_matched_rules(user_rules: DataFrame, status: str = MATCH) -> DataFrame:
    """Return the Generate queue: matched rules whose items haven't been generated yet."""
    return user_rules.filter(is_in_state(TO_GENERATE, status))


def scan_unselected_items(
    items: DataFrame, selected_status: str = SELECTED
) -> DataFrame:
    """Return the Clean queue: items that the user hasn't selected."""
    return items.filter(is_unselected(selected_status))


def scan_package_progress(counters: DataFrame) -> DataFrame:
    """Return the Release queue: each package in `counters` with its `readiness`. The package id is also the user id."""
    return counters.select(
        "checkuppackage_id",
        F.col("checkuppackage_id").alias("user_id"),
        package_readiness().alias("readiness"),
    )


def union_queues(
    changed_users: DataFrame,
    to_match: DataFrame,
    to_generate: DataFrame,
    items: DataFrame,
    counters: DataFrame,
) -> DataFrame:
    """Union all five queues. Each entry has its source row's key, its user and one stage-specific detail.

    `changed_users` must already be filtered; the other inputs may contain rows that aren't queued.
    """
    queues = {
        "prepare": (changed_users, "user_id", "string(NULL)"),
        "match": (scan_pending_rules(to_match), "rule_id", "ruleexpression"),
        "generate": (scan_matched_rules(to_generate), "rule_id", "description"),
        "clean": (scan_unselected_items(items), "checkupitem_id", "name"),
        "release": (scan_package_progress(counters), "checkuppackage_id", "readiness"),
    }
    return union_all(
        df.selectExpr(
            f"'{queue}' AS queue",
            f"{key_col} AS entry_id",
            "user_id",
            f"{detail_sql} AS detail",
        )
        for queue, (df, key_col, detail_sql) in queues.items()
    )
