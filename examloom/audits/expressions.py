"""Validate and audit rule expressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.frames import union_all
from examloom.functions.status import is_pending_match
from examloom.operators.catalog import unpivot_risk_rules
from examloom.operators.queues import scan_pending_rules
from examloom.plans.match import REJECTED_RULES
from examloom.rules import syntax
from examloom.rules.conditions import (
    ConditionSet,
    build_condition_passes,
    evaluate_rules,
    split_valid_invalid_rules,
    explode_true_slots,
)
from examloom.schemas import GUIDELINES, PROFILES, USER_RULES
from examloom.settings import DEFAULT_SETTINGS, Dialect, Settings
from examloom.sources.small import broadcast_if_small, create_lookup_df
from examloom.sources.store import TableStore


def validate_rule_expressions(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate every distinct expression in the catalog and the stored rules, and report its usage counts.

    For an invalid expression, `queued_rules` is the number of rules it blocks in the Match queue; those rules are
    written to the `rejected_rules` table.
    """
    store = TableStore(spark, source, settings)
    rules = store[USER_RULES]
    references = unpivot_risk_rules(store[GUIDELINES]).selectExpr(
        "ruleexpression", "false AS stored", "false AS queued"
    )
    references = references.union(
        rules.select("ruleexpression", F.lit(True), is_pending_match())
    )
    usage_counts = broadcast_if_small(
        references.filter("ruleexpression IS NOT NULL")
        .groupBy("ruleexpression")
        .agg(
            F.count_if(~F.col("stored")).alias("catalog_uses"),
            F.count_if("stored").alias("stored_rules"),
            F.count_if("queued").alias("queued_rules"),
        )
    )
    passes = build_condition_passes(usage_counts, settings.dialect)
    _, rejected = split_valid_invalid_rules(scan_pending_rules(rules), passes)
    store.commit("validate_rule_expressions", {REJECTED_RULES: rejected})
    return union_all(
        conditions.attach(usage_counts) for conditions in passes
    ).selectExpr(
        "ruleexpression AS expression",
        "reason IS NULL AS valid",
        "catalog_uses",
        "stored_rules",
        "queued_rules",
        "reason",
    )


def extract_after_top_level_or(expression: str) -> str | None:
    """Return the text after the first OR outside any brackets, quotes or CASE, or None if there is no such OR."""
    first_or = next(syntax.outermost(expression, "or"), None)
    return expression[first_or.end() :] if first_or else None


def count_or_leaks(
    rules: DataFrame, profiles: DataFrame, expressions: list[str], dialect: Dialect
) -> DataFrame:
    """Return the `or_leak_audit` rows for the given valid expressions."""
    spark = rules.sparkSession
    tails = {
        expression: tail
        for expression in expressions
        if (tail := extract_after_top_level_or(expression))
    }
    tail_conditions = ConditionSet(spark, tails.values(), dialect)
    tail_slots = [
        (expression, tail_conditions.slot(tail)) for expression, tail in tails.items()
    ]
    tail_counts = (
        explode_true_slots(tail_conditions.evaluate(profiles))
        .groupBy("slot")
        .agg(F.count("*").alias("tail_profiles"))
    )
    return (
        evaluate_rules(rules, profiles, [ConditionSet(spark, tails, dialect)])
        .groupBy("ruleexpression")
        .agg(
            F.count("*").alias("rule_count"), F.count_if("holds").alias("right_matches")
        )
        .join(
            create_lookup_df(spark, tail_slots, "ruleexpression string, slot int"),
            "ruleexpression",
        )
        .join(tail_counts, "slot", "left")
        .selectExpr(
            "ruleexpression",
            "rule_count",
            "right_matches",
            "coalesce(tail_profiles, 0) AS tail_profiles",
            "if(tail_profiles > 0, rule_count - right_matches, 0) AS leaked_matches",
        )
    )


def or_leak_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the false positives of a matcher that appends expressions to its user filter without parentheses.

    In such a matcher, `user_id = ? AND a OR b` matches every user if any profile satisfies `b`. This library is not
    affected, so the report shows how many verdicts will change after migrating from one. Returns one row per stored
    expression with a top-level OR.
    """
    store = TableStore(spark, source, settings)
    rules = store[USER_RULES]
    profiles = store[PROFILES]
    passes = build_condition_passes(rules, settings.dialect)
    return union_all(
        count_or_leaks(rules, profiles, conditions.valid, settings.dialect)
        for conditions in passes
    )
