"""Test the expression-based and approximate audits against brute-force implementations."""

import re
from collections import Counter
from itertools import pairwise

from examloom.audits.drift import recommendation_drift
from examloom.audits.explanations import explain_matches
from examloom.audits.expressions import or_leak_audit, validate_rule_expressions
from examloom.audits.progress import approx_stage_latency, work_queues
from examloom.audits.verdicts import guideline_edit_impact, stale_verdicts
from examloom.states import NEVER_EDITED_TIMESTAMP, SELECTED
from tests.support.compare import assert_same_rows, rows_of, values
from tests.support.model import (
    ExpressionEvaluator,
    ReferenceModel,
    group_by,
    is_changed,
    select_columns,
)
from tests.support.scenario import make_rule, build_scenario


def test_or_leak_audit(spark, data):
    def is_top_level(match):
        prefix = match.string[: match.start()]
        return prefix.count("(") == prefix.count(")") and prefix.count("'") % 2 == 0

    evaluator = ExpressionEvaluator(data["profiles"])
    expected = []
    for expression, rules in group_by(
        data["user_rules"], lambda rule: rule["ruleexpression"]
    ).items():
        first_or = next(
            filter(is_top_level, re.finditer(r"(?i)\bor\b", expression or "")), None
        )
        if first_or and evaluator.is_valid(expression):
            correct_matches = sum(
                evaluator.holds(expression, rule["user_id"]) for rule in rules
            )
            tail_matches = evaluator.outcomes(expression[first_or.end() :]).count(True)
            counts = {
                "rule_count": len(rules),
                "right_matches": correct_matches,
                "tail_profiles": tail_matches,
            }
            expected.append(
                {
                    "ruleexpression": expression,
                    **counts,
                    "leaked_matches": (
                        len(rules) - correct_matches if tail_matches else 0
                    ),
                }
            )
    assert_same_rows(or_leak_audit(spark, data.path), expected)


def test_no_leaks_when_no_profile_matches_predicate_after_or(spark, build):
    data = build(
        **build_scenario(
            user_rules=[
                make_rule(user_id, user_id, "sex = 'F' or age > 99")
                for user_id in ("u1", "u2")
            ]
        )
    )
    assert values(
        or_leak_audit(spark, data.path),
        "right_matches",
        "tail_profiles",
        "leaked_matches",
    ) == [(1, 0, 0)]


def test_stale_verdicts(spark, data):
    evaluator = ExpressionEvaluator(data["profiles"])
    unchanged_user_ids = {
        profile["user_id"] for profile in data["profiles"] if not is_changed(profile)
    }
    stale_status_pairs = {
        ("match", "dismatch"),
        ("done", "dismatch"),
        ("dismatch", "match"),
    }
    expected = [
        select_columns(rule, "rule_id", "user_id", "guideline_id", "risktype")
        | {"stored_status": rule["status"], "current_verdict": evaluator.verdict(rule)}
        for rule in data["user_rules"]
        if rule["user_id"] in unchanged_user_ids
        and evaluator.is_valid(rule["ruleexpression"])
        if (rule["status"], evaluator.verdict(rule)) in stale_status_pairs
    ]
    assert_same_rows(stale_verdicts(spark, data.path), expected)


def test_guideline_edit_impact(spark, data):
    model = ReferenceModel(data)
    evaluator = ExpressionEvaluator(data["profiles"])
    expected = []
    key_columns = ("rule_id", "user_id", "guideline_id", "risktype")
    for catalog_rule in model.catalog_rules(everything=True):
        new_expression = catalog_rule["ruleexpression"]
        outdated_rules = [
            stored_rule
            for user_rule in (
                model.rule_for(user_id, catalog_rule) for user_id in model.profiles
            )
            if (stored_rule := model.rules.get(user_rule["rule_id"]))
            and select_columns(stored_rule, *key_columns)
            == select_columns(user_rule, *key_columns)
            if stored_rule["ruleexpression"] != new_expression
        ]
        transitions = Counter(
            (
                evaluator.holds(rule["ruleexpression"], rule["user_id"]),
                evaluator.holds(new_expression, rule["user_id"]),
            )
            for rule in outdated_rules
        )
        if outdated_rules:
            expected.append(
                select_columns(catalog_rule, "guideline_id", "risktype")
                | {
                    "new_expression": new_expression,
                    "old_versions": len(
                        {rule["ruleexpression"] for rule in outdated_rules}
                    ),
                }
                | {
                    "rule_count": len(outdated_rules),
                    "gained": transitions[0, 1],
                    "lost": transitions[1, 0],
                    "kept": transitions[1, 1],
                }
            )
    assert_same_rows(guideline_edit_impact(spark, data.path), expected)


def test_recommendation_drift(spark, data):
    items_by_user = group_by(data["checkup_items"], lambda item: item["user_id"])
    expected = []
    for profile, recommended_items in ReferenceModel(data).recommendations():
        user_id, recommended_ids = profile["user_id"], {
            item["solution_id"] for item in recommended_items
        }
        stored_ids = {item["solution_id"] for item in items_by_user[user_id]} - {None}
        selected_ids = {
            item["solution_id"]
            for item in items_by_user[user_id]
            if item["status"] == SELECTED
        }
        for solution_id in recommended_ids ^ stored_ids:
            finding = {
                "drift": "missing" if solution_id in recommended_ids else "obsolete",
                "selected": solution_id in selected_ids,
            }
            expected.append({"user_id": user_id, "solution_id": solution_id, **finding})
    assert_same_rows(recommendation_drift(spark, data.path), expected)


def test_explanations_include_only_contributing_conditions(spark, build):
    cases = {
        "r1": (
            "u1",
            "(sex = 'F' and age > 60) or (tags like '%smoker%' and weight < height)",
        ),
        "r2": ("u2", "age > 40"),
        "r3": ("gone", "1=1"),
        "r4": ("u1", "age >"),
        "r5": ("u4", "age is null"),
    }
    data = build(
        **build_scenario(
            user_rules=[
                make_rule(rule_id, *case, status="done")
                for rule_id, case in cases.items()
            ]
        )
    )
    explanations_df = explain_matches(spark, data.path)
    assert values(
        explanations_df, "rule_id", "position", "outcome", "condition", "profile_values"
    ) == [
        ("r1", 1, "explained", "tags like '%smoker%'", "tags = smoker"),
        ("r1", 2, "explained", "weight < height", "weight = 65; height = 170"),
        ("r2", 1, "no_longer_matches", None, None),
        ("r3", 1, "no_profile", None, None),
        ("r4", 1, "invalid_expression", None, None),
        ("r5", 1, "explained", "age is null", "age = null"),
    ]


def test_every_stored_match_is_explained_by_true_conditions(spark, data):
    evaluator = ExpressionEvaluator(data["profiles"])
    explanations = group_by(
        rows_of(explain_matches(spark, data.path)), lambda row: row["rule_id"]
    )
    matched_rules = [
        rule for rule in data["user_rules"] if rule["status"] in ("match", "done")
    ]
    assert set(explanations) == {rule["rule_id"] for rule in matched_rules}
    for rule in matched_rules:
        for row in explanations[rule["rule_id"]]:
            assert (row["outcome"] == "explained") == (
                evaluator.verdict(rule) == "match"
            )
            assert (row["outcome"] == "explained") == evaluator.holds(
                row["condition"], rule["user_id"]
            )


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, data):
    timestamp_columns = [
        f"last{event}on"
        for event in ("modified", "prepared", "matched", "generated", "released")
    ]
    latency_records = [
        (
            stage,
            profile[end].date().replace(day=1),
            (profile[end] - profile[start]).total_seconds(),
        )
        for stage, (start, end) in zip(
            ("prepare", "match", "generate", "release"),
            pairwise(timestamp_columns),
            strict=True,
        )
        for profile in data["profiles"]
        if NEVER_EDITED_TIMESTAMP < profile[start] <= profile[end]
    ]
    records_by_stage_month = group_by(latency_records, lambda record: record[:2])
    for row in rows_of(approx_stage_latency(spark, data.path)):
        latencies = [
            latency
            for _, _, latency in records_by_stage_month.pop(
                (row["stage"], row["month_start"])
            )
        ]
        assert row["profile_count"] == len(latencies)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[column] in latencies
            assert sum(latency < row[column] for latency in latencies) <= (
                quantile + 0.005
            ) * len(latencies)
            assert sum(latency <= row[column] for latency in latencies) >= (
                quantile - 0.005
            ) * len(latencies)
    assert not records_by_stage_month
