"""Test the expression-based, greedy and approximate reports against brute-force implementations."""

import re
from collections import Counter, defaultdict
from itertools import combinations, product

from examloom.analytics.demand import (
    approx_exam_reach,
    campaign_exam_choice,
    exam_demand_by_place,
)
from examloom.analytics.packages import minimal_exam_cover, next_birthday_changes
from examloom.analytics.risk import disease_risk_by_user, risk_prevalence_by_cohort
from examloom.analytics.rule_reach import (
    estimate_draft_reach,
    rule_match_rates,
    rule_overlap,
)
from tests.support.compare import assert_same_rows, rows_of, values
from tests.support.model import (
    ExpressionEvaluator,
    ReferenceModel,
    group_by,
    select_columns,
)


def assert_result_rows(result_df, expected_rows):
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in expected_rows],
    )


def greedy_set_cover(sets):
    """Yield (set name, newly covered count, uncovered count) for each greedy selection."""
    uncovered = set().union(*sets.values())
    while uncovered:
        name = min(sets, key=lambda name: (-len(sets[name] & uncovered), name))
        newly_covered, uncovered = sets[name] & uncovered, uncovered - sets[name]
        yield name, len(newly_covered), len(uncovered)


def test_rule_match_rates(spark, data):
    evaluator = ExpressionEvaluator(data["profiles"])
    expected = []
    rules = ReferenceModel(data).catalog_rules(everything=True)
    for rule_index, rule in enumerate(rules):
        outcomes, other_risk_expr = (
            evaluator.outcomes(rule["ruleexpression"]),
            rules[rule_index ^ 1]["ruleexpression"],
        )
        metrics = [None] * 4
        if outcomes is not None:
            overlap_count = sum(
                outcome is True and evaluator.holds_at(other_risk_expr, i)
                for i, outcome in enumerate(outcomes)
            )
            match_rate = outcomes.count(True) / len(outcomes) if outcomes else None
            metrics = [
                outcomes.count(True),
                outcomes.count(None),
                overlap_count,
                match_rate,
            ]
        expected.append(
            (
                rule["guideline_id"],
                rule["risktype"],
                rule["published"],
                outcomes is not None,
                *metrics,
            )
        )
    assert_result_rows(rule_match_rates(spark, data.path), expected)


def test_rule_overlap(spark, data):
    users_by_rule, expected = defaultdict(set), []
    for profile, rules in ReferenceModel(data).matches():
        for rule in rules:
            users_by_rule[f"{rule['guideline_id']}_{rule['risktype']}"].add(
                profile["user_id"]
            )
    for (name_a, a), (name_b, b) in combinations(sorted(users_by_rule.items()), 2):
        relation = (
            "same"
            if a == b
            else "a_within_b" if a < b else "b_within_a" if b < a else "partial"
        )
        if a & b:
            expected.append(
                (
                    name_a,
                    name_b,
                    len(a),
                    len(b),
                    len(a & b),
                    len(a & b) / len(a | b),
                    relation,
                )
            )
    assert_result_rows(rule_overlap(spark, data.path), expected)


def test_estimate_draft_reach(spark, data):
    def count_users_per_rule(profile_results):
        return Counter(
            key
            for _, rows in profile_results
            for key in set(values(rows, "guideline_id", "risktype"))
        )

    model = ReferenceModel(data)
    total = max(len(data["profiles"]), 1)
    matched_counts = count_users_per_rule(model.matches(None, True))
    recommended_counts = count_users_per_rule(model.recommendations(None, True))
    draft_keys = [
        (rule["guideline_id"], rule["risktype"])
        for rule in model.catalog_rules(True)
        if not rule["published"]
    ]
    expected = [
        (*key, matched_counts[key] / total, recommended_counts[key] / total)
        for key in draft_keys
    ]
    assert_result_rows(estimate_draft_reach(spark, data.path), expected)


def test_disease_risk_by_user(spark, data):
    expected = []
    for profile, matched_rules in ReferenceModel(data).matches():
        for disease_id, rules in group_by(
            matched_rules, lambda rule: rule["disease_id"]
        ).items():
            guideline_ids = {rule["guideline_id"] for rule in rules}
            high_risk_ids = {
                rule["guideline_id"] for rule in rules if rule["risktype"] == "high"
            }
            if disease_id is not None:
                risk_summary = (
                    "high" if high_risk_ids else "low",
                    sorted(guideline_ids),
                    bool(high_risk_ids and guideline_ids - high_risk_ids),
                )
                expected.append(
                    (
                        profile["user_id"],
                        disease_id,
                        rules[0]["disease_name"],
                        *risk_summary,
                    )
                )
    assert_result_rows(disease_risk_by_user(spark, data.path), expected)


def test_risk_prevalence_by_cohort(spark, data):
    model = ReferenceModel(data)
    cohort_sizes = Counter()
    at_risk_counts = Counter()
    for profile, rules in model.matches():
        sex = dict(zip("Ff女Mm男", "FFFMMM", strict=True)).get(
            profile["sex"], "unknown"
        )
        age_band = (
            str(profile["age"] // 10 * 10)
            if profile["age"] in range(1, 121)
            else "unknown"
        )
        disease_ids = {
            rule["disease_id"] for rule in rules if rule["risktype"] == "high"
        }
        for cohort in product((sex, "all"), (age_band, "all")):
            cohort_sizes[cohort] += 1
            at_risk_counts.update((disease_id, cohort) for disease_id in disease_ids)
    expected = [
        (
            disease_id,
            *cohort,
            size,
            at_risk_counts[disease_id, cohort],
            at_risk_counts[disease_id, cohort] / size,
        )
        for disease_id in {rule["disease_id"] for rule in model.catalog_rules()}
        - {None}
        for cohort, size in cohort_sizes.items()
    ]
    assert_result_rows(risk_prevalence_by_cohort(spark, data.path), expected)


def test_next_birthday_changes(spark, data):
    model, expected = ReferenceModel(data), []
    current_profiles = [
        profile for profile in data["profiles"] if profile["age"] in range(1, 121)
    ]
    next_recommendations = model.recommendations(
        [{**profile, "age": profile["age"] + 1} for profile in current_profiles]
    )
    for (_, before), (profile, after) in zip(
        model.recommendations(current_profiles), next_recommendations, strict=True
    ):
        before, after = (
            {(item["solution_id"], item["name"]) for item in items}
            for items in (before, after)
        )
        for change, exams in (("starts", after - before), ("ends", before - after)):
            expected += [
                (profile["user_id"], solution_id, profile["age"], change, name)
                for solution_id, name in exams
            ]
    assert_result_rows(next_birthday_changes(spark, data.path), expected)


def test_exam_demand_by_place(spark, data):
    def get_annual_visits(item):
        match = re.fullmatch(r"every (\d+) (month|year)s?", item["frequency"] or "")
        return (12 if match[2] == "month" else 1) / int(match[1]) if match else 0.0

    demand = defaultdict(list)
    for profile, recommended_items in ReferenceModel(data).recommendations():
        for exam_id, items in group_by(
            recommended_items, lambda item: item["examitem_id"]
        ).items():
            is_high_risk = any(item["risktype"] == "high" for item in items)
            demand[profile["liveplace"] or "unknown", exam_id].append(
                (1, is_high_risk, max(map(get_annual_visits, items)))
            )
    expected = [
        (*key, *map(sum, zip(*user_metrics, strict=True)))
        for key, user_metrics in demand.items()
        if key[1] is not None
    ]
    assert_result_rows(exam_demand_by_place(spark, data.path), expected)


def test_minimal_exam_cover(spark, data):
    coverage_by_user = defaultdict(lambda: defaultdict(set))
    for item in data["checkup_items"]:
        if None not in (item["user_id"], item["name"]) and item["disease_name"]:
            coverage_by_user[item["user_id"]][item["name"]].add(item["disease_name"])
    expected = [
        (user_id, position, *selection)
        for user_id, diseases_by_exam in coverage_by_user.items()
        for position, selection in enumerate(greedy_set_cover(diseases_by_exam), 1)
    ]
    assert_result_rows(minimal_exam_cover(spark, data.path), expected)


def test_campaign_exam_choice(spark, data):
    users_by_exam = defaultdict(set)
    for profile, items in ReferenceModel(data).recommendations():
        for item in items:
            if item["risktype"] == "high" and item["examitem_id"] is not None:
                users_by_exam[item["examitem_id"]].add(profile["user_id"])
    total_users = len(set().union(*users_by_exam.values()))
    expected = [
        (
            position,
            exam_id,
            len(users_by_exam[exam_id]),
            newly_covered_count,
            total_users - uncovered_count,
        )
        for position, (exam_id, newly_covered_count, uncovered_count) in enumerate(
            greedy_set_cover(users_by_exam), 1
        )
    ]
    assert_result_rows(campaign_exam_choice(spark, data.path), expected[:10])


def test_exam_reach_is_within_five_percent(spark, data):
    users_by_group = defaultdict(list)
    for item in data["checkup_items"]:
        disease_name = item["disease_name"] or "unknown"
        exam_name = item["name"]
        if None not in (item["user_id"], exam_name):
            group_keys = product((disease_name, "all"), (exam_name, "all"))
            for level, group_key in zip(
                ("pair", "disease", "exam", "total"), group_keys, strict=True
            ):
                users_by_group[level, *group_key].append(item["user_id"])
    for row in rows_of(approx_exam_reach(spark, data.path)):
        user_ids = users_by_group.pop(
            tuple(select_columns(row, "level", "disease_name", "name").values())
        )
        assert row["item_count"] == len(user_ids)
        assert abs(row["user_estimate"] - len(set(user_ids))) <= 0.05 * len(
            set(user_ids)
        )
    assert not users_by_group
