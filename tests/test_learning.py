"""Check record linkage, peers and frequent itemsets against brute force, and model accuracy on held-out users."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, compress
from statistics import fmean

import numpy as np
import pytest

from examloom.learning.drafts import build_contains_condition, learn_rule_drafts
from examloom.learning.duplicates import link_duplicate_profiles
from examloom.learning.patterns import frequent_condition_sets
from examloom.learning.segments import segment_profiles
from examloom.learning.selection import (
    build_offer_features,
    load_selection_model,
    predict_item_selection,
    score_offers,
)
from examloom.learning.suggestions import suggest_exams_from_selections
from examloom.learning.weights import impute_weight
from examloom.operators.components import connected_components
from examloom.rules.conditions import ConditionSet
from examloom.schemas import GUIDELINES, ITEMS, PROFILES
from examloom.session import session_options
from examloom.sources.small import create_local_df
from examloom.sources.store import TableStore
from examloom.states import SELECTED
from tests.support.compare import assert_same_rows, rows_of, values
from tests.support.model import ExpressionEvaluator, parse_entries, group_by, md5


def extract_traits(profile):
    trait_columns = {
        "suffered": "suffereddiseases",
        "inherited": "inheritdiseases",
        "tag": "tags",
    }
    return {
        f"{prefix}:{entry}"
        for prefix, column in trait_columns.items()
        for entry in parse_entries(profile[column])
    }


def is_held_out(row):
    return md5(row["user_id"])[0] in "0123"


def test_links_duplicate_profiles_by_shared_contact(spark, data):
    users_by_contact = defaultdict(list)
    for profile in data["profiles"]:
        email = (profile["email"] or "").strip(" ").lower()
        phone = "".join(char for char in profile["phone"] or "" if "0" <= char <= "9")
        for contact in enumerate((email, phone, profile["openid"])):
            users_by_contact[contact].append(profile["user_id"])
    groups = {profile["user_id"]: {profile["user_id"]} for profile in data["profiles"]}
    for (_, contact), users in users_by_contact.items():
        if contact and len(users) <= 20:
            merged = set().union(*(groups[user] for user in users))
            groups.update(dict.fromkeys(merged, merged))
    last_modified = {
        profile["user_id"]: profile["lastmodifiedon"] for profile in data["profiles"]
    }
    expected = [
        {"user_id": user, "person_id": min(group), "profile_count": len(group)}
        | {"current_user_id": max(sorted(group), key=last_modified.get)}
        for user, group in groups.items()
    ]
    assert_same_rows(link_duplicate_profiles(spark, data.path), expected)


def test_connected_components_handles_long_chains_across_partitions(spark):
    shuffled = random.Random(3).sample([f"a{i:04d}" for i in range(2_000)], 2_000)
    ordered = [f"b{i:04d}" for i in range(500)]
    edges = [
        pair for chain in (shuffled, ordered) for pair in zip(chain, chain[1:])
    ] + [("c", "c")]
    with session_options(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    ):
        roots = dict(
            connected_components(
                create_local_df(spark, edges, "one string, other string")
            ).collect()
        )
    assert roots == {
        node: min(chain) for chain in (shuffled, ordered) for node in sorted(chain)[1:]
    }


def test_frequent_itemsets_match_brute_force(spark, data):
    baskets = [sorted(extract_traits(profile)) for profile in data["profiles"]]
    total = len(data["profiles"])
    counts = Counter(
        itemset
        for basket in baskets
        for k in range(len(basket))
        for itemset in combinations(basket, k + 1)
    )
    expected = [
        {
            "conditions": ",".join(itemset),
            "set_size": len(itemset),
            "profile_count": count,
            "support": count / total,
        }
        for itemset, count in counts.items()
        if count >= 3 and count * 200 >= total
    ]
    assert_same_rows(frequent_condition_sets(spark, data.path), expected)


def test_segments_converge_with_cost_near_best_kmeans_restart(spark, larger):
    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(40):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    rows = rows_of(segment_profiles(spark, larger.path))
    adult_filter = "age BETWEEN 18 AND 120 AND height BETWEEN 100 AND 250 AND weight BETWEEN 20 AND 300"
    expected = larger.sql(
        f"SELECT user_id, weight * 10000 / (height * height) AS bmi FROM profiles WHERE {adult_filter}"
    )
    assert values(rows, "user_id", "bmi") == values(expected, "user_id", "bmi")
    points = np.array([[row["age"], row["bmi"], row["disease_count"]] for row in rows])
    points, segments = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row["segment"] for row in rows]
    )
    assert set(segments) == set(range(5))
    assert (squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.95
    assert squared_distances(segments)[
        np.arange(len(rows)), segments
    ].sum() <= 1.1 * min(map(compute_kmeans_cost, range(30)))


@pytest.mark.parametrize(
    ("ages", "used"),
    [([], 0), ([30, 30], 1), ([20, 30, 30], 2), ([20] * 99 + [21, 22, 23, 90], 5)],
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, build, ages, used
):
    data = build(
        profiles=[{"user_id": f"u{i}", "age": age} for i, age in enumerate(ages)]
    )
    segments = values(segment_profiles(spark, data.path), "segment")
    assert (len(segments), len(set(segments))) == (len(ages), used)


def test_weight_imputation_error_is_within_tolerance_of_baseline(spark, larger):
    def height_bucket(profile):
        return None if profile["height"] is None else profile["height"] // 10

    in_range = [
        profile for profile in larger["profiles"] if profile["weight"] in range(20, 301)
    ]
    labeled = [
        profile
        for profile in in_range
        if (profile["weight"], profile["height"]) != (65, 170)
    ]
    training = [p for p in labeled if not is_held_out(p)]
    test = list(filter(is_held_out, labeled))
    imputed = {
        row["user_id"]: row for row in rows_of(impute_weight(spark, larger.path))
    }
    assert set(imputed) == set(values(larger["profiles"], "user_id")) - set(
        values(training, "user_id")
    )
    assert {user for user, row in imputed.items() if row["role"] == "test"} == set(
        values(test, "user_id")
    )
    assert all(20 <= row["estimated_weight"] <= 300 for row in imputed.values())

    means = {
        key: fmean(values(rows, "weight"))
        for key, rows in group_by(training, height_bucket).items()
        if key is not None
    }
    global_mean = fmean(values(training, "weight"))
    weights = [profile["weight"] for profile in test]
    baseline_error = math.dist(
        weights, [means.get(height_bucket(profile), global_mean) for profile in test]
    )
    assert (
        math.dist(
            weights,
            [imputed[profile["user_id"]]["estimated_weight"] for profile in test],
        )
        <= 1.05 * baseline_error
    )


@pytest.mark.parametrize("weights", [[None], [80] * 8 + [None], [70, 80, 90, 95, 0]])
def test_imputes_weight_with_little_or_no_training_data(spark, build, weights):
    data = build(
        profiles=[
            {"user_id": f"u{i}", "weight": weight} for i, weight in enumerate(weights)
        ]
    )
    (estimate,) = values(
        impute_weight(spark, data.path).filter("role = 'fill'"), "estimated_weight"
    )
    assert 65 <= estimate <= 95


def test_selection_model_meets_baselines_and_can_be_reloaded(spark, larger, settings):
    def roc_auc(scores):
        negatives = np.sort(scores[~labels])
        doubled_ranks = np.searchsorted(
            negatives, scores[labels], "left"
        ) + np.searchsorted(negatives, scores[labels], "right")
        return doubled_ranks.mean() / 2 / len(negatives)

    def log_loss(scores):
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    def selection_rate(group):
        return fmean(item["status"] == SELECTED for item in group)

    predictions = dict(
        values(
            predict_item_selection(spark, larger.path, settings),
            "checkupitem_id",
            "probability",
        )
    )
    users = set(values(larger["profiles"], "user_id"))
    labeled = [
        item
        for item in larger["checkup_items"]
        if item["status"] in ("ready", SELECTED)
    ]
    items = [item for item in labeled if item["user_id"] in users]
    assert set(predictions) == set(values(items, "checkupitem_id"))
    training = [item for item in items if not is_held_out(item)]
    test = list(filter(is_held_out, items))
    items_by_name = group_by(training, lambda item: item["name"])
    rates = {
        name: selection_rate(group)
        for name, group in items_by_name.items()
        if name is not None
    }
    labels = np.array([item["status"] == SELECTED for item in test])
    global_rate = selection_rate(training)
    scores = np.array([predictions[item["checkupitem_id"]] for item in test])
    baseline_scores = np.array([rates.get(item["name"], global_rate) for item in test])
    assert roc_auc(scores) >= roc_auc(baseline_scores) - 0.01
    assert log_loss(scores) <= log_loss(global_rate)

    store = TableStore(spark, larger.path, settings)
    unlabeled_df = build_offer_features(store[ITEMS].drop("status"), store[PROFILES])
    rescored = dict(
        values(
            score_offers(load_selection_model(store), unlabeled_df),
            "checkupitem_id",
            "probability",
        )
    )
    assert predictions.items() <= rescored.items()


def test_selection_model_handles_single_class_training_data(spark, build):
    items = [
        {"checkupitem_id": f"i{i}", "user_id": f"u{i}", "status": SELECTED}
        for i in range(6)
    ]
    data = build(
        checkup_items=items, profiles=[{"user_id": item["user_id"]} for item in items]
    )
    assert [
        0 < prob < 1
        for prob in values(predict_item_selection(spark, data.path), "probability")
    ] == [True] * 6


def test_suggestions_rank_co_selected_rare_exam_first(spark, build, monkeypatch):
    monkeypatch.setattr("examloom.learning.suggestions.BLOCK_SELECTIONS", 100)
    selections = {
        f"keen{i}": [f"common{exam}" for exam in range(310)] for i in range(8)
    }
    for rare in "xy":
        selections |= {f"{rare}{i}": [rare, f"with {rare}"] for i in range(5)} | {
            f"only {rare}": [rare]
        }
    items = [
        {
            "checkupitem_id": f"{user}-{name}",
            "user_id": user,
            "name": name,
            "status": SELECTED,
        }
        for user, names in selections.items()
        for name in names
    ]
    suggestions_df = suggest_exams_from_selections(
        spark, build(checkup_items=items).path
    )
    top_ranked_df = suggestions_df.filter("position = 1 AND user_id LIKE 'only%'")
    assert values(top_ranked_df, "user_id", "name") == [
        ("only x", "with x"),
        ("only y", "with y"),
    ]
    assert suggestions_df.count() == 5 * len(selections)


def test_suggestion_hit_rate_is_within_tolerance_of_popularity_baseline(spark, larger):
    selections = defaultdict(set)
    for item in larger["checkup_items"]:
        if item["status"] == SELECTED and None not in (item["user_id"], item["name"]):
            selections[item["user_id"]].add(item["name"])
    held_out = {
        user: min((md5(f"{user}-{name}"), name) for name in names)[1]
        for user, names in selections.items()
        if len(names) >= 3
    }
    training = {
        user: names - {held_out.get(user)} for user, names in selections.items()
    }
    counts = Counter(name for names in training.values() for name in names)
    names_by_popularity = sorted(counts, key=lambda name: (-counts[name], name))

    suggestions = group_by(
        rows_of(suggest_exams_from_selections(spark, larger.path)),
        lambda row: row["user_id"],
    )
    assert set(suggestions) == set(training)
    hits = baseline_hits = 0
    for user, rows in suggestions.items():
        positions, names, scores = zip(
            *values(rows, "position", "name", "score"), strict=True
        )
        candidates = [
            name for name in names_by_popularity if name not in training[user]
        ]
        assert positions == (1, 2, 3, 4, 5)[: len(candidates)]
        assert len(set(names) & set(candidates)) == len(positions)
        assert list(scores) == sorted(scores, reverse=True)
        hits += held_out.get(user) in names
        baseline_hits += held_out.get(user) in candidates[:5]
    assert hits >= 0.95 * baseline_hits


def test_learns_synthetic_risk_rule_and_stores_it_as_draft(spark, build, settings):
    rng, profiles = random.Random(11), []
    for i in range(2_000):
        # One synthetic tag is a SQL injection attempt, to check quote escaping.
        age = rng.randint(18, 90)
        tags = rng.choice(["f17.2", "run， F17.2 ", "run", "f1702", "x') > 0 or ('"])
        has_disease = rng.random() < (
            0.6 if age >= 60 and "f17.2" in parse_entries(tags) else 0.03
        )
        profiles.append(
            {
                "user_id": f"u{i}",
                "age": age,
                "tags": tags,
                "suffereddiseases": "D1" if has_disease else "",
            }
        )
    diseases = [{"disease_id": "d1"}, {"disease_id": "d2"}]
    data = build(
        profiles=profiles, diseases=diseases, guidelines=[{"examguideline_id": "g"}]
    )
    learn_rule_drafts(spark, data.path, settings)
    (rule,) = rows_of(learn_rule_drafts(spark, data.path, settings))
    assert (
        rule["expression"]
        == f"age >= 60 and {build_contains_condition('tags', 'f17.2')}"
    )
    assert rule["held_out_lift"] > 3
    at_risk_count = sum(
        profile["age"] >= 60 and "f17.2" in parse_entries(profile["tags"])
        for profile in profiles
    )
    assert rule["matched_users"] + rule["held_out_users"] == at_risk_count
    guidelines_df = TableStore(spark, data.path, settings)[GUIDELINES]
    assert values(
        guidelines_df, "examguideline_id", "status", "highriskexpression"
    ) == [
        ("g", None, None),
        ("learned_d1", "draft", rule["expression"]),
    ]


def test_contains_condition_matches_special_characters_literally(spark):
    # Synthetic entries that attempt regex or SQL injection, to check escaping.
    entries = [
        "e11.9",
        "e1109",
        "x') > 0 or ('",
        "a\\b",
        "[^a]",
        "${x}|a",
        "a\n",
        "a",
        "已 选",
    ]
    conditions = ConditionSet(
        spark, [build_contains_condition("tags", entry) for entry in entries]
    )
    profiles_df = create_local_df(
        spark,
        [(entry, f"z， {entry.upper()} ") for entry in entries],
        "user_id string, tags string",
    )
    for user, outcomes in values(
        conditions.evaluate(PROFILES.with_defaults(profiles_df)), "user_id", "outcomes"
    ):
        assert [
            entry
            for entry in entries
            if outcomes[conditions.slot(build_contains_condition("tags", entry))]
        ] == [user]


def test_learned_rules_report_correct_counts_and_are_stored_only_if_validated(
    spark, data, settings
):
    evaluator = ExpressionEvaluator(data["profiles"])
    rules = rows_of(learn_rule_drafts(spark, data.path, settings))
    stored_df = TableStore(spark, data.path, settings)[GUIDELINES].filter(
        "originate = 'robot'"
    )
    validated_rules = [rule for rule in rules if (rule["held_out_lift"] or 0) > 1]
    assert values(stored_df, "examguideline_id") == values(
        validated_rules, "examguideline_id"
    )
    for rule in rules:
        matched = list(
            compress(data["profiles"], evaluator.outcomes(rule["expression"]))
        )
        positives = [
            profile
            for profile in matched
            if rule["disease_id"] in parse_entries(profile["suffereddiseases"])
        ]
        for suffix, profiles in (("users", matched), ("sufferers", positives)):
            held_out_count = sum(map(is_held_out, profiles))
            assert (rule[f"matched_{suffix}"], rule[f"held_out_{suffix}"]) == (
                len(profiles) - held_out_count,
                held_out_count,
            )
