"""Tests for the output of the maintenance jobs and the resulting table state."""

import json
from collections import Counter, defaultdict

import pytest

from examloom.maintenance.erasure import erase_closed_accounts
from examloom.maintenance.profile_updates import merge_profile_edits, refresh_ages
from examloom.maintenance.recovery import recover_lost_work
from examloom.maintenance.regeneration import (
    ITEM_CONFLICTS,
    regenerate_keeping_selections,
)
from examloom.maintenance.registration import QUARANTINED_FORMS, register_profiles
from examloom.maintenance.rollout import (
    backfill_missing_rules,
    refresh_stored_rules,
    retire_withdrawn_rules,
)
from examloom.schemas import ITEMS, PROFILES, STATE_TABLES, USER_RULES
from examloom.sources.store import TableStore
from examloom.states import NEVER_TIMESTAMP, NEVER_EDITED_TIMESTAMP, SELECTED
from tests.support.compare import assert_same_rows, rows_of, values
from tests.support.model import (
    NOW,
    ExpressionEvaluator,
    ReferenceModel,
    is_outside_age_range,
    group_by,
    is_changed,
    select_columns,
)

# Synthetic signup forms, most of them intentionally invalid.
SIGNUP_FORM_OUTCOMES = {
    None: "inserted",
    " {} ": "inserted",
    '{"Age": "old", "other": {"a": 1, "a": 2}, "marker": 3, "corrupt": []}': "inserted",
    '{"age": 3, "age": 3}': "inserted",
    '{"age": -2147483648, "height": null, "tags": null, "name": " \\u5973\\n"}': "inserted",
    json.dumps({"email": "𝒳" * 32, "sex": "", "name": "null"}): "inserted",
    json.dumps({"email": "x" * 33}): "bad_value",
    '{"age": 2147483648}': "bad_value",
    '{"age": 99999999999999999999}': "bad_value",
    '{"age": "30"}': "bad_value",
    '{"age": 30.0}': "bad_value",
    '{"age": 3e1}': "bad_value",
    '{"age": true}': "bad_value",
    '{"phone": 123}': "bad_value",
    '{"tags": ["runner"]}': "bad_value",
    '{"name": {"first": "x"}}': "bad_value",
    "": "malformed",
    "null": "malformed",
    "7": "malformed",
    '""': "malformed",
    "[]": "malformed",
    "[{}]": "malformed",
    "{} {}": "malformed",
    "{}, {}": "malformed",
    "{}]}": "malformed",
    '{"age": 3} x': "malformed",
    '{"age": 3,}': "malformed",
    '{"age": 03}': "malformed",
    '{"other": NaN}': "malformed",
    '{"other": "a\tb"}': "malformed",
    "{'age': 3}": "malformed",
    '{"name": "cut': "malformed",
}


def test_registration_inserts_valid_forms_and_quarantines_invalid_forms(
    spark, build, settings
):
    accounts = [
        {"user_id": f"u{i}", "signup_form": form}
        for i, form in enumerate(SIGNUP_FORM_OUTCOMES)
    ]
    data = build(
        app_users=[*accounts, {"user_id": "old", "signup_form": "{}"}],
        profiles=[{"user_id": "old"}],
    )
    actual = {
        row["user_id"]: row
        for row in rows_of(register_profiles(spark, data.path, settings))
    }
    assert {
        account["signup_form"]: actual[account["user_id"]]["outcome"]
        for account in accounts
    } == SIGNUP_FORM_OUTCOMES

    defaults = {"height": 170, "weight": 65, "age": 0, "tags": ""}
    defaults |= {
        "lastmodifiedon": NEVER_EDITED_TIMESTAMP,
        "lastevaluatedon": NEVER_TIMESTAMP,
    }
    for account in accounts:
        row, form = actual.pop(account["user_id"]), account["signup_form"]
        expected = (
            {**defaults, **json.loads(form or "{}")}
            if SIGNUP_FORM_OUTCOMES[form] == "inserted"
            else {}
        )
        assert row == {name: expected.get(name) for name in row} | select_columns(
            row, "user_id", "outcome"
        )
    assert not actual

    store = TableStore(spark, data.path, settings)
    rejected = [
        form
        for form in SIGNUP_FORM_OUTCOMES
        if SIGNUP_FORM_OUTCOMES[form] != "inserted"
    ]
    assert values(store[QUARANTINED_FORMS], "signup_form") == sorted(rejected, key=repr)
    assert values(store[PROFILES], "lastreleasedon") == [NEVER_TIMESTAMP] * (
        len(SIGNUP_FORM_OUTCOMES) - len(rejected) + 1
    )


@pytest.mark.parametrize("job", [refresh_ages, refresh_stored_rules])
def test_refresh_is_idempotent_and_preserves_row_counts(spark, data, settings, job):
    job(spark, data.path, settings)
    assert job(spark, data.path, settings).isEmpty()
    store = TableStore(spark, data.path, settings)
    assert all(
        store[table].count() == len(data[table.name])
        for table in (PROFILES, USER_RULES)
    )


def test_erasure_receipts_match_deleted_row_counts(spark, data, settings):
    receipts_df = erase_closed_accounts(spark, data.path, settings)
    store = TableStore(spark, data.path, settings)
    for table, column in zip(STATE_TABLES, receipts_df.columns[1:], strict=True):
        assert store[table].count() == len(data[table.name]) - sum(
            values(receipts_df, column)
        )
    assert erase_closed_accounts(spark, data.path, settings).isEmpty()


def test_rule_retirement_report_matches_deleted_row_counts(spark, data, settings):
    report = rows_of(retire_withdrawn_rules(spark, data.path, settings))
    store = TableStore(spark, data.path, settings)
    for table, column in ((USER_RULES, "rules_deleted"), (ITEMS, "items_deleted")):
        assert store[table].count() == len(data[table.name]) - sum(
            values(report, column)
        )
    assert (
        retire_withdrawn_rules(spark, data.path, settings)
        .filter("rules_deleted + items_deleted > 0")
        .isEmpty()
    )


def test_backfill_inserts_missing_rules_and_is_idempotent(spark, data, settings):
    result_df = backfill_missing_rules(spark, data.path, settings)
    model = ReferenceModel(data)
    evaluator = ExpressionEvaluator(data["profiles"])
    required = (
        model.rule_for(user, rule)
        for rule in model.catalog_rules()
        for user in model.profiles
    )
    missing = [
        {**rule, "createdon": NOW, "modifiedon": NOW}
        for rule in required
        if rule["rule_id"] not in model.rules
    ]
    for rule in missing:
        is_valid = evaluator.is_valid(rule["ruleexpression"])
        rule["status"], rule["sysflag"] = (
            (evaluator.verdict(rule), "toGenerate")
            if is_valid
            else ("pending", "toMatch")
        )
        model.rules[rule["rule_id"]] = rule
    assert_same_rows(
        result_df, [select_columns(rule, *result_df.columns) for rule in missing]
    )
    model.assert_stored_in(TableStore(spark, data.path, settings))
    assert backfill_missing_rules(spark, data.path, settings).isEmpty()


def test_regeneration_keeps_selections(spark, data, settings):
    result_df = regenerate_keeping_selections(spark, data.path, settings)
    model, expected = ReferenceModel(data), []
    missing, items_by_user = [], group_by(
        model.items.values(), lambda item: item["user_id"]
    )
    for profile, recommended in model.recommendations(
        filter(is_changed, data["profiles"])
    ):
        recommended_by_id = {item["checkupitem_id"]: item for item in recommended}
        for item in items_by_user[profile["user_id"]]:
            action = (
                "renewed"
                if recommended_by_id.pop(item["checkupitem_id"], None)
                else "kept"
            )
            if action == "renewed" and item["revision"] is not None:
                item["revision"] += 1
            if action == "kept" and item["status"] != SELECTED:
                action = "deleted"
                del model.items[item["checkupitem_id"]]
            expected.append({**item, "action": action})
        missing += recommended_by_id.values()
    conflicts = [
        item
        for item in missing
        if model.items.setdefault(item["checkupitem_id"], item) is not item
    ]
    expected += [
        {**item, "action": "conflict", "status": None, "revision": None}
        for item in conflicts
    ]
    expected += [
        {**item, "action": "inserted"} for item in missing if item not in conflicts
    ]
    assert_same_rows(
        result_df, [select_columns(row, *result_df.columns) for row in expected]
    )
    store = TableStore(spark, data.path, settings)
    model.assert_stored_in(store)
    assert_same_rows(
        store[ITEM_CONFLICTS],
        [select_columns(item, *ITEM_CONFLICTS.columns) for item in conflicts],
    )


def test_recovery_completes_lost_work_and_is_idempotent(spark, data, settings):
    result_df = recover_lost_work(spark, data.path, settings)
    model = ReferenceModel(data)
    repairs = defaultdict(Counter)
    for user, profile in model.profiles.items():
        if profile["lastevaluatedon"] > max(
            NEVER_TIMESTAMP, profile["lastpreparedon"]
        ) and not is_changed(profile):
            profile["lastevaluatedon"], repairs[user]["change_requeued"] = (
                NEVER_TIMESTAMP,
                True,
            )
    for rule in filter(model.solutions_of, model.queued("toRelease", "match")):
        user, rule["status"] = rule["user_id"], "done"
        repairs[user]["rules_completed"] += 1
        for item in (
            model.item_for(rule, solution) for solution in model.solutions_of(rule)
        ):
            if not is_outside_age_range(item, model.profiles.get(user, {}).get("age")):
                repairs[user]["items_inserted"] += (
                    model.items.setdefault(item["checkupitem_id"], item) is item
                )
    counters = model.counters
    for user, counter in counters.items():
        if (lag := counter["matchedrules"] - counter["generatedrules"]) > 0:
            counter["generatedrules"], repairs[user]["counter_raised_by"] = (
                counter["matchedrules"],
                lag,
            )
    recovered_users = {
        user
        for user, stats in repairs.items()
        if stats["rules_completed"] or stats["counter_raised_by"]
    }
    model.counters = {
        user: counters[user] for user in recovered_users & counters.keys()
    }
    model.release()
    model.counters = counters

    model.assert_stored_in(TableStore(spark, data.path, settings))
    expected = [
        dict.fromkeys(result_df.columns, 0) | model.end_of(user) | dict(stats)
        for user, stats in repairs.items()
    ]
    assert_same_rows(
        result_df, [select_columns(row, *result_df.columns) for row in expected]
    )
    assert recover_lost_work(spark, data.path, settings).isEmpty()
