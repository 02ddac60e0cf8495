"""Test that streams match the reference model for any batching and tolerate redelivery, restarts and batch replay."""

import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from examloom.schemas import EDITS, GUIDELINES, ITEMS, PROFILES, USER_RULES
from examloom.settings import StreamSettings
from examloom.sources.store import TableStore
from examloom.states import PUBLISHED
from examloom.streaming.edits import (
    stream_changed_users,
    stream_edit_load,
    stream_edit_sessions,
    stream_ingest_edits,
)
from examloom.streaming.recommendations import (
    RELOADING_RECOMMENDATIONS_JOB,
    TRACED_ITEMS,
    stream_high_risk_alerts,
    stream_recommendations,
    stream_rule_counters,
)
from examloom.streaming.stages import (
    GENERATE_ITEMS_JOB,
    stream_cycle,
    stream_generate_items,
    stream_match_queue,
    stream_rules_to_packages,
)
from tests.support.compare import assert_same_rows, values
from tests.support.datasets import january_timestamp, write_table
from tests.support.model import ExpressionEvaluator, ReferenceModel, md5, select_columns
from tests.support.scenario import make_edit, make_rule, build_scenario


@pytest.fixture
def live(settings, tmp_path):
    """Return settings for a stream that reads from a feed directory."""
    (tmp_path / "feed").mkdir()
    return replace(
        settings,
        stream=StreamSettings(str(tmp_path / "feed"), str(tmp_path / "checkpoint")),
    )


def deliver(settings, table, *rows):
    feed_dir = Path(settings.stream.feed_dir)
    write_table(feed_dir / "_next", table, rows)
    (feed_dir / "_next").rename(feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")


def simulate_crash_after_write(settings, batch_id):
    """Return settings with a copy of the checkpoint that omits the batch's commit, so the batch is replayed."""

    def ignore_batch_commit(directory, _):
        return (
            [str(batch_id), f".{batch_id}.crc"]
            if Path(directory).name == "commits"
            else []
        )

    checkpoint = settings.stream.checkpoint_dir
    checkpoint_copy = shutil.copytree(
        checkpoint, f"{checkpoint}-crashed", ignore=ignore_batch_commit
    )
    return replace(
        settings, stream=replace(settings.stream, checkpoint_dir=checkpoint_copy)
    )


def test_recommendations_match_reference_model(spark, data):
    result_df = stream_recommendations(spark, data.path)
    model = ReferenceModel(data)
    recommendations = model.recommendations(model.edited_profiles(only_fresh=True))
    assert_same_rows(
        result_df,
        [
            select_columns(profile | item, *result_df.columns)
            for profile, items in recommendations
            for item in items
        ],
    )


def test_rule_counters_match_reference_model(spark, data):
    model = ReferenceModel(data)
    matches = model.matches(model.edited_profiles(only_fresh=True))
    counts = Counter(profile["user_id"] for profile, rules in matches for _ in rules)
    expected = [
        {
            "checkuppackage_id": user_id,
            "matchedrules": count,
            "generatedrules": count,
            "status": "ready",
        }
        for user_id, count in counts.items()
    ]
    assert_same_rows(stream_rule_counters(spark, data.path), expected)


def test_high_risk_alerts_match_reference_model(spark, data):
    model, alerts = ReferenceModel(data), {}
    existing_matches = {profile["user_id"]: rules for profile, rules in model.matches()}
    for edited_profile, rules in model.matches(model.edited_profiles(only_fresh=True)):
        for rule in rules:
            if (
                rule["risktype"] == "high"
                and rule not in existing_matches[edited_profile["user_id"]]
            ):
                alert = select_columns(
                    edited_profile, "user_id", "edit_id"
                ) | select_columns(rule, "guideline_id", "disease_id")
                key = edited_profile["user_id"], rule["guideline_id"]
                alerts.setdefault(
                    key, {**alert, "alerted_at": edited_profile["lastmodifiedon"]}
                )
    assert_same_rows(stream_high_risk_alerts(spark, data.path), alerts.values())


def test_match_queue_verdicts_match_reference_model(spark, data):
    evaluator = ExpressionEvaluator(data["profiles"])
    expected = [
        select_columns(rule, "rule_id", "user_id")
        | {
            "verdict": (
                evaluator.verdict(rule)
                if evaluator.is_valid(rule["ruleexpression"])
                else "rejected"
            )
        }
        for rule in ReferenceModel(data).queued("toMatch", "pending")
    ]
    assert_same_rows(stream_match_queue(spark, data.path), expected)


def test_streaming_item_generation_matches_single_batch(spark, data, settings):
    stream_generate_items(spark, data.path, settings)
    model = ReferenceModel(data)
    model.generate()
    expected = [
        {name: item.get(name) for name in ITEMS.columns}
        for item in model.items.values()
    ]
    assert_same_rows(TableStore(spark, data.path, settings)[ITEMS], expected)


def test_cycle_stream_matches_reference_model(spark, data):
    result_df = stream_cycle(spark, data.path)
    model = ReferenceModel(data)
    latest_profiles = {
        profile["user_id"]: profile
        for profile in model.edited_profiles(only_fresh=True)
    }
    expected = [
        select_columns(
            {**item, "sysflag": "done", "checkuppackage_id": item["user_id"]},
            *result_df.columns,
        )
        for _, items in model.recommendations(latest_profiles.values())
        for item in items
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("holder", "solution", "key"), [("u1", "s1", "user_id"), ("u3", "s1", ITEMS.key)]
)
def test_cycle_stream_replaces_items_by_user_unless_item_id_belongs_to_another_user(
    spark, build, live, holder, solution, key
):
    item_specs = [
        ("u1-s1", holder, solution),
        ("u1-s3", "u1", "s3"),
        ("u3-s2", "u3", "s2"),
    ]
    existing_items = [
        {ITEMS.key: md5(raw_key), "user_id": user_id, "solution_id": solution_id}
        for raw_key, user_id, solution_id in item_specs
    ]
    data = build(**build_scenario(checkup_items=existing_items))
    live = replace(live, stream=replace(live.stream, start_empty=False))
    deliver(
        live, EDITS, make_edit(1, "u1", january_timestamp(20), age=50, tags="smoker")
    )
    items_df = stream_cycle(spark, data.path, live)
    assert values(items_df, "user_id", "solution_id") == [
        ("u1", "s1"),
        ("u1", "s2"),
        ("u3", "s2"),
    ]
    assert TableStore(spark, data.path, live).locate(ITEMS).key == key


def test_batch_replay_does_not_increment_revision_twice(spark, build, live):
    data = build(**build_scenario())
    for rule_id in "ba":
        deliver(
            live,
            USER_RULES,
            make_rule(
                rule_id, "u1", status="match", sysflag="toGenerate", description=rule_id
            ),
        )
        stream_generate_items(spark, data.path, live)
    items_df = stream_generate_items(
        spark, data.path, simulate_crash_after_write(live, 1)
    )
    assert values(items_df, "revision", "arrivals", "inserted") == [(2, 2, True)]
    assert values(TableStore(spark, data.path, live)[ITEMS], "description") == ["a"]


def test_edits_are_ingested_once_into_daily_partitions_despite_redelivery_and_replay(
    spark, build, live
):
    data = build(**build_scenario())
    first_edit = make_edit(
        1, "u1", january_timestamp(2), receivedon=january_timestamp(2, 23)
    )
    deliver(live, EDITS, first_edit, first_edit)
    stream_ingest_edits(spark, data.path, live)
    deliver(
        live,
        EDITS,
        first_edit,
        make_edit(2, "u1", january_timestamp(30)),
        make_edit(3, None, None),
    )
    stream_ingest_edits(spark, data.path, live)
    last_batch_id = max(
        int(path.name)
        for path in Path(live.stream.checkpoint_dir).glob("commits/[0-9]*")
    )
    ingested_df = stream_ingest_edits(
        spark, data.path, simulate_crash_after_write(live, last_batch_id)
    )
    assert values(ingested_df, "edit_id", "outcome") == [
        (1, "accepted"),
        (2, "accepted"),
        (3, "no_user"),
    ]
    partitions = sorted(
        path.name for path in Path(live.state_dir, "feeds", "landed_edits").iterdir()
    )
    assert partitions == ["received_day=2024-01-02", "received_day=2024-01-30"]


def test_state_dir_rejects_different_checkpoint(spark, build, live, tmp_path):
    data = build(**build_scenario())
    deliver(live, USER_RULES, make_rule("r1", "u1"))
    stream_match_queue(spark, data.path, live)
    new_checkpoint_settings = replace(
        live, stream=replace(live.stream, checkpoint_dir=str(tmp_path / "another"))
    )
    with pytest.raises(StreamingQueryException, match="under another checkpoint"):
        stream_match_queue(spark, data.path, new_checkpoint_settings)


def test_load_counts_redeliveries(spark, build, live):
    data = build()
    for edit_ids in ((1, 2), (2, 3)):
        deliver(
            live,
            EDITS,
            *(
                make_edit(edit_id, "u", january_timestamp(edit_id))
                for edit_id in edit_ids
            ),
        )
        load_df = stream_edit_load(spark, data.path, live)
    assert values(
        load_df, "delivery_count", "edit_count", "user_count", "late_count"
    ) == [(4, 3, 1, 3)]


def test_late_edit_merges_two_sessions(spark, build, live):
    data = build()
    deliver(
        live,
        EDITS,
        make_edit(1, "u", january_timestamp(5)),
        make_edit(2, "u", january_timestamp(5, 0, 20)),
        make_edit(3, "u", january_timestamp(5, 0, 30, 1)),
    )
    assert stream_edit_sessions(spark, data.path, live).count() == 3
    deliver(
        live,
        EDITS,
        make_edit(4, "u", january_timestamp(5, 0, 10)),
        make_edit(1, "u", january_timestamp(5)),
    )
    assert values(
        stream_edit_sessions(spark, data.path, live), "edit_count", "last_edit_id"
    ) == [(1, 3), (3, 2)]


def test_running_stream_picks_up_catalog_changes(spark, build, live):
    data = build(**build_scenario())
    live = replace(live, stream=replace(live.stream, interval="100 milliseconds"))
    store = TableStore(spark, data.path, live)
    catalog_store = TableStore(spark, data.path, live)
    query = RELOADING_RECOMMENDATIONS_JOB.follow(live.stream.feed_dir, store, live)
    try:
        deliver(live, EDITS, make_edit(1, "u2", january_timestamp(20), age=25))
        query.processAllAvailable()
        toggled_status = F.when(F.col("status") == PUBLISHED, "withdrawn").otherwise(
            PUBLISHED
        )
        catalog_store.commit(
            "publish",
            {
                GUIDELINES: catalog_store[GUIDELINES].withColumn(
                    "status", toggled_status
                )
            },
        )
        deliver(live, EDITS, make_edit(2, "u2", january_timestamp(21), age=25))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(TRACED_ITEMS.read(store), "edit_id", "solution_id") == [
        (1, "s3"),
        (2, "s4"),
    ]
    assert len(set(values(TRACED_ITEMS.read(store), "catalog_version"))) == 2


def test_first_delivery_is_ingested_regardless_of_age(spark, build, live):
    data = build(**build_scenario())
    for day in (30, 2):
        deliver(
            live,
            EDITS,
            make_edit(
                day, "u1", january_timestamp(day), receivedon=january_timestamp(day)
            ),
        )
        ingested_df = stream_ingest_edits(spark, data.path, live)
    assert values(ingested_df, "edit_id") == [2, 30]


def test_changed_users_stream_handles_late_edit_and_batch_replay(spark, build, live):
    data = build(**build_scenario())
    deliver(
        live,
        EDITS,
        make_edit(1, "u1", january_timestamp(20)),
        make_edit(2, "u2", january_timestamp(20)),
        make_edit(3, "u3", january_timestamp(9)),
    )
    stream_changed_users(spark, data.path, live)
    deliver(
        live,
        EDITS,
        make_edit(4, "u1", january_timestamp(15)),
        make_edit(5, "u2", january_timestamp(21)),
    )
    stream_changed_users(spark, data.path, live)
    changed_users_df = stream_changed_users(
        spark, data.path, simulate_crash_after_write(live, 1)
    )
    assert values(changed_users_df, "user_id", "edit_id") == [("u1", 1), ("u2", 5)]


def test_batch_is_retried_after_concurrent_commit(spark, build, live):
    data = build(**build_scenario())
    attempt_versions = []

    def step_with_one_conflict(batch):
        attempt_versions.append(batch.store.head.version)
        if len(attempt_versions) == 1:
            TableStore(spark, data.path, live).commit(
                "another job", {PROFILES: batch.store[PROFILES].limit(1)}
            )
        return GENERATE_ITEMS_JOB.step(batch)

    deliver(
        live, USER_RULES, make_rule("r1", "u1", status="match", sysflag="toGenerate")
    )
    store = TableStore(spark, data.path, live)
    replace(GENERATE_ITEMS_JOB, step=step_with_one_conflict).run(store, live)
    assert (
        attempt_versions,
        store[PROFILES].count(),
        values(store[ITEMS], "revision"),
    ) == ([0, 1], 1, [1])


def test_rule_batch_replay_is_idempotent_for_counters_and_revisions(spark, build, live):
    data = build(
        **build_scenario(
            checkup_packages=[{"checkuppackage_id": "u1", "status": "pending"}]
        )
    )
    deliver(live, USER_RULES, make_rule("r1", "u1"))
    stream_rules_to_packages(spark, data.path, live)
    summary_df = stream_rules_to_packages(
        spark, data.path, simulate_crash_after_write(live, 0)
    )
    assert values(
        summary_df, "done_rules", "revision_sum", "matchedrules", "package_status"
    ) == [(1, 1, 1, "ready")]
