"""Tests for the edit history jobs, checked against brute-force implementations."""

from collections import Counter
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import functions as F

from examloom.history.feed_checks import approx_heavy_editors
from examloom.history.versions import verdict_transitions
from examloom.operators.timelines import slice_timelines
from tests.support.compare import assert_same_rows, rows_of, values
from tests.support.model import ReferenceModel, group_by, select_columns
from tests.support.scenario import make_edit


def test_verdict_transitions_match_reference_model(spark, data):
    model, expected = ReferenceModel(data), []
    for timeline in group_by(
        model.matches(model.edited_profiles()), lambda version: version[0]["user_id"]
    ).values():
        for (_, before), (profile, after) in pairwise(timeline):
            transitions = [(rule, "entered") for rule in after if rule not in before]
            transitions += [(rule, "left") for rule in before if rule not in after]
            edit = select_columns(profile, "edit_id", "user_id", "lastmodifiedon")
            expected += [
                {
                    **edit,
                    **select_columns(rule, "guideline_id", "risktype"),
                    "transition": kind,
                }
                for rule, kind in transitions
            ]
    assert_same_rows(verdict_transitions(spark, data.path), expected)


def test_heavy_editor_estimates_are_within_error_bounds(spark, data):
    edits = [edit for edit in data["profile_edits"] if edit["user_id"] is not None]
    daily_counts = Counter(edit["receivedon"].date() for edit in edits)
    reported = {
        (row["received_day"], row["user_id"]): row
        for row in rows_of(approx_heavy_editors(spark, data.path))
    }
    for (day, user), count in Counter(
        (edit["receivedon"].date(), edit["user_id"]) for edit in edits
    ).items():
        if row := reported.pop((day, user), None):
            assert row["day_rows"] == daily_counts[day]
            assert (
                abs(row["row_estimate"] - count) <= 0.005 * daily_counts[day] <= count
            )
        else:
            assert count < 0.01 * daily_counts[day]
    assert not reported


def test_detects_heavy_editors_when_users_exceed_sketch_capacity(spark, build):
    users = ["heavy"] * 400 + ["busy"] * 199 + [f"u{i}" for i in range(39_401)]
    data = build(
        profile_edits=[
            make_edit(edit_id, user, None) for edit_id, user in enumerate(users)
        ]
    )
    ((user, estimate),) = values(
        approx_heavy_editors(spark, data.path), "user_id", "row_estimate"
    )
    assert user == "heavy"
    assert abs(estimate - 400) <= 40


def test_slices_skewed_timeline_with_identical_timestamps(spark):
    edits_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'kiosk', string(id)) AS user_id", "0 AS time", "id"
    )
    sliced_df = slice_timelines(edits_df, "time", "id").filter("user_id = 'kiosk'")
    slices = sorted(
        sliced_df.groupBy("slice").agg(F.min("id"), F.max("id"), F.count("*")).collect()
    )
    assert max(size for *_, size in slices) < 6_000
    assert all(earlier[2] < later[1] for earlier, later in pairwise(slices))
