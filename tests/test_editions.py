"""Test the catalog version history jobs against hand-computed results and the reference model."""

from datetime import UTC, datetime

import pytest

from examloom.history.editions import (
    guideline_version_reach,
    get_guidelines_as_of,
    recommendations_on_arrival,
)
from examloom.schemas import GUIDELINE_VERSIONS
from examloom.settings import DEBUG, Settings
from examloom.sources.store import TableStore
from examloom.states import PUBLISHED
from tests.support.compare import assert_same_rows, rows_of, values
from tests.support.datasets import january_timestamp
from tests.support.model import (
    ExpressionEvaluator,
    ReferenceModel,
    is_outside_age_range,
    select_columns,
    versions_as_of,
)
from tests.support.scenario import make_edit, make_rows, build_scenario


@pytest.fixture
def revised(build):
    """Build a dataset with profile edits arriving throughout one guideline's version history.

    The guideline is published, updated twice at the same timestamp, withdrawn, given an invalid expression and fixed.
    """
    versions = make_rows(
        "version_id examguideline_id validfrom status highriskexpression",
        (1, "g1", january_timestamp(2), PUBLISHED, "tags like '%smoker%'"),
        (2, "g1", january_timestamp(20), PUBLISHED, "age >= 30"),
        (3, "g1", january_timestamp(5), PUBLISHED, "1=1"),
        (4, "g1", january_timestamp(5), PUBLISHED, "age >= 30"),
        (5, "g1", january_timestamp(10), "withdrawn", "age >= 30"),
        (6, "g1", january_timestamp(15), PUBLISHED, "age >="),
    )
    arrival_times = [
        january_timestamp(1),
        january_timestamp(2),
        january_timestamp(4, 23, 59, 59),
        january_timestamp(5),
        january_timestamp(10),
        january_timestamp(15),
        january_timestamp(31),
    ]
    edits = [
        make_edit(
            edit_id,
            "u1",
            january_timestamp(1),
            receivedon=arrival_time,
            age=50,
            tags="smoker",
        )
        for edit_id, arrival_time in enumerate(arrival_times)
    ]
    edge_case_edits = [
        edits[1],
        make_edit(7, "u1", january_timestamp(1), age=75),
        make_edit(8, None, january_timestamp(1), age=50),
        make_edit(9, "u1", None, age=50),
    ]
    return build(
        **build_scenario(
            guideline_versions=versions, profile_edits=edits + edge_case_edits
        )
    )


def test_recommendations_use_version_effective_at_edit_arrival(spark, revised):
    recommendations = values(
        recommendations_on_arrival(spark, revised.path),
        "edit_id",
        "solution_id",
        "version_id",
    )
    assert recommendations == [(1, "s1", 1), (2, "s1", 1), (3, "s1", 4), (6, "s1", 2)]


def test_version_reach_is_compared_with_previous_effective_version(spark, revised):
    reach_rows = rows_of(
        guideline_version_reach(spark, revised.path).filter("risktype = 'high'")
    )
    counts = values(reach_rows, "version_id", "matched", "gained", "lost")
    assert counts == [
        (1, 3, 3, 0),
        (2, 3, 3, 0),
        (4, 3, 1, 1),
        (5, 0, 0, 3),
        (6, 0, 0, 0),
    ]
    assert [row["version_id"] for row in reach_rows if row["reason"]] == [6]

    with_unpublished_df = guideline_version_reach(
        spark, revised.path, Settings(mode=DEBUG)
    )
    assert values(
        with_unpublished_df.filter("risktype = 'high' AND version_id = 5"),
        "matched",
        "lost",
    ) == [(3, 0)]


def test_empty_version_history_returns_no_rows(spark, build):
    data = build(
        **build_scenario(
            profile_edits=[
                make_edit(1, "u1", january_timestamp(1), age=50, tags="smoker")
            ]
        )
    )
    assert rows_of(recommendations_on_arrival(spark, data.path)) == []
    assert rows_of(guideline_version_reach(spark, data.path)) == []


def test_latest_versions_match_current_catalog(spark, larger):
    versions_df = TableStore(spark, larger.path)[GUIDELINE_VERSIONS]
    assert_same_rows(
        get_guidelines_as_of(versions_df, january_timestamp(31, 23, 59, 59)),
        larger["guidelines"],
    )
    assert (
        rows_of(get_guidelines_as_of(versions_df, datetime(1971, 1, 1, tzinfo=UTC)))
        == []
    )


def test_recommendations_on_arrival_match_reference_model(spark, data):
    evaluator = ExpressionEvaluator(ReferenceModel(data).edited_profiles())
    expected = []
    for index, edited_profile in enumerate(evaluator.profiles):
        effective_versions = versions_as_of(
            data["guideline_versions"], edited_profile["receivedon"]
        )
        expected += [
            select_columns(edited_profile, "edit_id", "user_id", "receivedon")
            | {
                "solution_id": solution["examsolution_id"],
                "risktype": solution["risktype"],
            }
            | {
                "guideline_id": version["examguideline_id"],
                "version_id": version["version_id"],
            }
            for solution in data["exam_solutions"]
            if (version := effective_versions.get(solution["examguideline_id"]))
            and version["status"] == PUBLISHED
            if evaluator.holds_at(
                version.get(f"{solution['risktype']}riskexpression"), index
            )
            if not is_outside_age_range(solution, edited_profile["age"])
        ]
    assert_same_rows(recommendations_on_arrival(spark, data.path), expected)
