"""Check that each stage leaves all five tables in the same state as the row-by-row reference model."""

import pytest

from examloom.plans.bootstrap import bootstrap_changed_accounts, bootstrap_packages
from examloom.plans.recommend import preview_unpublished_guidelines, recommend_items
from tests.support.compare import assert_same_rows, values
from tests.support.model import ReferenceModel, is_changed, select_columns
from tests.support.scenario import build_scenario


@pytest.mark.parametrize(
    ("job", "everything"),
    [(recommend_items, False), (preview_unpublished_guidelines, True)],
)
def test_recommendations_match_reference_model(spark, data, job, everything):
    result_df = job(spark, data.path)
    recommended = ReferenceModel(data).recommendations(
        filter(is_changed, data["profiles"]), everything
    )
    assert_same_rows(
        result_df,
        [
            select_columns(item, *result_df.columns)
            for _, items in recommended
            for item in items
        ],
    )


def test_bootstrap_skips_existing_ids_and_is_idempotent(spark, build, settings):
    packages = [
        {"checkuppackage_id": "by-staff", "user_id": "u1"},
        {"checkuppackage_id": "u2", "user_id": ""},
    ]
    data = build(
        **build_scenario(
            app_users=[{"user_id": user} for user in ("u1", "u2", "u9")],
            checkup_packages=packages,
        )
    )
    for _ in range(2):
        assert values(
            bootstrap_packages(spark, data.path, settings), "checkuppackage_id"
        ) == ["by-staff", "u2", "u9"]
    assert values(
        bootstrap_changed_accounts(spark, data.path, settings), "checkuppackage_id"
    ) == ["u1"]
    assert bootstrap_changed_accounts(spark, data.path, settings).isEmpty()


def test_bootstrap_inserts_no_packages_when_a_package_has_null_user_id(spark, build):
    data = build(
        app_users=[{"user_id": "u1"}], checkup_packages=[{"checkuppackage_id": "p"}]
    )
    assert values(bootstrap_packages(spark, data.path), "checkuppackage_id") == ["p"]
