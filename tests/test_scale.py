"""Tests for query plan properties that determine scalability on a cluster."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from examloom.history.versions import verdict_transitions
from examloom.jobs import JOBS
from examloom.schemas import COUNTERS, EDITS, ITEMS, PROFILES, USER_RULES
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.store import TableStore
from examloom.streaming.edits import EDIT_SESSIONS, EDIT_SESSIONS_JOB
from examloom.streaming.runner import TableReplay
from tests.support.datasets import january_timestamp
from tests.support.scenario import make_edit, build_scenario

ROW_COUNT = 12_000

# Simulate cluster scale: user tables are too large to broadcast, and a partition with a third of the rows is skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_query_plan(query, capsys):
    query.explain()
    return capsys.readouterr().out


def max_partition_rows(df):
    """Return the row count of the largest partition in the final stage."""
    return max(
        Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return settings pointing to skewed tables where one user has a third of the rules, items and edits."""
    df = spark.range(ROW_COUNT, numPartitions=8).withColumn(
        "user_id", F.expr("md5(string(if(id % 3 = 0, 0, id)))")
    )
    users_df = df.select("user_id").distinct()
    tables = {
        PROFILES: users_df.selectExpr(
            "user_id",
            "timestamp(if(user_id < '2', '1980', '2000')) lastevaluatedon",
            "9 age",
        ),
        COUNTERS: users_df.toDF(COUNTERS.key),
        ITEMS: df.selectExpr(
            "md5(string(id)) AS checkupitem_id", "user_id", "'ready' AS status"
        ),
        USER_RULES: df.selectExpr(
            "md5(string(id)) AS rule_id",
            "user_id",
            "'g1' guideline_id",
            "'toMatch' sysflag",
        ),
        EDITS: df.selectExpr(
            "id AS edit_id",
            "user_id",
            "timestamp_seconds(id) lastmodifiedon",
            "id % 2 * 20 age",
        ),
    }
    output_dir = tmp_path_factory.mktemp("skewed")
    for table, partial_df in tables.items():
        table.with_defaults(partial_df).write.parquet(str(output_dir / table.name))
    return Settings(
        locations={table.name: str(output_dir / table.name) for table in tables}
    )


def test_duplicate_edits_are_pre_aggregated_before_streaming_state(
    spark, build, capsys
):
    data = build(profile_edits=[make_edit(1, "u", january_timestamp(2))] * ROW_COUNT)
    store = TableStore(spark, data.path)
    replay = TableReplay(store, EDIT_SESSIONS_JOB)
    list(replay.deliver())
    query = EDIT_SESSIONS_JOB.follow(str(replay.arrived), store, DEFAULT_SETTINGS)
    query.awaitTermination()
    plan = get_query_plan(query, capsys)
    assert plan.index("Exchange") < plan.index("partial_count")
    assert store[EDIT_SESSIONS].first().edit_count == 1


@pytest.mark.parametrize(
    "name", ["recommend_items", "disease_risk_by_user", "next_birthday_changes"]
)
def test_catalog_matching_avoids_shuffles_cross_joins_and_python_udfs(
    spark, build, capsys, name
):
    plan = get_query_plan(JOBS[name](spark, build(**build_scenario()).path), capsys)
    for operator in ("Exchange hashpartitioning", "NestedLoop", "Cartesian", "Python"):
        assert operator not in plan
    assert "avatar" not in plan


@pytest.mark.parametrize("name", ["recommend_items", "risk_prevalence_by_cohort"])
def test_rule_expression_appears_once_in_query_plan(spark, build, capsys, name):
    assert (
        get_query_plan(JOBS[name](spark, build(**build_scenario()).path), capsys).count(
            "smoker"
        )
        == 1
    )
