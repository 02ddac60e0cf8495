"""Detect drift between stored packages and the catalog's current recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.status import is_selected
from examloom.operators.catalog import Catalog
from examloom.schemas import ITEMS, PROFILES
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.store import TableStore


def recommendation_drift(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Re-evaluate all profiles and list solutions that are only recommended ('missing') or only stored ('obsolete').

    Uses a union and an aggregation instead of a full outer join, whose skewed partitions Spark cannot split.
    """
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, settings)
    profiles = store[PROFILES]
    recommended = catalog.recommendations(
        catalog.evaluate(profiles), "user_id"
    ).selectExpr("user_id", "solution_id", "false AS held", "false AS selected")
    stored = (
        store[ITEMS]
        .filter("solution_id IS NOT NULL")
        .select(
            "user_id",
            "solution_id",
            F.lit(True).alias("held"),
            is_selected().alias("selected"),
        )
        .join(profiles.select("user_id"), "user_id", "left_semi")
    )
    drift = F.when(F.bool_and("held"), "obsolete").when(~F.bool_or("held"), "missing")
    return (
        recommended.unionByName(stored)
        .groupBy("user_id", "solution_id")
        .agg(drift.alias("drift"), F.bool_or("selected").alias("selected"))
        .filter("drift IS NOT NULL")
    )
