"""Stateless recommendations computed from profiles and the catalog, without reading or writing stored rules or items."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from examloom.functions.keys import item_key, rule_key, subgroup_key
from examloom.functions.status import is_changed
from examloom.operators.catalog import Catalog
from examloom.schemas import PROFILES
from examloom.settings import DEBUG, DEFAULT_SETTINGS, Settings
from examloom.sources.store import TableStore


def recommend_items(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the recommended check-up items for each changed user from the current catalog.

    Scans the profiles once, with no shuffle. Guidelines with an invalid expression are logged.
    """
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, settings)
    catalog.warn_of_invalid()
    changed_profiles = catalog.evaluate(store[PROFILES].filter(is_changed()))
    recommendations = catalog.recommendations(
        changed_profiles, "user_id", solutions=catalog.named_solutions
    )
    return (
        catalog.with_disease_names(recommendations)
        .withColumn("rule_id", rule_key())
        .select(
            item_key().alias("checkupitem_id"),
            "user_id",
            "solution_id",
            "rule_id",
            "guideline_id",
            "risktype",
            subgroup_key().alias("subgroup"),
            "name",
            "frequency",
            "disease_name",
            "startage",
            "endage",
        )
    )


def preview_unpublished_guidelines(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute recommendations in debug mode to preview what publishing draft and withdrawn guidelines would add."""
    store = TableStore(spark, source, settings)
    catalog = Catalog(store, replace(settings, mode=DEBUG))
    changed_profiles = catalog.evaluate(store[PROFILES].filter(is_changed()))
    recommendations = catalog.recommendations(
        changed_profiles, "user_id", solutions=catalog.named_solutions
    )
    return recommendations.select(
        "user_id", "solution_id", "guideline_id", "risktype", "name", "published"
    )
