"""Bootstrap new accounts with an empty package, so that the app has something to display."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from examloom.operators.packages import (
    insert_missing_packages,
    lookup_app_users,
    users_without_package,
)
from examloom.operators.queues import scan_changed_users
from examloom.plans.overrides import run_stage_query
from examloom.schemas import ACCOUNTS, PACKAGES, PROFILES, Table, Tables
from examloom.settings import DEFAULT_SETTINGS, NewUserPolicy, Settings
from examloom.sources.store import Append, TableStore


def new_users(tables: Tables, settings: Settings) -> DataFrame:
    """Return the users to bootstrap, using the custom query if configured and the new-user policy otherwise."""
    if settings.queries.new_users:
        inputs = {table.name: tables[table] for table in (ACCOUNTS, PROFILES, PACKAGES)}
        return run_stage_query(
            "new_users", settings.queries.new_users, **inputs
        ).distinct()
    if settings.new_users is NewUserPolicy.CHANGED:
        return lookup_app_users(scan_changed_users(tables[PROFILES]), tables[ACCOUNTS])
    return users_without_package(tables[ACCOUNTS], tables[PACKAGES])


def bootstrap(tables: Tables, settings: Settings) -> dict[Table, Append]:
    """Return the packages to append for new users. Existing packages are never modified."""
    return {
        PACKAGES: Append(
            insert_missing_packages(
                tables[PACKAGES], new_users(tables, settings), settings.now
            )
        )
    }


def bootstrap_packages(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create an empty package for every account without one, and return the updated packages table."""
    store = TableStore(spark, source, settings)
    settings = settings.pinned()
    store.commit("bootstrap_packages", bootstrap(store, settings))
    return store[PACKAGES]


def bootstrap_changed_accounts(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create an empty package for every changed user with an account but no package, and return the inserted rows."""
    store = TableStore(spark, source, settings)
    settings = replace(settings.pinned(), new_users=NewUserPolicy.CHANGED)
    existing_keys = store[PACKAGES].select(PACKAGES.key)
    store.commit("bootstrap_packages", bootstrap(store, settings))
    return store[PACKAGES].join(existing_keys, PACKAGES.key, "left_anti")
