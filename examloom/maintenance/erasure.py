"""Erasure of health data for users who have closed their accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.frames import union_all
from examloom.schemas import (
    ACCOUNTS,
    COUNTERS,
    ITEMS,
    PACKAGES,
    PROFILES,
    USER_RULES,
    Table,
    Tables,
)
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.store import TableStore

# Maps each state table to its row count column in the receipt and the SQL expression for a row's owner ID.
OWNERSHIP_BY_TABLE = {
    PROFILES: ("profile_rows", "user_id"),
    USER_RULES: ("rule_rows", "user_id"),
    ITEMS: ("item_rows", "user_id"),
    PACKAGES: ("package_rows", "coalesce(nullif(user_id, ''), checkuppackage_id)"),
    COUNTERS: ("counter_rows", "checkuppackage_id"),
}

ERASURE_RECEIPTS = Table(
    "erasure_receipts",
    "user_id string, profile_rows bigint, rule_rows bigint, item_rows bigint, package_rows bigint, counter_rows bigint",
)


def count_orphaned_rows(tables: Tables) -> DataFrame:
    """Count the rows in each state table for every owner who has no account."""
    row_owners = union_all(
        tables[table].select(
            _owner_id(table).alias("user_id"), F.lit(table.name).alias("found_in")
        )
        for table in OWNERSHIP_BY_TABLE
    )
    count_exprs = [
        F.count_if(F.col("found_in") == table.name).alias(column)
        for table, (column, _) in OWNERSHIP_BY_TABLE.items()
    ]
    counts_by_owner = (
        row_owners.filter("user_id IS NOT NULL").groupBy("user_id").agg(*count_exprs)
    )
    return counts_by_owner.join(
        tables[ACCOUNTS].select("user_id"), "user_id", "left_anti"
    )


def erase_closed_accounts(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Delete every row whose owner has no account from the five state tables. Returns one receipt per owner.

    The small set of owners is computed first, so the large tables only need filtering. All five are committed together
    with the receipts. Earlier table versions retain the data until `TableStore.superseded_paths` are deleted.
    """
    store = TableStore(spark, source, settings)
    txn = store.begin("erase_closed_accounts")
    receipts = txn.write(ERASURE_RECEIPTS, count_orphaned_rows(store))
    closed_ids = receipts.select(F.col("user_id").alias("closed"))
    retained = {
        table: store[table].join(
            closed_ids, _owner_id(table) == F.col("closed"), "left_anti"
        )
        for table in OWNERSHIP_BY_TABLE
    }
    txn.commit({**retained, ERASURE_RECEIPTS: receipts})
    return receipts


def _owner_id(table: Table) -> Column:
    _, owner_sql = OWNERSHIP_BY_TABLE[table]
    return F.expr(owner_sql)
