"""Export profiles and packages as JSON Lines. Each export overwrites the previous one in a single commit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.dates import parse_birth_date
from examloom.functions.status import is_selected
from examloom.functions.text import parse_comma_list
from examloom.schemas import ITEMS, PACKAGES, PROFILES, Table
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.store import TableStore
from examloom.states import READY

# Maps each array field of a profile document to its comma-separated source column.
PROFILE_SET_COLUMNS = {
    "diseases_history": "suffereddiseases",
    "diseases_inherited": "inheritdiseases",
    "diseases_concerned": "concerndiseases",
    "tags": "tags",
}
PROFILE_DOCUMENTS = Table(
    "profile_documents",
    """user_id string, birthday date, sex string, height int, weight int, diseases_history array<string>,
    diseases_inherited array<string>, diseases_concerned array<string>, tags array<string>,
    lastmodifiedon timestamp, lastevaluatedon timestamp""",
    format="json",
)

ENTRY_FIELDS = (
    "checkupitem_id",
    "name",
    "frequency",
    "disease_name",
    "risktype",
    "status",
)
PACKAGE_DOCUMENTS = Table(
    "package_documents",
    f"""checkuppackage_id string, user_id string, generatedtime timestamp, item_count bigint, selected_count bigint,
    entries array<struct<{", ".join(f"{name}: string" for name in ENTRY_FIELDS)}>>""",
    format="json",
)


def export_profile_documents(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export profiles with birthdays parsed to dates and comma-separated lists to arrays. Returns the exported table."""
    store = TableStore(spark, source, settings)
    parsed_columns = {
        "birthday": parse_birth_date(),
        **{
            name: parse_comma_list(column)
            for name, column in PROFILE_SET_COLUMNS.items()
        },
    }
    store.commit(
        "export_profile_documents",
        {PROFILE_DOCUMENTS: store[PROFILES].withColumns(parsed_columns)},
    )
    return store[PROFILE_DOCUMENTS]


def export_package_documents(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export each ready package with its items as a nested array, for the app. Returns the exported table."""
    store = TableStore(spark, source, settings)
    ready_packages_df = store[PACKAGES].filter(F.col("status") == READY)
    package_items_df = (
        store[ITEMS]
        # Filter before aggregating so that unneeded items, such as many under one invalid id, are never collected.
        .join(ready_packages_df.select(PACKAGES.key), PACKAGES.key, "left_semi")
        .groupBy(PACKAGES.key)
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(is_selected()).alias("selected_count"),
            F.sort_array(F.collect_list(F.struct(*ENTRY_FIELDS))).alias("entries"),
        )
    )
    documents_df = ready_packages_df.join(
        package_items_df, PACKAGES.key, "left"
    ).fillna(0, ["item_count", "selected_count"])
    documents_df = documents_df.withColumn("entries", F.coalesce("entries", F.array()))
    store.commit("export_package_documents", {PACKAGE_DOCUMENTS: documents_df})
    return store[PACKAGE_DOCUMENTS]
