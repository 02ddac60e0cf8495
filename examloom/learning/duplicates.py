"""Entity resolution for people who registered more than one profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.operators.components import connected_components
from examloom.schemas import PROFILES, Table
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.store import TableStore

# A contact shared by more profiles than this is treated as a placeholder, such as a clinic's phone number.
MAX_USERS_PER_CONTACT = 20

# SQL expressions that normalise each contact type before matching.
CONTACT_EXPRESSIONS = {
    "email": "lower(trim(email))",
    "phone": "regexp_replace(phone, '[^0-9]', '')",
    "openid": "openid",
}

PERSONS = Table(
    "persons",
    "user_id string, person_id string, profile_count bigint, current_user_id string",
)


def build_contact_edges(profiles_df: DataFrame) -> DataFrame:
    """Link each user of a shared contact to its smallest `user_id`, connecting them without generating all pairs."""
    stack_args = ", ".join(
        f"'{contact_type}', {expression}"
        for contact_type, expression in CONTACT_EXPRESSIONS.items()
    )
    contacts_df = profiles_df.selectExpr(
        "user_id", f"stack({len(CONTACT_EXPRESSIONS)}, {stack_args}) AS (kind, contact)"
    )
    contacts_df = contacts_df.filter("contact != ''")
    # Filter out placeholder contacts by count before the join, so their users are never grouped together.
    shared_contacts_df = materialize(
        contacts_df.groupBy("kind", "contact")
        .agg(F.count("*").alias("holders"), F.min("user_id").alias("first_holder"))
        .filter(F.col("holders").between(2, MAX_USERS_PER_CONTACT))
    )
    return contacts_df.join(shared_contacts_df, ["kind", "contact"]).select(
        "user_id", "first_holder"
    )


def resolve_persons(profiles_df: DataFrame) -> DataFrame:
    """Assign each profile to a person by connected components. See `link_duplicate_profiles` for the output."""
    components_df = connected_components(build_contact_edges(profiles_df)).toDF(
        "user_id", "root"
    )
    members_df = profiles_df.join(components_df, "user_id", "left").withColumn(
        "person_id", F.coalesce("root", "user_id")
    )
    recency_sort_key = F.struct(-F.unix_micros("lastmodifiedon"), "user_id")
    duplicate_groups_df = materialize(
        members_df.groupBy("person_id")
        .agg(
            F.count("*").alias("profile_count"),
            F.min(recency_sort_key)["user_id"].alias("current_user_id"),
        )
        .filter("profile_count > 1")
    )
    return members_df.join(duplicate_groups_df, "person_id", "left").selectExpr(
        "user_id",
        "person_id",
        "coalesce(profile_count, 1) AS profile_count",
        "coalesce(current_user_id, user_id) AS current_user_id",
    )


@scratch_scope()
def link_duplicate_profiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group profiles that are linked, directly or transitively, by a shared email, phone number or OpenID.

    Returns one row per profile with its group's smallest user id, size and most recently modified member. The result
    is also stored as `persons`.
    """
    store = TableStore(spark, source, settings)
    store.commit("link_duplicate_profiles", {PERSONS: resolve_persons(store[PROFILES])})
    return store[PERSONS]
