"""Data quality checks for the profile fields that rules reference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.functions.profile import PLAUSIBLE_RANGES, is_plausible, sex_group
from examloom.functions.text import UNKNOWN, parse_comma_list
from examloom.schemas import DISEASE_LIST_COLUMNS, DISEASES, PROFILES
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.small import broadcast_if_small
from examloom.sources.store import TableStore


def profile_quality_report(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count null, default and implausible values per profile field."""
    store = TableStore(spark, source, settings)
    disease_ids = broadcast_if_small(
        store[DISEASES].select(F.lower(DISEASES.key).alias("entry"))
    )
    unpivoted = store[PROFILES].unpivot(
        "user_id", DISEASE_LIST_COLUMNS, "field", "typed"
    )
    unmatched = unpivoted.withColumn(
        "entry", F.explode(parse_comma_list("typed"))
    ).join(disease_ids, "entry", "left_anti")
    invalid_lists = unmatched.groupBy("user_id").agg(
        F.collect_set("field").alias("faulty_lists")
    )
    invalid_conditions = {
        **{measure: ~is_plausible(measure) for measure in PLAUSIBLE_RANGES},
        "sex": sex_group() == UNKNOWN,
        **{
            name: F.array_contains("faulty_lists", name)
            for name in DISEASE_LIST_COLUMNS
        },
    }
    stats = F.array(
        *(
            _aggregate_field_stats(field, is_invalid)
            for field, is_invalid in invalid_conditions.items()
        )
    )
    return (
        store[PROFILES]
        .join(invalid_lists, "user_id", "left")
        .agg(stats.alias("tallies"))
        .select(F.inline("tallies"))
    )


def _aggregate_field_stats(field: str, is_invalid: Column) -> Column:
    is_default = F.col(field) == PROFILES.defaults.get(field, "")
    return F.struct(
        F.lit(field).alias("field"),
        F.count("*").alias("profile_count"),
        F.count_if(F.col(field).isNull()).alias("null_count"),
        F.count_if(is_default).alias("default_count"),
        F.count_if(~is_default & is_invalid).alias("bad_count"),
    )
