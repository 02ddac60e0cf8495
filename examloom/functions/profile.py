"""Columns derived from a profile: cohorts, body measurements and traits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from examloom.functions.text import UNKNOWN, parse_comma_list

SEX_SPELLINGS = {"F": ("F", "f", "女"), "M": ("M", "m", "男")}

# Inclusive bounds, in years, centimetres and kilograms.
PLAUSIBLE_RANGES = {"age": (1, 120), "height": (100, 250), "weight": (20, 300)}

# Maps each health-related list column to the prefix that namespaces its entries.
TRAIT_PREFIXES = {
    "inheritdiseases": "inherited:",
    "suffereddiseases": "suffered:",
    "tags": "tag:",
}


def is_plausible(column_name: str) -> Column:
    """Check whether `age`, `height` or `weight` is within its plausible range. Returns null for a null value."""
    return F.col(column_name).between(*PLAUSIBLE_RANGES[column_name])


def sex_group() -> Column:
    """Normalise `sex` to 'F', 'M' or 'unknown'."""
    cases = (
        F.when(F.col("sex").isin(*spellings), group)
        for group, spellings in SEX_SPELLINGS.items()
    )
    return F.coalesce(*cases, F.lit(UNKNOWN)).alias("sex_group")


def age_band() -> Column:
    """Return the age rounded down to its decade as a string, or 'unknown' if it is null or implausible."""
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    return F.when(is_plausible("age"), decade).otherwise(UNKNOWN).alias("age_band")


def body_mass_index() -> Column:
    """Return the BMI in kilograms per square metre, or null if the height is null or zero."""
    height = F.col("height").cast("double")
    return F.try_divide(F.col("weight").cast("double") * 10_000, height * height)


def profile_traits() -> Column:
    """Return a profile's diseases, inherited diseases and habits as a sorted array of entries such as 'tag:smoker'."""
    return F.concat(
        *(
            _add_prefix(prefix, parse_comma_list(column))
            for column, prefix in TRAIT_PREFIXES.items()
        )
    )


def is_held_out() -> Column:
    """Check whether a user is in the deterministic 25% holdout set, which is used for testing instead of training."""
    return F.md5("user_id") < "4"


def _add_prefix(prefix: str, entries: Column) -> Column:
    return F.transform(entries, lambda entry: F.concat(F.lit(prefix), entry))
