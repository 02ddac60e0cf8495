"""Creation of profiles for new accounts from their sign-up forms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.schemas import ACCOUNTS, PROFILES, Table
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.store import Append, TableStore

INSERTED = "inserted"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

# Maximum length in characters of each string field. All other form fields are integers.
MAX_TEXT_LENGTHS = {
    "name": 255,
    "sex": 255,
    "birthday": 255,
    "email": 32,
    "phone": 32,
    "tags": 1024,
}
FORM_FIELDS = (
    "name",
    "sex",
    "birthday",
    "email",
    "phone",
    "height",
    "weight",
    "age",
    "tags",
)

_FORM_FIELDS_SCHEMA = ", ".join(
    f"{name} {PROFILES.types[name]}" for name in FORM_FIELDS
)
CHECKED_FORMS = Table(
    "checked_forms",
    f"user_id string, outcome string, {_FORM_FIELDS_SCHEMA}, signup_form string",
)
QUARANTINED_FORMS = Table(
    "quarantined_forms", "user_id string, outcome string, signup_form string"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def validate_forms(accounts: DataFrame) -> DataFrame:
    """Add an `outcome` to each form. Valid forms get parsed fields (defaults if omitted); invalid ones keep raw text."""
    parsed = accounts.withColumn(
        "form", _parse_json_object(F.coalesce("signup_form", F.lit("{}")))
    )
    all_fields_valid = F.expr(" AND ".join(map(_build_field_check_sql, FORM_FIELDS)))
    outcome = (
        F.when(F.col("form").isNull(), MALFORMED)
        .when(all_fields_valid, INSERTED)
        .otherwise(BAD_VALUE)
    )
    is_valid = F.col("outcome") == INSERTED
    return parsed.withColumn("outcome", outcome).select(
        "user_id",
        "outcome",
        *(
            F.when(is_valid, _value_or_default(name)).alias(name)
            for name in FORM_FIELDS
        ),
        F.when(~is_valid, F.col("signup_form")).alias("signup_form"),
    )


def _parse_json_object(text: Column) -> Column:
    """Parse exactly one JSON object into variant fields, preserving their JSON types. Other input yields null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed as the first element
    of an array that must end with a sentinel. The sentinel is the text's own hash, so the text can't contain it.
    """
    fields_ddl = ", ".join(f"{name}: variant" for name in FORM_FIELDS)
    wrapped = F.concat(
        F.lit('{"parts": ['), text, F.lit(', {"marker": "'), F.md5(text), F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        f"parts array<struct<{fields_ddl}, marker: string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    parts = parsed["parts"]
    is_single_object = (
        parsed["corrupt"].isNull()
        & (F.size(parts) == 2)
        & (F.get(parts, 1)["marker"] == F.md5(text))
    )
    return F.when(is_single_object, F.get(parts, 0))


def _build_field_check_sql(name: str) -> str:
    """Build a SQL predicate that checks a field is omitted, null, or valid for its column's type and size."""
    value = f"form.{name}"
    if name in MAX_TEXT_LENGTHS:
        json_type = "STRING"
        bounds_check = f"length(string({value})) <= {MAX_TEXT_LENGTHS[name]}"
    else:
        json_type = "BIGINT"
        bounds_check = f"try_cast({value} AS int) IS NOT NULL"
    type_check = f"CASE schema_of_variant({value}) WHEN 'VOID' THEN true WHEN '{json_type}' THEN {bounds_check} END"
    return f"({value} IS NULL OR {type_check})"


def _value_or_default(name: str) -> Column:
    value = F.col(f"form.{name}")
    return F.when(value.isNull(), PROFILES.defaults.get(name)).otherwise(
        value.try_cast(PROFILES.types[name])
    )


def register_profiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create a profile from the sign-up form of every account that doesn't have one.

    A form is 'malformed' if it isn't a single JSON object, and 'bad_value' if a value has the wrong type or size.
    Both are written to `quarantined_forms` with their raw text. New profiles count as changed, so the next cycle
    picks them up. Returns each processed account with its `outcome` and, if 'inserted', its new profile values.
    """
    store = TableStore(spark, source, settings)
    txn = store.begin("register_profiles")
    new_accounts = store[ACCOUNTS].join(
        store[PROFILES].select("user_id"), "user_id", "left_anti"
    )
    forms = txn.write(CHECKED_FORMS, validate_forms(new_accounts))
    rejected = forms.filter(F.col("outcome") != INSERTED)
    new_profiles = PROFILES.with_defaults(forms.filter(F.col("outcome") == INSERTED))
    txn.commit(
        {
            PROFILES: Append(new_profiles),
            CHECKED_FORMS: forms,
            QUARANTINED_FORMS: rejected,
        }
    )
    inserted = new_profiles.select(
        "user_id",
        F.lit(INSERTED).alias("outcome"),
        *FORM_FIELDS,
        "lastmodifiedon",
        "lastevaluatedon",
    )
    return inserted.unionByName(
        rejected.select("user_id", "outcome"), allowMissingColumns=True
    )
