"""Learn draft guidelines from users' disease histories."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examloom.functions.profile import SEX_SPELLINGS, is_held_out
from examloom.functions.text import LIST_SEPARATOR, parse_comma_list
from examloom.operators.cooccurrence import count_cooccurrences
from examloom.operators.mutations import add_membership_flag
from examloom.rules.conditions import ConditionSet
from examloom.schemas import DISEASES, GUIDELINES, PROFILES, Table
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.small import broadcast_if_small, collect_small, nested_literal
from examloom.sources.store import Patch, TableStore
from examloom.states import ROBOT

DRAFT = "draft"

AGE_THRESHOLDS = (30, 40, 50, 60, 70)
BMI_THRESHOLDS = (25, 28, 30)
# An entry in these list columns becomes a candidate condition if its share of users is at least MIN_SUPPORT.
CANDIDATE_LIST_COLUMNS = ("tags", "inheritdiseases")
MIN_SUPPORT = 0.005
MIN_POSITIVE_USERS = 5

_MATCH_ALL_CONDITION = "true"

LEARNED_RULES = Table(
    "learned_rules",
    """disease_id string, examguideline_id string, expression string, matched_users bigint, matched_sufferers bigint,
    lift double, held_out_users bigint, held_out_sufferers bigint, held_out_lift double""",
)


def build_candidate_conditions(profiles_df: DataFrame) -> list[str]:
    """Build candidate conditions on age, BMI, sex, habits and family history. None uses the label, `suffereddiseases`."""
    candidates = [f"age >= {age}" for age in AGE_THRESHOLDS]
    candidates += [
        f"weight * 10000 / (height * height) >= {bmi}" for bmi in BMI_THRESHOLDS
    ]
    candidates += [f"sex in {spellings!r}" for spellings in SEX_SPELLINGS.values()]
    is_frequent = F.col("count") >= max(
        MIN_SUPPORT * profiles_df.count(), MIN_POSITIVE_USERS
    )
    for column in CANDIDATE_LIST_COLUMNS:
        entry_counts_df = (
            profiles_df.select(F.explode(parse_comma_list(column)).alias("entry"))
            .groupBy("entry")
            .count()
        )
        frequent_entries = collect_small(
            entry_counts_df.filter(is_frequent), "common list entries"
        )
        candidates += [
            build_contains_condition(column, entry) for entry, _ in frequent_entries
        ]
    return candidates


def build_contains_condition(column: str, entry: str) -> str:
    """Build a condition that checks whether a list column contains an entry, consistent with `parse_comma_list`.

    Entries are user input while expressions run as trusted code, so punctuation is escaped to prevent injection.
    """

    def escape_char(char: str) -> str:
        if char.isalnum() or char in " -_":
            return char
        return f"[{char}]" if char in ".+*?()/:#" else rf"\\x{{{ord(char):x}}}"

    pattern = f"{LIST_SEPARATOR} *{''.join(map(escape_char, entry))} *{LIST_SEPARATOR}"
    return f"regexp_extract(concat(',', lower({column}), ','), '{pattern}', 0) <> ''"


def learn_conditions(profiles_df: DataFrame, diseases_df: DataFrame) -> DataFrame:
    """For each disease, find the condition or pair of conditions with the most significant increase in prevalence.

    The search is exhaustive: one pass counts every candidate pair, both overall and among users with each disease.
    `lift` is the prevalence among matched users divided by the overall prevalence.
    """
    conditions = ConditionSet(
        profiles_df.sparkSession,
        [
            _MATCH_ALL_CONDITION,
            *build_candidate_conditions(profiles_df.filter(~is_held_out())),
        ],
    )
    match_all_slot = conditions.slot(_MATCH_ALL_CONDITION)
    known_diseases_df = diseases_df.select(
        "disease_id", F.lower("disease_id").alias("suffered")
    )
    pair_counts_df = _count_condition_pairs(profiles_df, conditions, known_diseases_df)

    pair_key = ["slot", "other_slot"]
    user_counts_df = pair_counts_df.filter("suffered IS NULL").selectExpr(
        *pair_key, "training AS matched_users", "test AS held_out_users"
    )
    positive_counts_df = pair_counts_df.selectExpr(
        "suffered",
        *pair_key,
        "training AS matched_sufferers",
        "test AS held_out_sufferers",
    )
    is_baseline = (F.col("slot") == match_all_slot) & (
        F.col("other_slot") == match_all_slot
    )

    def compute_lift(rate: Column) -> Column:
        return F.try_divide(
            rate,
            F.max(F.when(is_baseline, rate)).over(Window.partitionBy("disease_id")),
        )

    # Poisson z-score: how many standard deviations the observed case count exceeds the count expected by chance.
    expected_count = F.col("matched_sufferers") / F.col("lift")
    z_score = (F.col("matched_sufferers") - expected_count) / F.sqrt(expected_count)
    is_pair = F.col("slot") != F.col("other_slot")
    rank = F.row_number().over(
        Window.partitionBy("disease_id").orderBy(z_score.desc(), is_pair, *pair_key)
    )
    expressions_by_slot = nested_literal([None, *conditions.valid], "array<string>")
    expression = F.concat_ws(
        " and ",
        F.get(expressions_by_slot, "slot"),
        F.when(is_pair, F.get(expressions_by_slot, "other_slot")),
    )
    best_rules_df = (
        positive_counts_df.join(known_diseases_df, "suffered")
        .join(user_counts_df, pair_key)
        .withColumn(
            "lift", compute_lift(F.try_divide("matched_sufferers", "matched_users"))
        )
        .withColumn(
            "held_out_lift",
            compute_lift(F.try_divide("held_out_sufferers", "held_out_users")),
        )
        .filter(
            f"{match_all_slot} NOT IN (slot, other_slot) AND matched_sufferers >= {MIN_POSITIVE_USERS} AND lift > 1"
        )
        .withColumn("place", rank)
        .filter("place = 1")
        .withColumn("expression", expression)
        .withColumn("examguideline_id", F.concat(F.lit("learned_"), "disease_id"))
    )
    return LEARNED_RULES.conform(best_rules_df)


def _count_condition_pairs(
    profiles_df: DataFrame, conditions: ConditionSet, known_diseases_df: DataFrame
) -> DataFrame:
    """Count `training` and `test` users matching each condition pair, per `suffered` disease and overall (null)."""
    user_diseases_df = (
        conditions.evaluate(profiles_df)
        .select(
            "outcomes",
            is_held_out().alias("held_out"),
            parse_comma_list("suffereddiseases").alias("diseases"),
        )
        .selectExpr(
            "outcomes",
            "held_out",
            "explode_outer(array_append(diseases, string(NULL))) AS suffered",
        )
    )
    user_diseases_df = add_membership_flag(
        user_diseases_df,
        broadcast_if_small(known_diseases_df.select("suffered").distinct()),
        "suffered",
        "is_known",
    )
    return materialize(
        count_cooccurrences(
            user_diseases_df.filter("is_known OR suffered IS NULL"),
            conditions.slot_count,
            "suffered",
            "held_out",
        )
        .selectExpr(
            "suffered",
            "held_out",
            "slot",
            "posexplode(together) AS (other_slot, users)",
        )
        .filter("slot <= other_slot AND users > 0")
        .groupBy("suffered", "slot", "other_slot")
        .agg(
            F.expr("sum(if(held_out, 0, users)) AS training"),
            F.expr("sum(if(held_out, users, 0)) AS test"),
        )
    )


@scratch_scope()
def learn_rule_drafts(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Learn an interpretable high-risk condition for each disease and store it as a draft guideline for doctors to review.

    Returns each condition with its lift on the training set and on the holdout set, where spurious findings regress
    to 1. Only conditions with a holdout lift above 1 are stored as drafts. They replace previously learned drafts,
    except those whose status has since been changed.
    """
    store = TableStore(spark, source, settings)
    transaction = store.begin("learn_rule_drafts")
    learned_rules_df = transaction.write(
        LEARNED_RULES, learn_conditions(store[PROFILES], store[DISEASES])
    )
    drafts_df = learned_rules_df.filter("held_out_lift > 1").select(
        GUIDELINES.key,
        "disease_id",
        F.lit(ROBOT).alias("originate"),
        F.format_string(
            "%.1f times as common as among all users", "held_out_lift"
        ).alias("highriskdefine"),
        F.col("expression").alias("highriskexpression"),
        F.lit(DRAFT).alias("status"),
    )
    non_draft_keys_df = (
        store[GUIDELINES]
        .filter(~F.col("status").eqNullSafe(DRAFT))
        .select(GUIDELINES.key)
    )
    new_drafts_df = GUIDELINES.with_defaults(
        drafts_df.join(non_draft_keys_df, GUIDELINES.key, "left_anti")
    )
    previous_draft_keys_df = (
        store[LEARNED_RULES]
        .select(GUIDELINES.key)
        .join(non_draft_keys_df, GUIDELINES.key, "left_anti")
    )
    # Commit as a patch so that editor-maintained guidelines are still read from their source location.
    patch = Patch(
        new_drafts_df,
        GUIDELINES.key,
        cleared=previous_draft_keys_df.union(new_drafts_df.select(GUIDELINES.key)),
    )
    transaction.commit({GUIDELINES: patch, LEARNED_RULES: learned_rules_df})
    return learned_rules_df
