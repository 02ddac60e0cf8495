"""Explain rule matches in terms that a user or a doctor can verify."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.frames import union_all
from examloom.functions.status import stored_verdict
from examloom.rules import syntax
from examloom.rules.conditions import ConditionSet, build_condition_passes, holds
from examloom.schemas import PROFILES, USER_RULES
from examloom.settings import DEFAULT_SETTINGS, Dialect, Settings
from examloom.sources.small import create_lookup_df
from examloom.sources.store import TableStore
from examloom.states import MATCH

_BREAKDOWN_SCHEMA = """slot int, whole int,
    parts array<struct<condition: string, slots: array<int>, fields: array<int>>>"""


def explain_rules(
    rules: DataFrame, profiles: DataFrame, conditions: ConditionSet, dialect: Dialect
) -> DataFrame:
    """Return the `explain_matches` rows for the rules whose expression is in `conditions`."""
    spark = rules.sparkSession
    paths_by_expr = {
        expression: list(syntax.simple_conditions(expression))
        for expression in conditions.valid
    }
    subexprs = {
        subexpr
        for paths in paths_by_expr.values()
        for path in paths
        for subexpr in path
    }
    nodes = ConditionSet(spark, {*paths_by_expr, *subexprs}, dialect)
    fields = sorted(
        {
            "user_id",
            *(
                name
                for expression in paths_by_expr
                for name in syntax.profile_columns(expression)
            ),
        }
    )

    def encode_path(path: tuple[str, ...]) -> tuple[str, list[int], list[int]]:
        condition = path[-1]
        return (
            condition,
            list(map(nodes.slot, path)),
            list(map(fields.index, syntax.profile_columns(condition))),
        )

    breakdown = [
        (conditions.slot(expr), nodes.slot(expr), list(map(encode_path, paths)))
        for expr, paths in paths_by_expr.items()
    ]
    evaluated = nodes.evaluate(profiles).select(
        "user_id", "outcomes", F.struct(*fields).alias("profile")
    )
    formatted = [
        F.expr(f"concat('{name} = ', coalesce(string(profile.`{name}`), 'null'))")
        for name in fields
    ]
    profile_values = F.array_join(
        F.transform("part.fields", lambda index: F.elt(index + 1, *formatted)), "; "
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), "invalid_expression")
        .when(F.col("outcomes").isNull(), "no_profile")
        .when(holds("whole"), "explained")
        .otherwise("no_longer_matches")
    )
    return (
        conditions.attach(rules)
        .join(evaluated, "user_id", "left")
        .join(create_lookup_df(spark, breakdown, _BREAKDOWN_SCHEMA), "slot", "left")
        .select(
            "*",
            F.posexplode_outer(F.filter("parts", _contributes_to_match)).alias(
                "index", "part"
            ),
        )
        .select(
            "rule_id",
            (F.zeroifnull("index") + 1).alias("position"),
            "user_id",
            "guideline_id",
            "risktype",
            outcome.alias("outcome"),
            "part.condition",
            profile_values.alias("profile_values"),
        )
    )


def _contributes_to_match(part: Column) -> Column:
    """Check whether a condition and all its enclosing AND and OR expressions are true."""
    return F.forall(part["slots"], lambda slot: holds(slot))


def explain_matches(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the conditions that make each matched rule true, with the profile values they reference.

    Returns one row per rule and contributing `condition`, with outcome 'explained'. A true condition is excluded if
    an enclosing branch is not true. A stored match that the current profile doesn't explain gets one row with a null
    condition and outcome 'no_longer_matches', 'no_profile' or 'invalid_expression'.
    """
    store = TableStore(spark, source, settings)
    matched = store[USER_RULES].filter(stored_verdict() == MATCH)
    profiles = store[PROFILES]
    passes = build_condition_passes(matched, settings.dialect)
    return union_all(
        explain_rules(matched, profiles, conditions, settings.dialect)
        for conditions in passes
    )
