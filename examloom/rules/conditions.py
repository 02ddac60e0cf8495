"""Evaluate rule conditions stored as SQL strings.

Spark has no per-row `eval`, but the number of distinct expressions scales with the catalog, not the user count. Each
expression is assigned a slot (an array index), generated code computes the array once per profile, and each rule
looks up its outcome by slot. No Python runs per row, and the array is the only profile data joined to the rules.
"""

import logging
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.frames import union_all
from examloom.functions.status import is_true
from examloom.rules.binding import with_rule_column
from examloom.rules.validation import validate_expressions
from examloom.settings import Dialect
from examloom.sources.small import collect_small, create_lookup_df

log = logging.getLogger(__name__)

# Larger expression sets are evaluated in multiple passes, to bound the size of the generated code and the array.
EXPRESSIONS_PER_PASS = 1_000

# The first slot is an always-null sentinel for null and invalid expressions. Writing it as a lambda excludes
# the array from whole-stage code generation, which would put all conditions into one method that is too large
# for the JIT compiler. Spark instead generates many small methods, which run about three times as fast.
NO_MATCH_SLOT = 0
_ALWAYS_NULL_SQL = "exists(array(user_id), anyone -> boolean(NULL))"

# Some functions throw on certain values even with ANSI mode off, e.g. LIKE on a malformed pattern from a profile.
# `try_add` on a date returns null for any error in its operands, so those outcomes become null. The `if` condition is
# never true; it stops subexpression elimination from hoisting a part shared by two conditions out of that guard.
_NULL_ON_ERROR_SQL = "boolean(unix_date(try_add(DATE '1970-01-01', if(octet_length(user_id) < 0, NULL, int({})))))"


class ConditionSet:
    """A set of rule expressions, with each valid one assigned a slot in the `outcomes` array."""

    def __init__(
        self,
        spark: SparkSession,
        expressions: Iterable[str | None],
        dialect: Dialect = Dialect.EXACT,
    ) -> None:
        self._spark = spark
        self._dialect = dialect
        self.expressions = set(expressions)
        validations = validate_expressions(
            spark, sorted(self.expressions - {None}), dialect
        )
        self.reasons = {
            expression: result.reason
            for expression, result in validations.items()
            if result.reason
        }
        self.valid = [
            expression for expression in validations if expression not in self.reasons
        ]
        self._slots = {
            expression: slot
            for slot, expression in enumerate(self.valid, start=NO_MATCH_SLOT + 1)
        }

    @property
    def slot_count(self) -> int:
        """The length of the `outcomes` array."""
        return len(self._slots) + 1

    def slot(self, expression: str | None) -> int:
        """Return an expression's index in the `outcomes` array, or `NO_MATCH_SLOT` if it has none."""
        return self._slots.get(expression, NO_MATCH_SLOT)

    def evaluate(
        self,
        profiles: DataFrame,
        output_col: str = "outcomes",
        dialect: Dialect | None = None,
    ) -> DataFrame:
        """Add the array of nullable boolean outcomes to a DataFrame that has the profile columns.

        Pass `dialect` to evaluate the same expressions under a different dialect, using the same slots.
        """
        validations = validate_expressions(
            self._spark, self.valid, dialect or self._dialect
        )
        guarded_sql = (
            _NULL_ON_ERROR_SQL.format(validations[expression].sql or "NULL")
            for expression in self.valid
        )
        outcomes_sql = ", ".join([_ALWAYS_NULL_SQL, *guarded_sql])
        return with_rule_column(profiles, output_col, f"array({outcomes_sql})")

    def attach(self, rules: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Add each rule's `slot` and, if invalid, its `reason`. Drop rules outside this set unless `keep_unmatched`."""
        join_condition = F.col("ruleexpression").eqNullSafe(F.col("known"))
        return rules.join(
            self._lookup, join_condition, "left" if keep_unmatched else "inner"
        ).drop("known")

    def warn_of_invalid(self) -> None:
        """Log every invalid expression with its reason."""
        for expression, reason in self.reasons.items():
            log.warning("Invalid rule expression %r: %s", expression, reason)

    @cached_property
    def _lookup(self) -> DataFrame:
        rows = [
            (expression, self.slot(expression), self.reasons.get(expression))
            for expression in self.expressions
        ]
        return create_lookup_df(
            self._spark, rows, "known string, slot int, reason string"
        )


def holds(slot: Column | str | int = "slot", outcomes: str = "outcomes") -> Column:
    """Check whether the outcome at `slot` is true. A null outcome or a missing profile yields false."""
    return is_true(F.get(outcomes, slot))


def any_true_per_group(slot_groups: Iterable[Iterable[int]]) -> Column:
    """Return a boolean array indicating, for each group of slots, whether any of its outcomes is true."""
    predicates = (
        " OR ".join(f"outcomes[{slot}]" for slot in slots) for slots in slot_groups
    )
    return F.expr(f"CAST(array({', '.join(predicates)}) AS array<boolean>)")


def explode_outcomes(
    evaluated: DataFrame, *keep_cols: Column | str, outcomes: Column | str = "outcomes"
) -> DataFrame:
    """Explode `outcomes` into one row per input row and `slot`, with its `outcome`."""
    # Use an outer explode: for an inner one the optimizer infers a non-empty filter, which evaluates the array twice.
    return evaluated.select(
        *keep_cols, F.posexplode_outer(outcomes).alias("slot", "outcome")
    )


def explode_true_slots(
    evaluated: DataFrame, *keep_cols: Column | str, outcomes: Column | str = "outcomes"
) -> DataFrame:
    """Explode `outcomes` into one row per input row and `slot` whose outcome is true."""
    return (
        explode_outcomes(evaluated, *keep_cols, outcomes=outcomes)
        .filter("outcome")
        .drop("outcome")
    )


def build_condition_passes(
    rules: DataFrame,
    dialect: Dialect = Dialect.EXACT,
    extra_expressions: Iterable[str | None] = (),
) -> list[ConditionSet]:
    """Batch the distinct `ruleexpression` values and `extra_expressions` into one or more condition sets."""
    expression_rows = collect_small(
        rules.select("ruleexpression").distinct(), "distinct rule expressions"
    )
    expressions = sorted(
        {row.ruleexpression for row in expression_rows} | set(extra_expressions),
        key=repr,
    )
    batches = list(batched(expressions, EXPRESSIONS_PER_PASS)) or [()]
    return [ConditionSet(rules.sparkSession, batch, dialect) for batch in batches]


def split_valid_invalid_rules(
    rules: DataFrame, passes: Sequence[ConditionSet]
) -> tuple[DataFrame, DataFrame]:
    """Split rules into valid and invalid DataFrames by expression. Invalid rules include a `reason`."""
    validated_rules = union_all(conditions.attach(rules) for conditions in passes).drop(
        "slot"
    )
    return validated_rules.filter("reason IS NULL").drop(
        "reason"
    ), validated_rules.filter("reason IS NOT NULL")


def evaluate_rules(
    rules: DataFrame, profiles: DataFrame, passes: Sequence[ConditionSet]
) -> DataFrame:
    """Evaluate each valid rule's stored expression against its user's profile, adding `holds` and `has_profile`."""
    return union_all(
        conditions.attach(rules)
        .filter("reason IS NULL")
        .join(
            conditions.evaluate(profiles).select("user_id", "outcomes"),
            "user_id",
            "left",
        )
        .withColumns({"holds": holds(), "has_profile": F.col("outcomes").isNotNull()})
        .drop("slot", "reason", "outcomes")
        for conditions in passes
    )
