"""Active guidelines, the exams they recommend, and the logic for matching profiles against them."""

import hashlib
import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from examloom.functions.status import is_outside_age_range, is_published
from examloom.narrowing import Codebook
from examloom.rules.conditions import (
    NO_MATCH_SLOT,
    ConditionSet,
    explode_outcomes,
    explode_true_slots,
)
from examloom.schemas import (
    DISEASES,
    EXAMS,
    FREQUENCIES,
    GUIDELINES,
    RULE_TEXT_COLUMNS,
    SOLUTIONS,
    Tables,
)
from examloom.settings import DEFAULT_SETTINGS, PRODUCTION, Settings
from examloom.sources.small import (
    broadcast_if_small,
    collect_small,
    create_lookup_df,
    create_local_df,
)
from examloom.states import RISK_TYPES

log = logging.getLogger(__name__)

_RULE_SCHEMA = """guideline_id string, disease_id string, published boolean, originate string, description string,
    concernedfactors string, risktype string, riskdefine string, ruleexpression string"""


def filter_published_guidelines(
    guidelines: DataFrame, mode: str = PRODUCTION
) -> DataFrame:
    """Return only published guidelines in production mode, and all guidelines otherwise."""
    return (
        guidelines.filter(is_published()) if mode.lower() == PRODUCTION else guidelines
    )


def unpivot_risk_rules(guidelines: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each guideline into its two risk rules, retaining `keep_cols`. Both rules can match the same user."""
    stack_args = ", ".join(
        f"'{risk}', {risk}riskdefine, {risk}riskexpression" for risk in RISK_TYPES
    )
    return guidelines.withColumn("published", is_published()).selectExpr(
        "examguideline_id AS guideline_id",
        "disease_id",
        "published",
        "originate",
        "description",
        "concernedfactors",
        f"stack({len(RISK_TYPES)}, {stack_args}) AS (risktype, riskdefine, ruleexpression)",
        *keep_cols,
    )


def join_guideline_disease(guidelines: DataFrame, diseases: DataFrame) -> DataFrame:
    """Add `disease_name`, null for an unknown disease."""
    return guidelines.join(
        diseases.withColumnRenamed("name", "disease_name"), "disease_id", "left"
    )


def join_solution_dimensions(
    solutions: DataFrame, frequencies: DataFrame, exams: DataFrame
) -> DataFrame:
    """Add the exam `name` and `frequency` from the dimension tables, each null if unmatched."""
    frequencies = frequencies.withColumnRenamed("name", "frequency")
    return solutions.join(frequencies, "examfrequency_id", "left").join(
        exams, "examitem_id", "left"
    )


class Catalog:
    """A per-job view of the catalog. Each part is loaded lazily, size-checked and cached.

    `only` filters the rules by a predicate on `risktype`, `disease_id` or `published`, so that a job
    evaluates only the expressions it needs.
    """

    def __init__(
        self,
        tables: Tables,
        settings: Settings = DEFAULT_SETTINGS,
        only: Column | str = "true",
    ) -> None:
        self._tables = tables
        self._settings = settings
        self._only = only

    @cached_property
    def rules(self) -> list[Row]:
        """The active rules, sorted by guideline and risk type."""
        active_guidelines = filter_published_guidelines(
            self._guidelines, self._settings.mode
        )
        rows = collect_small(
            unpivot_risk_rules(active_guidelines).filter(self._only), "catalog rules"
        )
        return sorted(rows, key=lambda rule: (rule.guideline_id, rule.risktype))

    @property
    def version(self) -> str:
        """A short hash that changes whenever an active rule is added, edited or withdrawn."""
        return hashlib.sha256(repr(self.rules).encode()).hexdigest()[:12]

    @property
    def expressions(self) -> set[str | None]:
        """The distinct rule expressions."""
        return {rule.ruleexpression for rule in self.rules}

    @cached_property
    def conditions(self) -> ConditionSet:
        """The rule expressions, validated and ready to evaluate."""
        return ConditionSet(
            self._guidelines.sparkSession, self.expressions, self._settings.dialect
        )

    @cached_property
    def codebook(self) -> Codebook:
        """The dictionary encoding for text columns that stored rules and items copy from the active rules."""
        return Codebook(
            (name, rule[name])
            for rule in self.rules
            for name in RULE_TEXT_COLUMNS
            if name in rule
        )

    @cached_property
    def slotted_rules(self) -> DataFrame:
        """The rules, each with the `slot` of its expression in `conditions`."""
        rows = [
            (self.conditions.slot(rule.ruleexpression), *rule) for rule in self.rules
        ]
        return create_lookup_df(
            self._guidelines.sparkSession, rows, f"slot int, {_RULE_SCHEMA}"
        )

    @cached_property
    def named_rules(self) -> DataFrame:
        """The rules, each with its `position` in `rules` and its `disease_name`."""
        rows = [(position, *rule) for position, rule in enumerate(self.rules)]
        indexed_rules = create_local_df(
            self._guidelines.sparkSession, rows, f"position int, {_RULE_SCHEMA}"
        )
        return broadcast_if_small(
            join_guideline_disease(indexed_rules, self._tables[DISEASES])
        )

    @cached_property
    def solutions(self) -> DataFrame:
        """All solutions, regardless of guideline status, with `solution_id` and `guideline_id`."""
        return broadcast_if_small(self._stored_solutions)

    @cached_property
    def named_solutions(self) -> DataFrame:
        """The solutions enriched with the exam `name` and `frequency`."""
        enriched = join_solution_dimensions(
            self._stored_solutions, self._tables[FREQUENCIES], self._tables[EXAMS]
        )
        return broadcast_if_small(enriched)

    def with_disease_names(self, df: DataFrame) -> DataFrame:
        """Add `disease_name` by joining on `disease_id`."""
        return join_guideline_disease(df, broadcast_if_small(self._tables[DISEASES]))

    def evaluate(self, profiles: DataFrame) -> DataFrame:
        """Add the `outcomes` of all rules to each profile. The result is the input to the methods below."""
        return self.conditions.evaluate(profiles)

    def matches(self, evaluated: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return one row per profile and matching rule, with `keep_cols` and the rule columns, without a shuffle."""
        return explode_true_slots(evaluated, *keep_cols).join(
            self.slotted_rules, "slot"
        )

    def recommendations(
        self, evaluated: DataFrame, *keep_cols: str, solutions: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per profile and solution of a matching rule, dropping rows outside the solution's age range.

        Pass `solutions`, such as `named_solutions`, to include solution columns beyond the stored ones.
        """
        solutions = self.solutions if solutions is None else solutions
        candidates = self.matches(evaluated, "age", *keep_cols).join(
            solutions, ["guideline_id", "risktype"]
        )
        return candidates.filter(~is_outside_age_range())

    def recommended(
        self, evaluated: DataFrame, id_col: str, *key_cols: str
    ) -> DataFrame:
        """Group `recommendations` by the profile's `key_cols`, collecting sorted distinct `id_col` values as `ids`."""
        candidates = self.solutions.join(
            self.slotted_rules.filter(F.col("slot") != NO_MATCH_SLOT),
            ["guideline_id", "risktype"],
        )
        candidates = broadcast_if_small(
            candidates.selectExpr(f"{id_col} AS offered", "slot", "startage", "endage")
        )
        # Keep the NO_MATCH_SLOT row so that profiles with no matching rule still appear in the result.
        slots = explode_outcomes(evaluated, *key_cols, "age").filter(
            F.col("outcome") | (F.col("slot") == NO_MATCH_SLOT)
        )
        ids = F.sort_array(
            F.collect_set(F.when(~is_outside_age_range(), F.col("offered")))
        )
        return (
            slots.join(candidates, "slot", "left")
            .groupBy(*key_cols)
            .agg(ids.alias("ids"))
        )

    def warn_of_invalid(self) -> None:
        """Log a warning for each active rule with an invalid expression. Such rules never match."""
        for rule in self.rules:
            if reason := self.conditions.reasons.get(rule.ruleexpression):
                log.warning(
                    "Guideline %s has an invalid %s-risk rule: %s",
                    rule.guideline_id,
                    rule.risktype,
                    reason,
                )

    @cached_property
    def _guidelines(self) -> DataFrame:
        return self._tables[GUIDELINES]

    @property
    def _stored_solutions(self) -> DataFrame:
        renames = {"examsolution_id": "solution_id", "examguideline_id": "guideline_id"}
        return self._tables[SOLUTIONS].withColumnsRenamed(renames)
