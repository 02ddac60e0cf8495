"""Row status expressions. Predicates never return null, so negating one selects all remaining rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from examloom.states import (
    DISMATCH,
    DONE,
    IN_PROCESS,
    MATCH,
    PENDING,
    PUBLISHED,
    READY,
    SELECTED,
    TO_GENERATE,
    TO_MATCH,
)


def is_true(condition: Column | str) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def is_changed() -> Column:
    """Check whether a profile was modified after its last evaluation."""
    return F.col("lastmodifiedon") > F.col("lastevaluatedon")


def is_published() -> Column:
    """Check whether a guideline is published."""
    return F.col("status").eqNullSafe(PUBLISHED)


def is_in_state(sysflag: str, status: str) -> Column:
    """Check whether a rule has the given sysflag and status."""
    return F.col("sysflag").eqNullSafe(sysflag) & F.col("status").eqNullSafe(status)


def is_pending_match() -> Column:
    """Check whether a rule is in the Match queue."""
    return is_in_state(TO_MATCH, PENDING)


def is_pending_generate() -> Column:
    """Check whether a rule is in the Generate queue."""
    return is_in_state(TO_GENERATE, MATCH)


def is_selected(selected_status: str = SELECTED) -> Column:
    """Check whether the user selected an item."""
    return F.col("status").eqNullSafe(selected_status)


def is_unselected(selected_status: str = SELECTED) -> Column:
    """Check whether an item is explicitly unselected. An item with a null status is neither selected nor unselected."""
    return F.col("status").isNotNull() & (F.col("status") != selected_status)


def is_outside_age_range(
    min_age: Column | str = "startage",
    max_age: Column | str = "endage",
    age: Column | str = "age",
) -> Column:
    """Check whether an age is outside an inclusive range. Comparisons with null are treated as false."""
    min_age, max_age, age = (
        F.col(value) if isinstance(value, str) else value
        for value in (min_age, max_age, age)
    )
    return is_true((min_age > age) | (max_age < age))


def verdict(condition: Column) -> Column:
    """Return 'match' if the condition is true, or 'dismatch' if it is false or null."""
    return F.when(condition, MATCH).otherwise(DISMATCH)


def stored_verdict() -> Column:
    """Return the verdict recorded in a rule's status, or null if there is none. A completed rule counts as a match."""
    return F.when(F.col("status").isin(MATCH, DONE), MATCH).when(
        F.col("status") == DISMATCH, DISMATCH
    )


def package_readiness() -> Column:
    """Return 'inprocess' if a counter row has more matched than generated rules, otherwise 'ready'."""
    return F.when(
        F.col("matchedrules") > F.col("generatedrules"), IN_PROCESS
    ).otherwise(READY)
