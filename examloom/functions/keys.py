"""Deterministic keys, derived from row content so that a rerun finds the rows it wrote earlier."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rule_key(
    user_id: Column | str = "user_id",
    risktype: Column | str = "risktype",
    guideline_id: Column | str = "guideline_id",
) -> Column:
    """Return `<user>-<risk type>-<guideline>`, or null if any part is null."""
    return F.concat(user_id, F.lit("-"), risktype, F.lit("-"), guideline_id)


def item_key(
    user_id: Column | str = "user_id", solution_id: Column | str = "solution_id"
) -> Column:
    """Return the MD5 of `<user>-<solution>`, treating a null solution as an empty string."""
    return F.md5(F.concat(user_id, F.lit("-"), _null_to_empty(solution_id)))


def subgroup_key(
    rule_id: Column | str = "rule_id",
    solution_id: Column | str = "solution_id",
    subgroup: Column | str = "subgroup",
) -> Column:
    """Return the MD5 of the concatenated rule, solution and subgroup, treating a null solution or subgroup as empty."""
    return F.md5(
        F.concat(rule_id, _null_to_empty(solution_id), _null_to_empty(subgroup))
    )


def _null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))
