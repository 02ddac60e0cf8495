"""Resolve rule expressions under a dedicated SQL config, without modifying the caller's session.

Spark captures these settings in an expression at analysis time. Expressions are therefore resolved in an isolated
session and rebound to the caller's, so the rest of the job and any concurrent jobs keep their own config.
"""

from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# In rules, division by zero and failed casts return null, identifiers are case-insensitive, and timestamps use UTC.
RULE_SQL_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.caseSensitive": "false",
    "spark.sql.session.timeZone": "UTC",
}


@lru_cache(maxsize=1)
def rule_session(spark: SparkSession) -> SparkSession:
    """Return an isolated session on the same SparkContext, configured with `RULE_SQL_CONF`."""
    session = spark.newSession()
    for key, value in RULE_SQL_CONF.items():
        session.conf.set(key, value)
    return session


def with_rule_column(df: DataFrame, output_col: str, sql: str) -> DataFrame:
    """Add a column from a SQL expression resolved under `RULE_SQL_CONF`."""
    resolved = _rebind_to_session(df, rule_session(df.sparkSession)).selectExpr(
        "*", f"{sql} AS {output_col}"
    )
    return _rebind_to_session(resolved, df.sparkSession)


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a DataFrame's logical plan to another session through a global temp view, without moving data."""
    view_name = f"handed_over_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
