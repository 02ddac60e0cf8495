"""Helpers for small, catalog-sized tables. Their broadcast hints and all multi-row collects go through this module."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 100_000
MAX_SMALL_BYTES = 64 * 1024**2


def collect_small(df: DataFrame, description: str) -> list[Row]:
    """Collect rows needed on the driver to build a plan. Raise a ValueError if they exceed `MAX_SMALL_ROWS`."""
    rows = df.limit(MAX_SMALL_ROWS + 1).collect()
    if len(rows) > MAX_SMALL_ROWS:
        raise ValueError(f"there are more than {MAX_SMALL_ROWS} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from Python values as a local relation, so that reading it starts no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_lookup_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a lookup table with `create_local_df`, adding a broadcast hint if it is within the row limit."""
    df = create_local_df(spark, rows, schema)
    return F.broadcast(df) if len(rows) <= MAX_SMALL_ROWS else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and add a broadcast hint. If it is too large, return it unchanged for a shuffle join."""
    arrow_table = df.limit(MAX_SMALL_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_SMALL_ROWS or arrow_table.nbytes > MAX_SMALL_BYTES:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def nested_literal(value: list, sql_type: str) -> Column:
    """Build an array literal of numbers, strings, lists or tuples in one JVM call instead of one per element."""
    return F.expr(f"CAST({_to_sql_literal(value)} AS {sql_type})")


def _to_sql_literal(value: object) -> str:
    if isinstance(value, list | tuple):
        return f"{'array' if isinstance(value, list) else 'struct'}({', '.join(map(_to_sql_literal, value))})"
    if isinstance(value, str):
        # Hex-encode strings so that they never need escaping.
        return f"string(X'{value.encode().hex()}')"
    return (
        "NULL"
        if value is None
        else f"{value!r}{'D' if isinstance(value, float) else ''}"
    )
