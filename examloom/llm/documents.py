"""Spark helpers shared by the operators: word counts, document keys, pass-through columns and checkpoints."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examloom.session import session_options
from examloom.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the document's text, replacing null with an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count() -> Column:
    """Count the words in the document's text."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def document_key(rank: Column | None = None) -> Column:
    """Build a non-null key that is equal only for duplicate rows and sorts by `rank`, then id, with nulls last."""
    rank_fields = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    return F.struct(
        *rank_fields,
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content")
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random number strictly between 0 and 1 that is stable across runs and retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52


def pack_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct, so their names can't collide with `temp_columns`."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_row(packed: DataFrame, **new_columns: Column) -> DataFrame:
    """Unpack the `row` struct. Each of `new_columns` replaces the column of the same name, or is appended."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return packed.select(
        *(
            columns | {name: value.alias(name) for name, value in new_columns.items()}
        ).values()
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared scratch directory and immediately clean up upstream shuffle files to free disk space."""
    with session_options(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows)


def get_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
