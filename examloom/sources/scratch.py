"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from examloom.sources.paths import ScratchFolder

_scoped_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="examloom-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a unique path under the scratch root."""
    return ScratchFolder(spark, f"{get_scratch_root(spark)}/examloom", prefix)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back in `spark`, which defaults to its own session.

    The result is computed only once, has its lineage truncated, and has size statistics, which
    Spark checks against its broadcast threshold before it shuffles the other side of a join.
    """
    spark = spark or df.sparkSession
    scratch_dir = new_scratch_folder(spark, "scratch")
    if (scratch_dirs := _scoped_folders.get()) is not None:
        scratch_dirs.append(scratch_dir)
    df.write.parquet(str(scratch_dir), compression="zstd")
    return spark.read.schema(df.schema).parquet(str(scratch_dir))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories that `materialize` wrote within the block or decorated function.

    Use it only around work whose output is persisted elsewhere before the scope exits.
    """
    scratch_dirs: list[ScratchFolder] = []
    token = _scoped_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()
