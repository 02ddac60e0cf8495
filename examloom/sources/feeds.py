"""Append-only file sinks that write each micro-batch exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from examloom.schemas import Table
from examloom.sources.paths import ScratchFolder, SharedPath
from examloom.sources.store import TableStore


@dataclass(frozen=True)
class Feed:
    """A plain Parquet dataset laid out as `<state>/feeds/<table>/[<column>=<value>/]batch=<n>/`.

    Each batch is written to a staging directory and then moved into place. Partitions already moved by an
    interrupted attempt are skipped, so replays are idempotent: nothing is duplicated or overwritten.
    """

    table: Table
    partition_column: str | None = None

    def folder(self, store: TableStore) -> SharedPath:
        """Return the feed's root directory."""
        return store.root / f"feeds/{self.table.name}"

    def append(self, store: TableStore, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch to the feed."""
        feed_dir = self.folder(store)
        staging_dir = ScratchFolder(store.spark, str(store.root), "_incoming")
        staged_path = staging_dir / self.table.name
        try:
            self.table.conform(df).write.parquet(
                str(staged_path), partitionBy=self.partition_column, compression="zstd"
            )
            if self.partition_column:
                moves = [
                    (partition, feed_dir / partition.name)
                    for partition in staged_path.glob(f"{self.partition_column}=*")
                ]
            else:
                moves = [(staged_path, feed_dir)]
            for source, target_parent in moves:
                if not (target := target_parent / f"batch={batch_id}").exists():
                    source.move_to(target)
        finally:
            staging_dir.remove()

    def read(self, store: TableStore) -> DataFrame:
        """Read all appended batches."""
        feed_dir = self.folder(store)
        feed_dir.make_folder()
        return self.table.conform(
            store.spark.read.schema(self.table.ddl).parquet(str(feed_dir))
        )
