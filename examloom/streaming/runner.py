"""Shared streaming infrastructure: feed reading, exactly-once micro-batch commits and table replay."""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examloom.frames import prepare_for_skewed_join
from examloom.operators.catalog import Catalog
from examloom.schemas import PROFILES, Table
from examloom.session import run_concurrently, session_options, get_parallelism
from examloom.settings import Settings
from examloom.sources.feeds import Feed
from examloom.sources.paths import ScratchFolder, SharedPath
from examloom.sources.scratch import materialize, scratch_scope
from examloom.sources.store import ConcurrentCommitError, Patch, TableStore, Update
from examloom.streaming.repeats import DeduplicationSpec

log = logging.getLogger(__name__)

# State grows with the number of users or edits, so it is kept on disk in RocksDB with changelog checkpointing.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A replay distributes rows round-robin across this many deliveries, in chunks of this many consecutive rows.
REPLAY_DELIVERY_COUNT = 3
ROWS_PER_RUN = 32

Outputs = Mapping[Table | Feed, Patch | DataFrame]


@dataclass(frozen=True)
class Batch:
    """A micro-batch and the context needed to process it."""

    rows: DataFrame
    store: TableStore
    update: Update
    catalog: Catalog
    settings: Settings

    @property
    def new_rows(self) -> DataFrame:
        """The deduplicated rows not seen in any earlier batch."""
        return self.rows.filter("is_new").drop("copies", "is_new")

    def stored(self, table: Table, user_column: str = "user_id") -> DataFrame:
        """Look up the table's existing rows for the users in this batch."""
        users_df = self.rows.select(F.col("user_id").alias(user_column)).distinct()
        return self.store.lookup(table, users_df, owners=users_df)

    def profiles(self) -> DataFrame:
        """Return the profiles of this batch's users, prepared for a join with batch rows that may be skewed by user."""
        return prepare_for_skewed_join(self.stored(PROFILES))


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    source: the input table.
    step: transforms a micro-batch into table patches and rows to append to feeds.
    upstream: optional filters and stateful operators applied to the stream first.
    repeats: optional deduplication spec for redelivered rows; required to use `Batch.new_rows`.
    catalog_rules: a predicate that selects the catalog rules the job needs.
    reloads_catalog: whether to reload the catalog for each micro-batch.
    builds: the state tables to truncate when `start_empty` is set.
    """

    name: str
    source: Table
    step: Callable[[Batch], Outputs]
    upstream: Callable[[DataFrame], DataFrame] | None = None
    repeats: DeduplicationSpec | None = None
    catalog_rules: str = "true"
    reloads_catalog: bool = False
    builds: tuple[Table, ...] = ()

    def start(
        self, input_df: DataFrame, store: TableStore, settings: Settings
    ) -> StreamingQuery:
        """Start the query on any streaming DataFrame with the source schema, or resume from the checkpoint."""
        if (
            settings.stream.start_empty
            and self.builds
            and self.name not in store.head.progress
        ):
            store.begin(f"{self.name} start").commit(
                {}, emptied=self.builds, progress={self.name: -1}
            )
        stream_df = self.upstream(input_df) if self.upstream else input_df
        if self.repeats:
            stream_df = self.repeats.track(stream_df)
        catalog = Catalog(store, settings, self.catalog_rules)
        interval = settings.stream.interval
        writer = (
            stream_df.writeStream.foreachBatch(
                partial(self._process, store, catalog, settings)
            )
            .outputMode("update")
            .option(
                "checkpointLocation",
                settings.stream.checkpoint_dir
                or f"{store.root}/checkpoints/{self.name}",
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        default_options = {
            **STATE_STORE_OPTIONS,
            "spark.sql.shuffle.partitions": str(get_parallelism(store.spark)),
        }
        with session_options(
            store.spark,
            {
                name: store.spark.conf.get(name, value)
                for name, value in default_options.items()
            },
        ):
            return writer.start()

    def follow(
        self, input_dir: str, store: TableStore, settings: Settings
    ) -> StreamingQuery:
        """Start the query on Parquet files arriving in `input_dir`."""
        return self.start(
            read_file_stream(store.spark, self.source, input_dir, settings),
            store,
            settings,
        )

    def run(self, store: TableStore, settings: Settings) -> None:
        """Stream from the configured feed directory until the query terminates.

        If no directory is configured, replay the stored table: the query processes each delivery, stops, and
        restarts from its checkpoint for the next, like a scheduled job.
        """
        if settings.stream.feed_dir:
            self.follow(settings.stream.feed_dir, store, settings).awaitTermination()
            return
        replay = TableReplay(store, self)
        for _ in replay.deliver():
            self.follow(str(replay.arrived), store, settings).awaitTermination()

    @scratch_scope()
    def _process(
        self,
        store: TableStore,
        catalog: Catalog,
        settings: Settings,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        self._check_checkpoint(store)
        # Materializing runs the stateful operators once and to completion, even if the batch is then skipped. It is
        # read back in the job's own session, with size statistics and adaptive query execution to handle skew.
        batch_df = materialize(
            self.repeats.collapse(batch_df) if self.repeats else batch_df, store.spark
        )
        while not batch_df.isEmpty():
            try:
                return self._attempt(store, catalog, settings, batch_df, batch_id)
            except ConcurrentCommitError:
                log.info(
                    "%s was overtaken in batch %d, and starts it again from the newer state",
                    self.name,
                    batch_id,
                )

    @scratch_scope()
    def _attempt(
        self,
        store: TableStore,
        catalog: Catalog,
        settings: Settings,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        store.refresh()
        if batch_id <= store.head.progress.get(self.name, -1):
            return
        settings = settings.pinned()
        update = store.begin(f"{self.name} batch {batch_id}")
        catalog = (
            Catalog(store, settings, self.catalog_rules)
            if self.reloads_catalog
            else catalog
        )
        outputs = self.step(Batch(batch_df, store, update, catalog, settings))
        feed_outputs = {
            target: df for target, df in outputs.items() if isinstance(target, Feed)
        }
        run_concurrently(
            store.spark,
            (
                partial(feed.append, store, df, batch_id)
                for feed, df in feed_outputs.items()
            ),
        )
        if patches := {
            target: patch
            for target, patch in outputs.items()
            if target not in feed_outputs
        }:
            update.commit(patches, progress={self.name: batch_id})

    def _check_checkpoint(self, store: TableStore) -> None:
        """Ensure the state directory is always used with the same checkpoint, since batch IDs are specific to it."""
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        query_id_file = store.root / f"streams/{self.name}"
        if not query_id_file.exists():
            query_id_file.create_text(query_id)
        elif query_id_file.read_text() != query_id:
            raise ValueError(
                f"{store.root} was written by the stream {self.name} under another checkpoint"
            )


class TableReplay:
    """Replays a stored table as several file deliveries, to backfill or rebuild a streaming job's outputs."""

    def __init__(self, store: TableStore, job: StreamJob) -> None:
        self._store = store
        self._source = job.source
        self._waiting: SharedPath = store.root / f"replays/{job.name}/waiting"
        self.arrived: SharedPath = store.root / f"replays/{job.name}/arrived"
        self.arrived.make_folder()

    def deliver(self) -> Iterator[None]:
        """Move each pending delivery into `arrived` and yield after it. Yield once if none are pending."""
        if not self._waiting.exists():
            delivery_id = (
                F.floor(F.monotonically_increasing_id() / ROWS_PER_RUN)
                % REPLAY_DELIVERY_COUNT
            )
            staging_dir = ScratchFolder(
                self._store.spark, str(self._store.root), "_incoming"
            )
            replay_df = self._store[self._source].withColumn("delivery", delivery_id)
            # With a concurrent writer for every delivery, tasks don't need to sort their rows, which avoids spills.
            with session_options(
                self._store.spark,
                {
                    "spark.sql.maxConcurrentOutputFileWriters": str(
                        REPLAY_DELIVERY_COUNT + 1
                    )
                },
            ):
                replay_df.write.parquet(str(staging_dir), partitionBy="delivery")
            staging_dir.move_to(self._waiting)
        delivery_dirs = self._waiting.glob("delivery=*")
        for delivery_dir in delivery_dirs:
            delivery_dir.move_to(self.arrived / delivery_dir.name)
            yield
        if not delivery_dirs:
            yield


def read_file_stream(
    spark: SparkSession, table: Table, input_dir: str, settings: Settings
) -> DataFrame:
    """Read Parquet files arriving anywhere under `input_dir` as a stream with the table's declared schema."""
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(settings.stream.bytes_per_batch),
    }
    return spark.readStream.schema(table.ddl).options(**options).parquet(input_dir)
