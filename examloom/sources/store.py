"""Atomic multi-table commits on plain files.

Files can't be updated in place, and a stage changes several tables at once. A job therefore writes its tables
to new directories and then adds one small commit file that references them. Readers use the latest commit,
so they see either all of a job's changes or none. Tables that no job has changed are read from the source
directory, which is read-only.

    <state>/commits/00000007.json
    <state>/data/00000007-<run>/<table>-<attempt>/[bucket=<n>/]part-*.parquet
"""

import hashlib
import json
import logging
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, lru_cache, partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.frames import union_all
from examloom.narrowing import (
    Codebook,
    bloom_semi_join,
    find_false_positive_keys,
    bloom_prefilter,
    bloom_left_join,
    bloom_anti_join,
    bloom_anti_join_grouped,
)
from examloom.schemas import SOURCE_TABLES, Changes, Table, Tables
from examloom.session import run_concurrently
from examloom.settings import DEFAULT_SETTINGS, Settings
from examloom.sources.paths import SharedPath
from examloom.sources.scratch import materialize, new_scratch_folder
from examloom.sources.small import create_local_df

log = logging.getLogger(__name__)

# Patches are merged at this count, or compacted into the base if they have also reached this fraction of its size.
MAX_PATCHES = 8
COMPACTION_RATIO = 0.25

# A table that receives small patches is hash-partitioned by its owner key into buckets of about this size.
BUCKET_BYTES = 128 * 1024**2
MAX_BUCKETS = 16_384
NULL_OWNER_BUCKET = -1

# Rename overwrites the target on a local file system, so commit file creation is serialized within a process.
_COMMIT_LOCK = threading.Lock()

# Below this size, shuffling a table's text columns is cheaper than the optimizations that avoid it.
NARROW_FROM_BYTES = 256 * 1024

FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
    },
}


class ConcurrentCommitError(RuntimeError):
    """Another job committed after this one read the tables, so this job must be retried."""


@dataclass(frozen=True)
class Patch:
    """An incremental upsert or delete that can be written without rewriting the table.

    `rows` replace the existing rows with the same value in column `key`. If the patch may delete all rows of
    some keys, `cleared` holds every replaced or deleted key; keys that aren't in the table may be omitted.
    """

    rows: DataFrame
    key: str
    cleared: DataFrame | None = None

    def applied_to(self, existing_df: DataFrame, wide: bool = False) -> DataFrame:
        """Return the full table with this patch applied. If `wide`, most unchanged rows bypass the shuffle."""
        replaced_keys_df = (self.rows if self.cleared is None else self.cleared).select(
            self.key
        )
        unchanged_df = (
            bloom_anti_join(existing_df, replaced_keys_df)
            if wide
            else existing_df.join(replaced_keys_df, self.key, "left_anti")
        )
        return self.rows.select(*existing_df.columns).unionByName(unchanged_df)


@dataclass(frozen=True)
class Append:
    """Rows to append to a table without modifying its existing files."""

    rows: DataFrame


Change = DataFrame | Append | Patch


def apply_changes(
    tables: Tables, changes: Mapping[Table, DataFrame | Patch]
) -> Changes:
    """Return the full contents of each changed table, without writing anything."""
    return {
        table: (
            change.applied_to(tables[table], wide=bool(table.texts))
            if isinstance(change, Patch)
            else change
        )
        for table, change in changes.items()
    }


@dataclass(frozen=True)
class TableManifest:
    """A table's storage layout: its base paths, and the row and key paths of each subsequent patch.

    If `buckets` is greater than one, the first base path is partitioned by bucket.
    """

    base: list[str] = field(default_factory=list)
    key: str | None = None
    patches: list[list[str]] = field(default_factory=list)
    buckets: int = 1


@dataclass(frozen=True)
class Commit:
    """A snapshot of the store: the job that wrote it, the table manifests and each stream's or replay's last step."""

    version: int = 0
    job: str = ""
    run: str = ""
    tables: dict[str, TableManifest] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@lru_cache(maxsize=16)
def _build_codebook(spark: SparkSession, table: Table, path: str) -> Codebook:
    """Build a codebook, cached so readers share one sample. Stale codes affect compression, not correctness."""
    return Codebook.learn(spark.read.load(path, table.format, table.ddl), table.texts)


def _bucket_id(owner: Column, num_buckets: int) -> Column:
    return F.when(owner.isNull(), NULL_OWNER_BUCKET).otherwise(
        F.pmod(F.hash(owner), F.lit(num_buckets))
    )


class TableStore(Mapping[Table, DataFrame]):
    """The tables as of the latest commit, keyed by table definition: `store[PROFILES]`."""

    def __init__(
        self, spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self._state_dir = settings.state_dir
        self._sources = {
            table: settings.locations.get(table.name, f"{source}/{table.name}.parquet")
            for table in SOURCE_TABLES
        }
        self.head = Commit()
        if settings.state_dir:
            self.refresh()

    @cached_property
    def root(self) -> SharedPath:
        """The state directory. If none is configured, a new path is generated on first access."""
        return SharedPath(
            self.spark, self._state_dir or str(new_scratch_folder(self.spark, "state"))
        )

    def __iter__(self) -> Iterator[Table]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def __getitem__(self, table: Table) -> DataFrame:
        manifest = self.locate(table)
        if not manifest.patches:
            return self._base(table, None)
        if manifest.key != table.key and self._is_wide(table):
            return self._current_groups(table)
        return self._assemble(table)

    def lookup(
        self, table: Table, keys_df: DataFrame, owners: DataFrame | None = None
    ) -> DataFrame:
        """Return the table's rows that match `keys_df` on all of its columns.

        Rows are filtered before patches are applied, so a small key set doesn't shuffle the table. If `owners`
        provides the corresponding owner keys as a single column, only their buckets are read.
        """
        return self._assemble(table, keys_df, owners)

    def lookup_in_place(self, table: Table, owners: DataFrame) -> DataFrame:
        """Like `lookup` by `owners`, but filter without a shuffle even if `owners` is too large to broadcast.

        Uses a Bloom filter. Its few false positives are written to a scratch file, which Spark broadcasts to drop them.
        """
        codebook = self.codebook(table)
        patches = self.locate(table).patches
        base_df = self._base(table, owners)
        all_versions_df = union_all(
            [base_df, *(self._read(table, rows_path) for rows_path, _ in patches)]
        )
        false_positives_df = materialize(
            find_false_positive_keys(all_versions_df, owners)
        ).withColumn("other", F.lit(True))

        def encode_and_filter(rows: DataFrame) -> DataFrame:
            candidates_df = bloom_prefilter(
                codebook.shorten(rows.dropna(subset=owners.columns)), owners
            )
            return (
                candidates_df.join(false_positives_df, owners.columns, "left")
                .filter("other IS NULL")
                .select(*rows.columns)
            )

        rows = (
            self.merged_patches(table, encode_and_filter).applied_to(
                encode_and_filter(base_df), wide=True
            )
            if patches
            else encode_and_filter(base_df)
        )
        # The coalesce separates encoding from decoding, which together generate a method too large to JIT-compile.
        return codebook.restore(rows.coalesce(MAX_BUCKETS))

    def recent(self, table: Table) -> DataFrame:
        """Return current rows that need no join: those of the latest patch, or the full table if it has no patches."""
        patches = self.locate(table).patches
        return self._read(table, patches[-1][0]) if patches else self[table]

    def refresh(self) -> None:
        """Load the latest commit. Previously read DataFrames stay on their original snapshot."""
        if latest_commit_file := self.root.last("commits/[0-9]*.json"):
            commit_data = json.loads(latest_commit_file.read_text())
            tables = {
                name: TableManifest(**manifest)
                for name, manifest in commit_data.pop("tables").items()
            }
            self.head = Commit(tables=tables, **commit_data)

    def locate(self, table: Table) -> TableManifest:
        """Return the table's current manifest."""
        return self.head.tables.get(table.name) or TableManifest(
            [self._sources[table]] if table in self._sources else []
        )

    def merged_patches(
        self, table: Table, transform: Callable[[DataFrame], DataFrame] = _identity
    ) -> Patch:
        """Merge the table's patches into one, resolving each key to the latest patch that contains it."""
        manifest = self.locate(table)
        row_dfs, key_dfs = self._numbered_patches(table)
        replaced_keys_df = reduce(DataFrame.union, key_dfs)
        merged_df = transform(row_dfs.pop())
        wide = self._is_wide(table)
        # Leading delete-only patches have no rows to supersede, so skip them to shuffle fewer keys.
        start_index = next(
            (index for index, df in enumerate(row_dfs) if not (wide and df.isEmpty())),
            None,
        )
        if start_index is not None:
            older_df = transform(reduce(DataFrame.union, row_dfs[start_index:]))
            later_keys_df = reduce(DataFrame.union, key_dfs[start_index + 1 :])
            latest_per_key_df = later_keys_df.groupBy(manifest.key).agg(
                F.max("patch").alias("latest")
            )
            if wide:
                older_df = bloom_left_join(
                    older_df, latest_per_key_df, later_keys_df.select(manifest.key)
                )
            else:
                older_df = older_df.join(latest_per_key_df, manifest.key, "left")
            merged_df = merged_df.unionByName(
                older_df.filter("latest IS NULL OR latest <= patch").drop("latest")
            )
        return Patch(
            table.conform(merged_df),
            manifest.key,
            replaced_keys_df.select(manifest.key),
        )

    def begin(self, job: str) -> "Update":
        """Begin a transaction for the next version."""
        return Update(self, job, uuid4().hex)

    def resume(self, job: str, settings: Settings) -> "Update":
        """Like `begin`, but resume an earlier attempt with the same job, settings and source files.

        Tables completed by that attempt are reused, so the job's output must depend only on those inputs.
        """
        source_fingerprints = [
            SharedPath(self.spark, path).fingerprint()
            for path in self._sources.values()
        ]
        run_key = repr((job, replace(settings, state_dir=None), source_fingerprints))
        return Update(self, job, hashlib.sha256(run_key.encode()).hexdigest()[:32])

    def commit(self, job: str, changes: Mapping[Table, Change]) -> None:
        """Write the changed tables and commit them atomically."""
        self.begin(job).commit(changes)

    def commit_when_current(
        self, job: str, compute_changes: Callable[[], Mapping[Table, Change]]
    ) -> None:
        """Compute and commit changes, retrying from the latest snapshot after each commit conflict."""
        while True:
            try:
                return self.commit(job, compute_changes())
            except ConcurrentCommitError:
                self.refresh()

    def keep_result(self, job: str, rows: DataFrame) -> DataFrame:
        """Materialize the result of a job that commits nothing, so that its scratch files can be deleted."""
        path = f"{self.root}/results/{job}-{uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def superseded_paths(self) -> list[str]:
        """List directories of old versions, abandoned attempts and saved results, for a retention job to delete."""
        manifests = self.head.tables.values()
        paths = [path for manifest in manifests for path in manifest.base]
        paths += [
            path
            for manifest in manifests
            for patch in manifest.patches
            for path in patch
        ]
        referenced_names = {path.rpartition("/")[2] for path in paths}
        return [
            str(folder)
            for folder in self.root.glob("data/*/*")
            if folder.name not in referenced_names
            and int(folder.parent.name.partition("-")[0]) <= self.head.version
        ] + [str(folder) for folder in self.root.glob("results/*")]

    def codebook(self, table: Table) -> Codebook:
        """Return the dictionary encoding for the table's frequent text values. It is empty for small tables."""
        return (
            _build_codebook(self.spark, table, self.locate(table).base[0])
            if self._is_wide(table)
            else Codebook()
        )

    def _is_wide(self, table: Table) -> bool:
        manifest = self.locate(table)
        paths = (
            [*manifest.base, *(rows_path for rows_path, _ in manifest.patches)]
            if table.texts
            else []
        )
        return (
            sum(SharedPath(self.spark, path).size() for path in paths)
            > NARROW_FROM_BYTES
        )

    def _numbered_patches(
        self, table: Table
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        manifest = self.locate(table)
        key_table = replace(table, ddl=f"{manifest.key} {table.types[manifest.key]}")
        row_dfs, key_dfs = [], []
        for index, (rows_path, keys_path) in enumerate(manifest.patches):
            row_dfs.append(
                self._read(table, rows_path).withColumn("patch", F.lit(index))
            )
            key_dfs.append(
                self._read(key_table, keys_path).withColumn("patch", F.lit(index))
            )
        return row_dfs, key_dfs

    def _current_groups(self, table: Table) -> DataFrame:
        """Read a full table whose patches replace groups of rows, such as all rows for a user."""
        (*older_patch_dfs, latest_patch_df), key_dfs = self._numbered_patches(table)
        codebook = self.codebook(table)
        base_df = self._base(table, None).withColumn("patch", F.lit(-1))
        superseded_keys_df = (
            union_all(key_dfs)
            .withColumn("patch", F.expr("explode(sequence(-1, patch - 1))"))
            .distinct()
        )
        unchanged_df = bloom_anti_join_grouped(
            codebook.shorten(union_all([base_df, *older_patch_dfs])), superseded_keys_df
        )
        return table.conform(
            latest_patch_df.unionByName(codebook.restore(unchanged_df))
        )

    def _assemble(
        self,
        table: Table,
        keys_df: DataFrame | None = None,
        owners: DataFrame | None = None,
    ) -> DataFrame:
        codebook = self.codebook(table)
        wide = self._is_wide(table)

        def encode_and_filter(rows: DataFrame) -> DataFrame:
            rows = codebook.shorten(rows)
            if keys_df is None:
                return rows
            return (
                bloom_semi_join(rows, keys_df)
                if wide
                else rows.join(keys_df, keys_df.columns, "left_semi")
            )

        rows = encode_and_filter(self._base(table, owners))
        if self.locate(table).patches:
            rows = table.conform(
                self.merged_patches(table, encode_and_filter).applied_to(rows, wide)
            )
        return codebook.restore(rows)

    def _base(self, table: Table, owners: DataFrame | None) -> DataFrame:
        manifest = self.locate(table)
        if manifest.buckets == 1:
            return (
                self._read(table, *manifest.base)
                if manifest.base
                else create_local_df(self.spark, [], table.ddl)
            )
        partitioned_path, *appended_paths = manifest.base
        rows = self._read(
            replace(table, ddl=f"{table.ddl}, bucket int"), partitioned_path
        )
        if owners is not None:
            owner_buckets = (
                owners.select(_bucket_id(owners[0], manifest.buckets))
                .distinct()
                .collect()
            )
            rows = rows.filter(
                F.col("bucket").isin(
                    NULL_OWNER_BUCKET, *(bucket for (bucket,) in owner_buckets)
                )
            )
        return (
            rows.drop("bucket").union(self._read(table, *appended_paths))
            if appended_paths
            else rows.drop("bucket")
        )

    def _read(self, table: Table, *paths: str) -> DataFrame:
        return self.spark.read.load(
            list(paths), table.format, table.ddl, **FORMAT_OPTIONS[table.format]
        )


class Update:
    """A transaction that stages one run's tables for commit. Tables already in the run's directory are reused."""

    def __init__(self, store: TableStore, job: str, run: str) -> None:
        self._store = store
        self._next = replace(
            store.head, version=store.head.version + 1, job=job, run=run
        )
        self._folder = store.root / f"data/{self._next.version:08d}-{run}"
        self._written: dict[str, str] = {}

    @property
    def already_committed(self) -> bool:
        """Whether this run produced the store's current commit."""
        return self._store.head.run == self._next.run

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Stage one table's rows and read them back. The commit reuses the staged files.

        The rows may include intermediate columns for later steps; readers of the table see only its declared schema.
        """
        path = self._save(table.name, table.format, rows)
        return self._store.spark.read.load(
            path, table.format, rows.schema, **FORMAT_OPTIONS[table.format]
        )

    def commit(
        self,
        changes: Mapping[Table, Change],
        emptied: Iterable[Table] = (),
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Write any tables not yet staged, then commit all of them atomically with `progress`."""
        write_tasks = [
            partial(self._apply, table, change) for table, change in changes.items()
        ]
        manifests = dict(
            zip(
                (table.name for table in changes),
                run_concurrently(self._store.spark, write_tasks),
                strict=True,
            )
        )
        commit = replace(
            self._next,
            tables=self._next.tables
            | {table.name: TableManifest() for table in emptied}
            | manifests,
            progress={**self._next.progress, **(progress or {})},
        )
        commit_file = self._store.root / f"commits/{commit.version:08d}.json"
        try:
            with _COMMIT_LOCK:
                commit_file.create_text(json.dumps(asdict(commit), indent=1))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {commit.version} of {self._store.root} already exists"
            ) from error
        self._store.head = commit
        log.info(
            "%s committed version %d of %s: %s",
            commit.job,
            commit.version,
            self._store.root,
            ", ".join(manifests),
        )

    def _apply(self, table: Table, change: Change) -> TableManifest:
        if isinstance(change, DataFrame):
            return TableManifest(
                [self._save(table.name, table.format, table.conform(change))]
            )
        manifest = self._store.locate(table)
        if manifest == TableManifest():
            return self._apply(table, change.rows)
        if isinstance(change, Append):
            manifest = self._fold(table) if manifest.patches else manifest
            return replace(
                manifest, base=manifest.base + self._apply(table, change.rows).base
            )
        rows_path, keys_path = self._save_patch(table.name, table, change)
        if self._store.spark.read.load(
            [rows_path, keys_path], table.format, table.ddl
        ).isEmpty():
            return manifest
        if manifest.key not in (None, change.key) or (
            manifest.buckets == 1 and self._gains_from_buckets(table, rows_path)
        ):
            manifest = self._fold(table)
        if len(manifest.patches) >= MAX_PATCHES:
            manifest = self._compact(table, manifest)
        return replace(
            manifest,
            key=change.key,
            patches=[*manifest.patches, [rows_path, keys_path]],
        )

    def _compact(self, table: Table, manifest: TableManifest) -> TableManifest:
        if self._size(
            rows_path for rows_path, _ in manifest.patches
        ) >= COMPACTION_RATIO * self._size(manifest.base):
            return self._fold(table)
        merged_patch = self._store.merged_patches(table)
        return replace(
            manifest,
            patches=[self._save_patch(f"{table.name}.merged", table, merged_patch)],
        )

    def _fold(self, table: Table) -> TableManifest:
        rows = self._store[table]
        num_buckets = self._buckets_for(table)
        if num_buckets == 1:
            return TableManifest(
                [self._save(f"{table.name}.folded", table.format, rows)]
            )
        codebook = self._store.codebook(table)
        rows = codebook.shorten(rows).withColumn(
            "bucket", _bucket_id(F.expr(table.owner), num_buckets)
        )
        rows = codebook.restore(
            rows.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        )
        return TableManifest(
            [self._save(f"{table.name}.folded", table.format, rows, by="bucket")],
            buckets=num_buckets,
        )

    def _gains_from_buckets(self, table: Table, rows_path: str) -> bool:
        """Return whether patches like this one allow bucket pruning, without which a full rewrite isn't worthwhile."""
        if (num_buckets := self._buckets_for(table)) == 1:
            return False
        rows = self._store.spark.read.load(rows_path, table.format, table.ddl)
        return (
            0
            < rows.select(F.approx_count_distinct(F.expr(table.owner))).first()[0]
            < num_buckets
        )

    def _buckets_for(self, table: Table) -> int:
        size_bytes = self._size(self._store.locate(table).base) if table.owner else 0
        return min(max(1, math.ceil(size_bytes / BUCKET_BYTES)), MAX_BUCKETS)

    def _size(self, paths: Iterable[str]) -> int:
        return sum(SharedPath(self._store.spark, path).size() for path in paths)

    def _save_patch(self, name: str, table: Table, patch: Patch) -> list[str]:
        rows_path = self._save(name, table.format, table.conform(patch.rows))
        if patch.cleared is None:
            return [rows_path, rows_path]
        return [
            rows_path,
            self._save(
                f"{name}.keys", table.format, patch.cleared.select(patch.key).distinct()
            ),
        ]

    def _save(
        self, name: str, file_format: str, rows: DataFrame, by: str | None = None
    ) -> str:
        if name not in self._written:
            if success_marker := self._folder.last(f"{name}-*/_SUCCESS"):
                self._written[name] = str(success_marker.parent)
            else:
                attempt_dir = f"{name}-{uuid4().hex}"
                writer = rows.write.format(file_format).options(
                    **FORMAT_OPTIONS[file_format]
                )
                writer.save(f"{self._folder}/{attempt_dir}", partitionBy=by)
                self._written[name] = str(self._folder.last(attempt_dir))
        return self._written[name]
