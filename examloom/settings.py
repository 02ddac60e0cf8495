"""Job settings and their TOML loader."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import UTC, datetime
from enum import StrEnum
from pathlib import Path

from examloom.states import SELECTED

# A fixed default keeps library calls deterministic. Callers can pass a time or use the system clock, as the CLI does.
DEFAULT_NOW = datetime(2024, 2, 1, tzinfo=UTC)

PRODUCTION = "production"
DEBUG = "debug"


def _to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


class Dialect(StrEnum):
    """The SQL dialect used to interpret rule expressions."""

    EXACT = "exact"
    IGNORE_CASE = "ignore_case"
    MYSQL = "mysql"


class NewUserPolicy(StrEnum):
    """Which accounts get an empty package during bootstrap."""

    WITHOUT_PACKAGE = "without_package"
    CHANGED = "changed"


@dataclass(frozen=True)
class StageQueries:
    """Spark SQL overrides for the stages' built-in lookups. See `examloom.plans.overrides` for inputs and outputs."""

    match: str | None = None
    solutions: str | None = None
    new_users: str | None = None


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC connection settings. Without a `url`, database jobs use a private in-process copy of the tables."""

    url: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    query_timeout_seconds: int = 600
    max_connections: int = 5


@dataclass(frozen=True)
class StreamSettings:
    """Source, checkpoint and trigger settings for a stream.

    feed_dir: landing directory for Parquet files; if unset, the stored table is replayed.
    checkpoint_dir: checkpoint location; by default inside the state directory.
    bytes_per_batch: maximum input size per micro-batch.
    interval: trigger interval, such as "1 minute"; if unset, the stream stops once it has caught up.
    start_empty: whether a stream that builds state tables truncates them on its first run against a state
        directory, to rebuild them from its feed alone. Otherwise it continues from the stored state.
    """

    feed_dir: str | None = None
    checkpoint_dir: str | None = None
    bytes_per_batch: int = 64 * 1024**3
    interval: str | None = None
    start_empty: bool = False


@dataclass(frozen=True)
class HistorySettings:
    """Timestamps for point-in-time queries and for replay cycles."""

    as_of: Sequence[datetime] = tuple(
        datetime(2024, 1, day, tzinfo=UTC) for day in (8, 15, 22, 29)
    )
    cycles: Sequence[datetime] = (
        datetime(2024, 1, 11, tzinfo=UTC),
        datetime(2024, 1, 21, tzinfo=UTC),
        DEFAULT_NOW,
    )

    def __post_init__(self) -> None:
        for name in ("as_of", "cycles"):
            object.__setattr__(
                self, name, tuple(sorted(set(map(_to_utc, getattr(self, name)))))
            )


@dataclass(frozen=True)
class Settings:
    """Job configuration.

    state_dir: directory of committed table versions; if unset, each run gets a new directory under
        `spark.checkpoint.dir`.
    locations: path overrides, by table name, for source tables outside the source directory.
    now: the processing timestamp written to rows; None reads the system clock once per run or micro-batch.
    mode: any value other than "production" also includes unpublished guidelines.
    dialect: the SQL dialect of rule expressions.
    refresh_rules: whether Prepare updates existing rules with their guideline's current text columns.
    selected_status: the item status that protects an item from Clean.
    null_as_zero: whether Clean treats null ages and age bounds as zero.
    stage: the stage that the `poll_stage` job runs.
    poll_seconds: the polling interval; if unset, the stage stops once no work is left.
    """

    state_dir: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    now: datetime | None = DEFAULT_NOW
    mode: str = PRODUCTION
    dialect: Dialect = Dialect.EXACT
    refresh_rules: bool = False
    selected_status: str = SELECTED
    null_as_zero: bool = False
    stage: str = "prepare"
    poll_seconds: float | None = None
    new_users: NewUserPolicy = NewUserPolicy.WITHOUT_PACKAGE
    queries: StageQueries = StageQueries()
    database: DatabaseSettings = field(default_factory=DatabaseSettings)
    stream: StreamSettings = StreamSettings()
    history: HistorySettings = HistorySettings()

    def __post_init__(self) -> None:
        object.__setattr__(self, "dialect", Dialect(self.dialect))
        object.__setattr__(self, "new_users", NewUserPolicy(self.new_users))
        object.__setattr__(self, "now", self.now and _to_utc(self.now))

    def pinned(self) -> "Settings":
        """Return settings with `now` resolved, so that all tables in a run share the same timestamp."""
        return (
            self
            if self.now
            else replace(self, now=datetime.now(UTC).replace(microsecond=0))
        )


DEFAULT_SETTINGS = Settings()

_SECTIONS = {
    option.name: option.type for option in fields(Settings) if is_dataclass(option.type)
}


def load_settings(path: str | Path, base: Settings = DEFAULT_SETTINGS) -> Settings:
    """Load a TOML file whose keys are the fields of `Settings`. Unknown keys raise a ValueError."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    try:
        sections = {
            name: section_cls(**config[name])
            for name, section_cls in _SECTIONS.items()
            if name in config
        }
        return replace(base, **(config | sections))
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error
