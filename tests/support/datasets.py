"""Source table datasets for tests. All personal data, contact details and malformed text are synthetic."""

import random
from copy import deepcopy
from datetime import UTC, datetime, timedelta
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from examloom.schemas import CATALOG_TABLES, SOURCE_TABLES
from examloom.states import PUBLISHED, SELECTED, STAGE_TIMESTAMP_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Non-nullable columns, in addition to each table's primary key.
REQUIRED_COLUMNS = {
    "profiles": {
        "lastmodifiedon",
        "lastevaluatedon",
        *STAGE_TIMESTAMP_COLUMNS.values(),
    },
    "user_rules": {"user_id", "guideline_id", "createdon", "modifiedon"},
    "rule_counters": {"matchedrules", "generatedrules", "status"},
    "profile_edits": {"receivedon"},
    "legacy_rules": {"user_id"},
    "guideline_versions": {"examguideline_id", "validfrom"},
}


def january_timestamp(day, hour=0, minute=0, second=0):
    return datetime(2024, 1, day, hour, minute, second, tzinfo=UTC)


def write_table(path, table, rows):
    """Write rows as one Parquet file; omitted columns get the table's defaults."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([{**table.defaults, **row} for row in rows], schema), path
    )


class Dataset:
    """A directory of source tables, exposed as a `path` for Spark, as lists of dicts and as DuckDB views."""

    def __init__(self, directory):
        self.path = str(directory)

    @classmethod
    def write(cls, directory, rows):
        for table in SOURCE_TABLES:
            write_table(
                directory / f"{table.name}.parquet", table, rows.get(table.name, [])
            )
        return cls(directory)

    def __getitem__(self, name):
        return self._rows[name]

    def copy(self):
        return deepcopy(self._rows)

    def sql(self, query):
        with duckdb.connect() as connection:
            for path in Path(self.path).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
            return connection.sql(query).to_arrow_table()

    @cached_property
    def _rows(self):
        return {
            table.name: pq.read_table(f"{self.path}/{table.name}.parquet").to_pylist()
            for table in SOURCE_TABLES
        }


def awkward(rows):
    """Inject nulls, edge-case values, duplicates and key skew (up to about a third of the rows for one user)."""
    rng = random.Random(7)
    rows["profile_edits"] = list(
        {edit["edit_id"]: edit for edit in rows["profile_edits"]}.values()
    )
    changed_user_id, unchanged_user_id = (
        next(
            p["user_id"]
            for p in rows["profiles"]
            if (p["lastmodifiedon"] > p["lastevaluatedon"]) == is_changed
        )
        for is_changed in (True, False)
    )
    skewed_user_id = min(
        rows["profiles"], key=lambda p: max(p["lastmodifiedon"], p["lastevaluatedon"])
    )["user_id"]
    birthdays = [
        "2000-02-01",
        "20000202",
        "2000-02/01",
        "1999-02-29",
        "1899-12-31",
        "2024/02/02",
    ]
    frequencies = [
        "every 0 years",
        "every 1000 months",
        "every 2 month",
        "every 1 year\n",
    ]
    edge_cases = {
        ("profiles", "age"): (0.15, [0, -3, 1, 120, 121, 2**31 - 1]),
        # Rules square the height, and the reference model does not handle 64-bit integer overflow.
        ("profiles", "height"): (0.1, [0, 2**28, 170]),
        ("profiles", "weight"): (0.1, [2**31 - 1, 65, -1]),
        ("profiles", "birthday"): (0.3, birthdays),
        ("profiles", "tags"): (
            0.1,
            [" Smoker ，smoker,,", "SMOKER", ",", "it's", "a\nb"],
        ),
        ("profiles", "lastmodifiedon"): (
            0.03,
            [january_timestamp(31) + timedelta(days=9)],
        ),
        ("user_rules", "user_id"): (
            0.33,
            [changed_user_id, changed_user_id, unchanged_user_id],
        ),
        ("user_rules", "status"): (0.1, ["match", "match", "pending ", "Pending"]),
        ("user_rules", "risktype"): (0.02, ["High", "medium"]),
        ("checkup_items", "user_id"): (
            0.33,
            [
                unchanged_user_id,
                unchanged_user_id,
                unchanged_user_id,
                "",
                f"{changed_user_id} ",
            ],
        ),
        ("checkup_items", "status"): (0.03, [f"{SELECTED} ", ""]),
        ("checkup_items", "frequency"): (0.1, frequencies),
        ("checkup_items", "disease_name"): (0.05, ["", 'a "quoted"\\ name\r\n']),
        ("profile_edits", "user_id"): (0.33, [skewed_user_id]),
        ("profile_edits", "lastmodifiedon"): (
            0.2,
            [
                january_timestamp(15),
                january_timestamp(15) + timedelta(seconds=600, microseconds=1),
            ],
        ),
        ("guidelines", "status"): (0.08, [f"{PUBLISHED} ", PUBLISHED]),
    }
    for (name, column), (probability, choices) in edge_cases.items():
        for row in rows[name]:
            if rng.random() < probability:
                row[column] = rng.choice(choices)
    for table in SOURCE_TABLES:
        nullable_columns = [
            name
            for name in table.columns[1:]
            if name not in REQUIRED_COLUMNS.get(table.name, ())
        ]
        for row in rows[table.name]:
            row.update({name: None for name in nullable_columns if rng.random() < 0.03})
    edits = rows["profile_edits"]
    edits += rng.choices(edits, k=60) + [edits[0]] * 100
    for table_rows in rows.values():
        rng.shuffle(table_rows)
    return rows


def no_users(rows):
    return {table.name: rows[table.name] for table in CATALOG_TABLES}


def no_catalog(rows):
    return {
        table.name: rows[table.name]
        for table in SOURCE_TABLES
        if table not in CATALOG_TABLES
    }


VARIANTS = {variant.__name__: variant for variant in (awkward, no_users, no_catalog)}
