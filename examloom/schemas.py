"""Declared schemas and column defaults of the state tables, the catalog and the edit feed."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examloom.states import (
    IN_PROCESS,
    LOW,
    NEVER_TIMESTAMP,
    NEVER_EDITED_TIMESTAMP,
    PENDING,
    STAGE_TIMESTAMP_COLUMNS,
    TO_PREPARE,
)

_COLUMN_SEPARATOR_PATTERN = re.compile(r",(?![^<]*>)")


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, column defaults and file format.

    `owner` is the SQL expression for the bucketing key, usually a user ID, by which a large table is hash-bucketed.
    `texts` lists the repetitive free-text columns that make its rows wide.
    """

    name: str
    ddl: str = field(repr=False)
    defaults: Mapping[str, object] = field(
        default_factory=dict, compare=False, repr=False
    )
    format: str = "parquet"
    owner: str | None = field(default=None, repr=False)
    texts: tuple[str, ...] = field(default=(), repr=False)

    @cached_property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in declared order."""
        return dict(
            column.strip().split(maxsplit=1)
            for column in _COLUMN_SEPARATOR_PATTERN.split(self.ddl)
        )

    @property
    def columns(self) -> list[str]:
        """The column names, in declared order."""
        return list(self.types)

    @property
    def key(self) -> str:
        """The first column, which is the primary key of a state or catalog table."""
        return self.columns[0]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.types.items()
            )
        )

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Add missing columns with their defaults and conform to the schema. Existing nulls are preserved."""
        input_columns = set(df.columns)
        missing_columns = {
            name: F.lit(self.defaults.get(name))
            for name in self.types
            if name not in input_columns
        }
        return self.conform(df.withColumns(missing_columns))


Tables = Mapping[Table, DataFrame]
Changes = dict[Table, DataFrame]

DISEASE_LIST_COLUMNS = ("suffereddiseases", "inheritdiseases", "concerndiseases")
EDITED_FIELDS = ("height", "weight", "age", *DISEASE_LIST_COLUMNS, "tags")

# Free-text columns that are denormalized from a guideline into its stored rules, and from those into their items.
RULE_TEXT_COLUMNS = (
    "originate",
    "description",
    "concernedfactors",
    "riskdefine",
    "disease_name",
)

PROFILES = Table(
    "profiles",
    """user_id string, username string, name string, ip string, status string, email string, phone string,
    openid string, alias string, birthday string, sex string, birthplace string, liveplace string,
    marriagestatus string, career string, degree string, avatar string, height int, weight int, age int,
    suffereddiseases string, inheritdiseases string, concerndiseases string, tags string,
    lastmodifiedon timestamp, lastpreparedon timestamp, lastmatchedon timestamp, lastgeneratedon timestamp,
    lastreleasedon timestamp, lastevaluatedon timestamp""",
    defaults={
        "height": 170,
        "weight": 65,
        "age": 0,
        **dict.fromkeys((*DISEASE_LIST_COLUMNS, "tags"), ""),
        "lastmodifiedon": NEVER_EDITED_TIMESTAMP,
        **dict.fromkeys(
            (*STAGE_TIMESTAMP_COLUMNS.values(), "lastevaluatedon"), NEVER_TIMESTAMP
        ),
    },
    owner="user_id",
)

USER_RULES = Table(
    "user_rules",
    """rule_id string, user_id string, guideline_id string, originate string, description string,
    concernedfactors string, riskdefine string, disease_name string, risktype string, ruleexpression string,
    status string, sysflag string, createdon timestamp, modifiedon timestamp, worker string""",
    defaults={
        **dict.fromkeys(RULE_TEXT_COLUMNS, ""),
        "risktype": LOW,
        "ruleexpression": "1=1",
        "status": PENDING,
        "sysflag": TO_PREPARE,
        "createdon": NEVER_TIMESTAMP,
        "modifiedon": NEVER_TIMESTAMP,
    },
    owner="user_id",
    texts=(*RULE_TEXT_COLUMNS, "ruleexpression"),
)

ITEMS = Table(
    "checkup_items",
    """checkupitem_id string, subgroup string, name string, features string, frequency string, status string,
    originate string, description string, generatedtime timestamp, worker string, revision int, sysflag string,
    checkuppackage_id string, user_id string, concernedfactors string, disease_name string, risktype string,
    solution_id string, riskdefine string, startage int, endage int""",
    # If an item's ID isn't derived from its user ID, its bucketing key is null so that lookups by either ID find it.
    owner="if(checkupitem_id = md5(concat(user_id, '-', solution_id)), user_id, NULL)",
    texts=(*RULE_TEXT_COLUMNS, "name", "features", "frequency"),
)

PACKAGES = Table(
    "checkup_packages",
    """checkuppackage_id string, user_id string, status string, sysflag string, createby string, revision int,
    createon timestamp, generatedtime timestamp""",
    owner="checkuppackage_id",
)

COUNTERS = Table(
    "rule_counters",
    "checkuppackage_id string, matchedrules int, generatedrules int, status string",
    defaults={"matchedrules": 0, "generatedrules": 0, "status": IN_PROCESS},
    owner="checkuppackage_id",
)

ACCOUNTS = Table("app_users", "user_id string, signup_form string")

EDITS = Table(
    "profile_edits",
    """edit_id bigint, user_id string, receivedon timestamp, lastmodifiedon timestamp, height int, weight int,
    age int, suffereddiseases string, inheritdiseases string, concerndiseases string, tags string""",
)

LEGACY_RULES = Table(
    "legacy_rules",
    "legacy_rule_id bigint, user_id string, ruleexpression string, status string, sysflag string",
)

GUIDELINES = Table(
    "guidelines",
    """examguideline_id string, disease_id string, originate string, concernedfactors string, description string,
    highriskdefine string, highriskexpression string, lowriskdefine string, lowriskexpression string,
    status string""",
)

GUIDELINE_VERSIONS = Table(
    "guideline_versions", f"version_id bigint, validfrom timestamp, {GUIDELINES.ddl}"
)

SOLUTIONS = Table(
    "exam_solutions",
    """examsolution_id string, examguideline_id string, risktype string, subgroup string, features string,
    examfrequency_id string, examitem_id string, startage int, endage int""",
)

DISEASES = Table("diseases", "disease_id string, name string")
EXAMS = Table("exam_items", "examitem_id string, name string")
FREQUENCIES = Table("exam_frequencies", "examfrequency_id string, name string")

DERIVED_TABLES = (USER_RULES, ITEMS, PACKAGES, COUNTERS)
STATE_TABLES = (PROFILES, *DERIVED_TABLES)
CATALOG_TABLES = (GUIDELINES, SOLUTIONS, DISEASES, EXAMS, FREQUENCIES)
SOURCE_TABLES = (
    *STATE_TABLES,
    *CATALOG_TABLES,
    ACCOUNTS,
    EDITS,
    LEGACY_RULES,
    GUIDELINE_VERSIONS,
)
