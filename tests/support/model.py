"""Row-by-row reference implementation of the pipeline stages in plain Python, with DuckDB evaluating expressions.

It shares no logic with the library, so it can serve as an independent test oracle.
"""

import hashlib
import re
from collections import defaultdict
from datetime import UTC, datetime

import duckdb
import pyarrow as pa

from examloom.schemas import EDITED_FIELDS, PROFILES, STATE_TABLES
from examloom.states import PUBLISHED, SELECTED
from tests.support.compare import assert_same_rows
from tests.support.datasets import ARROW_TYPES

NOW = datetime(2024, 2, 1, tzinfo=UTC)
RULE_TEXT_COLUMNS = (
    "originate",
    "description",
    "concernedfactors",
    "riskdefine",
    "disease_name",
)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def select_columns(row, *columns):
    return {name: row[name] for name in columns}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_entries(text):
    return {entry.strip(" ").lower() for entry in re.split("[,，]", text or "")} - {""}


def is_changed(profile):
    return profile["lastmodifiedon"] > profile["lastevaluatedon"]


def is_outside_age_range(age_range, age):
    too_young = None not in (age, age_range["startage"]) and age_range["startage"] > age
    return too_young or (
        None not in (age, age_range["endage"]) and age_range["endage"] < age
    )


def edit_order(edit):
    return edit["lastmodifiedon"], edit["edit_id"]


def versions_as_of(versions, as_of):
    sorted_versions = sorted(
        versions, key=lambda version: (version["validfrom"], version["version_id"])
    )
    return {
        version["examguideline_id"]: version
        for version in sorted_versions
        if version["validfrom"] <= as_of
    }


class ExpressionEvaluator:
    """Evaluates SQL expressions against a fixed list of profiles and caches the results."""

    def __init__(self, profiles):
        self.profiles = list(profiles)
        self._places = {
            profile["user_id"]: index for index, profile in enumerate(self.profiles)
        }
        self._known = {None: [None] * len(self.profiles)}
        schema = pa.schema(
            {
                name: ARROW_TYPES[dtype.replace("int", "bigint")]
                for name, dtype in PROFILES.types.items()
            }
        )
        self._database = duckdb.connect(
            config={
                "ieee_floating_point_ops": False,
                "error_on_division_by_zero": False,
            }
        )
        self._database.register("people", pa.Table.from_pylist(self.profiles, schema))

    def outcomes(self, expression):
        """Return a list with True, False or None for each profile, or None if the expression is invalid."""
        if expression is not None and not expression.strip():
            return None
        if expression not in self._known:
            try:
                self._database.sql(
                    f"SELECT 1 FROM people WHERE ({expression})"
                ).fetchall()
                column = (
                    self._database.sql(f"SELECT ({expression}) FROM people")
                    .to_arrow_table()
                    .column(0)
                )
                self._known[expression] = (
                    column.to_pylist() if column.type == pa.bool_() else None
                )
            except (duckdb.ParserException, duckdb.BinderException):
                self._known[expression] = None
        return self._known[expression]

    def is_valid(self, expression):
        return self.outcomes(expression) is not None

    def holds_at(self, expression, index):
        return (
            index is not None
            and self.is_valid(expression)
            and self.outcomes(expression)[index] is True
        )

    def holds(self, expression, user_id):
        return self.holds_at(expression, self._places.get(user_id))

    def verdict(self, rule):
        return (
            "match"
            if self.holds(rule["ruleexpression"], rule["user_id"])
            else "dismatch"
        )


class ReferenceModel:
    """In-memory model of the pipeline that stores each state table as a dict indexed by primary key."""

    def __init__(self, dataset):
        self.tables = dataset.copy()
        self.profiles, self.rules, self.items, self.packages, self.counters = (
            {row[table.key]: row for row in self.tables[table.name]}
            for table in STATE_TABLES
        )
        self.names = {
            name: dict(tuple(row.values()) for row in self.tables[name])
            for name in ("diseases", "exam_items", "exam_frequencies")
        }
        self._solutions = group_by(
            self.tables["exam_solutions"],
            lambda s: (s["examguideline_id"], s["risktype"]),
        )

    def assert_stored_in(self, store):
        state = (self.profiles, self.rules, self.items, self.packages, self.counters)
        for table, rows in zip(STATE_TABLES, state, strict=True):
            assert_same_rows(
                store[table],
                [
                    {name: row.get(name) for name in table.columns}
                    for row in rows.values()
                ],
            )

    def end_of(self, user_id):
        """Summarize a user's state across all five state tables."""
        statuses = [
            rule["status"] for rule in self.rules.values() if rule["user_id"] == user_id
        ]
        revisions = [
            item.get("revision") or 0
            for item in self.items.values()
            if item["user_id"] == user_id
        ]
        return {
            **self.profiles.get(user_id, {}),
            **self.counters.get(user_id, {}),
            **{
                f"{status}_rules": statuses.count(status)
                for status in ("pending", "dismatch", "match", "done")
            },
            "user_id": user_id,
            "item_count": len(revisions),
            "revision_sum": sum(revisions),
            "profile_status": self.profiles.get(user_id, {}).get("status"),
            "package_status": self.packages.get(user_id, {}).get("status"),
        }

    def catalog_rules(self, everything=False):
        return [
            {
                **select_columns(
                    guideline,
                    "originate",
                    "description",
                    "concernedfactors",
                    "disease_id",
                ),
                "guideline_id": guideline["examguideline_id"],
                "risktype": risk_type,
                "riskdefine": guideline[f"{risk_type}riskdefine"],
                "ruleexpression": guideline[f"{risk_type}riskexpression"],
                "disease_name": self.names["diseases"].get(guideline["disease_id"]),
                "published": guideline["status"] == PUBLISHED,
            }
            for guideline in self.tables["guidelines"]
            if everything or guideline["status"] == PUBLISHED
            for risk_type in ("high", "low")
        ]

    def solutions_of(self, rule):
        return (
            self._solutions[rule["guideline_id"], rule["risktype"]]
            if rule["risktype"] is not None
            else []
        )

    def matches(self, profiles=None, everything=False):
        """Yield each profile with its matching catalog rules."""
        evaluator = ExpressionEvaluator(
            self.profiles.values() if profiles is None else profiles
        )
        rules = self.catalog_rules(everything)
        for index, profile in enumerate(evaluator.profiles):
            yield profile, [
                rule
                for rule in rules
                if evaluator.holds_at(rule["ruleexpression"], index)
            ]

    def recommendations(self, profiles=None, everything=False):
        """Yield each profile with its recommended items, enriched with their rule and solution columns."""
        for profile, rules in self.matches(profiles, everything):
            yield profile, [
                {**solution, **rule, **self.item_for(rule, solution)}
                for rule in (self.rule_for(profile["user_id"], rule) for rule in rules)
                for solution in self.solutions_of(rule)
                if not is_outside_age_range(solution, profile["age"])
            ]

    def edited_profiles(self, only_fresh=False):
        """Return a profile snapshot for each valid edit, deduplicated by edit ID and sorted oldest first."""
        edits = {
            edit["edit_id"]: edit for edit in self.tables["profile_edits"]
        }.values()
        snapshots = []
        for edit in edits:
            profile = self.profiles.get(edit["user_id"])
            if profile and edit["lastmodifiedon"]:
                if not only_fresh or edit["lastmodifiedon"] > max(
                    profile["lastmodifiedon"], profile["lastevaluatedon"]
                ):
                    snapshots.append({**profile, **edit})
        return sorted(snapshots, key=edit_order)

    def apply_edit(self, edit):
        self.profiles[edit["user_id"]].update(
            select_columns(edit, "lastmodifiedon", *EDITED_FIELDS)
        )

    @staticmethod
    def rule_for(user_id, rule):
        return {
            **rule,
            "user_id": user_id,
            "rule_id": f"{user_id}-{rule['risktype']}-{rule['guideline_id']}",
        }

    def item_for(self, rule, solution, now=NOW):
        return {
            **select_columns(rule, "user_id", "risktype", *RULE_TEXT_COLUMNS),
            **select_columns(solution, "features", "startage", "endage"),
            "checkupitem_id": md5(f"{rule['user_id']}-{solution['examsolution_id']}"),
            "subgroup": md5(
                rule["rule_id"]
                + solution["examsolution_id"]
                + (solution["subgroup"] or "")
            ),
            "solution_id": solution["examsolution_id"],
            "name": self.names["exam_items"].get(solution["examitem_id"]),
            "frequency": self.names["exam_frequencies"].get(
                solution["examfrequency_id"]
            ),
            **{
                "status": "ready",
                "worker": "robot",
                "sysflag": "pending",
                "generatedtime": now,
                "revision": 1,
            },
        }

    def queued(self, sysflag, status):
        sorted_rules = map(self.rules.get, sorted(self.rules))
        return [
            rule
            for rule in sorted_rules
            if (rule["sysflag"], rule["status"]) == (sysflag, status)
        ]

    def prepare(self, now=NOW, everything=False, refresh=False):
        changed_user_ids = {
            user_id for user_id, profile in self.profiles.items() if is_changed(profile)
        }
        self.items = {
            key: item
            for key, item in self.items.items()
            if item["user_id"] not in changed_user_ids
        }
        catalog = self.catalog_rules(everything)
        for user_id in changed_user_ids:
            new_package = {
                "checkuppackage_id": user_id,
                "user_id": user_id,
                "createby": "robot",
                "createon": now,
            }
            self.packages.setdefault(user_id, new_package)["status"] = "pending"
            self.profiles[user_id]["lastevaluatedon"] = now
            for rule in (self.rule_for(user_id, rule) for rule in catalog):
                stored_rule = self.rules.setdefault(
                    rule["rule_id"], {**rule, "createdon": now}
                )
                stored_rule.update(status="pending", sysflag="toMatch", modifiedon=now)
                stored_rule.update(
                    select_columns(rule, "ruleexpression", *RULE_TEXT_COLUMNS)
                    if refresh
                    else {}
                )
                self.profiles[user_id].update(status="prepared", lastpreparedon=now)

    def match(self, now=NOW):
        evaluator = ExpressionEvaluator(self.profiles.values())
        for rule in self.queued("toMatch", "pending"):
            if evaluator.is_valid(rule["ruleexpression"]):
                rule.update(status=evaluator.verdict(rule), sysflag="toGenerate")
                self.profiles.get(rule["user_id"], {}).update(
                    status="matched", lastmatchedon=now
                )

    def generate(self, now=NOW, lookup=None):
        for rule in self.queued("toGenerate", "match"):
            user_id = rule["user_id"]
            new_counter = {
                "checkuppackage_id": user_id,
                "matchedrules": 0,
                "generatedrules": 0,
                "status": "inprocess",
            }
            counter = self.counters.setdefault(user_id, new_counter)
            counter["matchedrules"] += 1
            counter["generatedrules"] += 1
            rule["sysflag"] = "toRelease"
            self.profiles.get(user_id, {}).update(
                status="generated", lastgeneratedon=now
            )
            for solution in (lookup or self.solutions_of)(rule):
                rule["status"] = "done"
                item = {
                    **self.item_for(rule, solution, now),
                    "risktype": solution["risktype"],
                }
                stored_item = self.items.setdefault(item["checkupitem_id"], item)
                if stored_item is not item:
                    stored_item["sysflag"] = "pending"
                    stored_item["revision"] = (
                        None
                        if stored_item["revision"] is None
                        else stored_item["revision"] + 1
                    )

    def clean(self, null_as_zero=False):
        for key, item in list(self.items.items()):
            ages = {
                **select_columns(item, "startage", "endage"),
                "age": self.profiles.get(item["user_id"], {}).get("age"),
            }
            if null_as_zero:
                ages = {name: value or 0 for name, value in ages.items()}
            if item["status"] not in (None, SELECTED) and is_outside_age_range(
                ages, ages["age"]
            ):
                del self.items[key]

    def release(self, now=NOW):
        for user_id, counter in self.counters.items():
            counter["status"] = (
                "inprocess"
                if counter["matchedrules"] > counter["generatedrules"]
                else "ready"
            )
            self.packages.get(user_id, {}).update(
                status=counter["status"], generatedtime=now
            )
            self.profiles.get(user_id, {}).update(status="released", lastreleasedon=now)
        for item in self.items.values():
            if item["user_id"] in self.counters:
                item.update(checkuppackage_id=item["user_id"], sysflag="done")

    def cycle(
        self, now=NOW, everything=False, refresh=False, null_as_zero=False, lookup=None
    ):
        self.prepare(now, everything, refresh)
        self.match(now)
        self.generate(now, lookup)
        self.clean(null_as_zero)
        self.release(now)
        return self
