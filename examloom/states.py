"""Status values and sentinel timestamps that record a row's processing state."""

from datetime import UTC, datetime

# Guideline status "published" and item status "selected", as the editorial tool and the app store them.
PUBLISHED = "已发布"
SELECTED = "已选中"

# Risk types of a guideline's two rules.
HIGH = "high"
LOW = "low"
RISK_TYPES = (HIGH, LOW)

# Statuses of rules, items, packages and counters.
PENDING = "pending"
MATCH = "match"
DISMATCH = "dismatch"
DONE = "done"
IN_PROCESS = "inprocess"
READY = "ready"

# A rule's sysflag identifies its next pipeline stage.
TO_PREPARE = "toPrepare"
TO_MATCH = "toMatch"
TO_GENERATE = "toGenerate"
TO_RELEASE = "toRelease"

# A profile's status is the last stage it reached; each stage has its own timestamp column.
PREPARED = "prepared"
MATCHED = "matched"
GENERATED = "generated"
RELEASED = "released"
STAGE_TIMESTAMP_COLUMNS = {
    PREPARED: "lastpreparedon",
    MATCHED: "lastmatchedon",
    GENERATED: "lastgeneratedon",
    RELEASED: "lastreleasedon",
}

# The author of system-generated rows.
ROBOT = "robot"

# The "never edited" sentinel is later than "never evaluated", so that a new profile counts as changed.
NEVER_TIMESTAMP = datetime(1980, 1, 1, tzinfo=UTC)
NEVER_EDITED_TIMESTAMP = datetime(1990, 1, 1, tzinfo=UTC)
