"""Streaming jobs that run Match and Generate on incoming rules, and the full cycle on incoming edits."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examloom.frames import prepare_for_skewed_join
from examloom.functions.status import verdict
from examloom.narrowing import (
    Codebook,
    bloom_semi_join,
    bloom_prefilter,
    bloom_anti_join,
)
from examloom.operators.counters import COUNTED_MATCHES, item_tallies, rule_tallies
from examloom.operators.edits import (
    ACCEPTED,
    EDIT_ORDER,
    QUARANTINED_EDITS,
    edit_defect,
    edited_profiles,
    newest_edits,
    usable_edits,
    with_outcome,
)
from examloom.operators.items import (
    finalize_items,
    is_finalized,
    join_rule_solutions,
    may_have_id_collision,
    project_items,
    increment_revisions,
)
from examloom.operators.mutations import add_membership_flag, update_where
from examloom.operators.queues import scan_matched_rules, scan_pending_rules
from examloom.operators.user_rules import with_solution_count
from examloom.plans.clean import clean
from examloom.plans.cycle import cycle_within
from examloom.plans.generate import take_matches
from examloom.plans.match import REJECTED, REJECTED_RULES, match
from examloom.plans.release import release
from examloom.rules.conditions import (
    build_condition_passes,
    evaluate_rules,
    split_valid_invalid_rules,
)
from examloom.schemas import (
    COUNTERS,
    DERIVED_TABLES,
    EDITED_FIELDS,
    EDITS,
    ITEMS,
    PACKAGES,
    PROFILES,
    RULE_TEXT_COLUMNS,
    USER_RULES,
    Table,
)
from examloom.settings import DEFAULT_SETTINGS, Settings, StreamSettings
from examloom.sources.feeds import Feed
from examloom.sources.scratch import materialize
from examloom.sources.small import create_local_df
from examloom.sources.store import Patch, TableStore, apply_changes
from examloom.states import (
    DISMATCH,
    DONE,
    GENERATED,
    MATCH,
    MATCHED,
    PENDING,
    RELEASED,
    STAGE_TIMESTAMP_COLUMNS,
)
from examloom.streaming.runner import Batch, Outputs, StreamJob

EMPTY_START_SETTINGS = Settings(stream=StreamSettings(start_empty=True))

VERDICTS = Feed(Table("verdicts", "rule_id string, user_id string, verdict string"))
RULE_QUARANTINE = Feed(REJECTED_RULES)

# Per-item state of the Generate stream: arrival count, whether the stream inserted the item, and its lowest rule ID.
ITEM_ARRIVALS = Table(
    "item_arrivals",
    "checkupitem_id string, arrivals bigint, inserted boolean, rule_id string",
    owner="checkupitem_id",
)

# The latest edit applied by the cycle stream for each user.
APPLIED_EDITS = Table(
    "applied_edits",
    "user_id string, lastmodifiedon timestamp, edit_id bigint",
    owner="user_id",
)


def _match(batch: Batch) -> Outputs:
    condition_passes = build_condition_passes(batch.rows, batch.settings.dialect)
    _, rejected_df = split_valid_invalid_rules(batch.rows, condition_passes)
    evaluated_df = evaluate_rules(batch.rows, batch.profiles(), condition_passes)
    return {
        VERDICTS: evaluated_df.withColumn("verdict", verdict(F.col("holds"))),
        RULE_QUARANTINE: rejected_df,
    }


MATCH_QUEUE_JOB = StreamJob(
    "match_queue", USER_RULES, _match, upstream=scan_pending_rules
)


def stream_match_queue(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate queued rules as they arrive, discovering their expressions from each micro-batch.

    Verdicts are appended to the `verdicts` feed. Rules with an invalid expression are appended to `rejected_rules`
    with the reason. Returns the union of both feeds, with the verdict 'rejected' for invalid rules.
    """
    store = TableStore(spark, source, settings)
    MATCH_QUEUE_JOB.run(store, settings)
    rejected_df = RULE_QUARANTINE.read(store).select(
        "rule_id", "user_id", F.lit(REJECTED).alias("verdict")
    )
    return VERDICTS.read(store).unionByName(rejected_df)


def _generate(batch: Batch, codebook: Codebook) -> Outputs:
    """Upsert items for matched rules. Rule and item text columns are dictionary-encoded with `codebook`."""
    key = ITEMS.key
    rule_columns = ("subgroup", *RULE_TEXT_COLUMNS)
    new_items_df = project_items(
        join_rule_solutions(batch.rows, batch.catalog.named_solutions),
        batch.settings.now,
    )
    incoming_df = materialize(
        new_items_df.selectExpr(*ITEMS.columns, "rule_id", "arrivals")
    )
    history_df = batch.store.lookup(
        ITEM_ARRIVALS, incoming_df.select(key), owners=incoming_df.select(key)
    )
    history_df = history_df.select(
        key, F.struct("arrivals", "inserted", "rule_id").alias("earlier")
    )
    existing_df = batch.store.lookup(
        ITEMS, incoming_df.select(key), owners=incoming_df.select("user_id")
    )
    existing_df = materialize(codebook.shorten(existing_df))
    updates_df = incoming_df.select(
        key, "rule_id", "arrivals", F.struct(*rule_columns).alias("offered")
    )
    updates_df = bloom_semi_join(updates_df, existing_df.select(key))

    # Items inserted by this stream use the text of the rule with the lowest ID, regardless of batch order.
    should_overwrite = F.expr("earlier.inserted AND rule_id < earlier.rule_id")
    text_updates = {name: F.col(f"offered.{name}") for name in rule_columns}
    updated_df = increment_revisions(
        update_where(
            existing_df.join(updates_df, key).join(history_df, key, "left"),
            should_overwrite,
            **text_updates,
        )
    )
    flagged_df = add_membership_flag(
        incoming_df, existing_df.select(key), key, "was_stored"
    )
    arrivals_df = flagged_df.join(history_df, key, "left").selectExpr(
        key,
        "arrivals + coalesce(earlier.arrivals, 0) AS arrivals",
        "coalesce(earlier.inserted, NOT was_stored) AS inserted",
        "least(rule_id, earlier.rule_id) AS rule_id",
    )
    items_df = ITEMS.conform(updated_df).unionByName(
        ITEMS.conform(bloom_anti_join(incoming_df, existing_df.select(key)))
    )
    return {
        ITEMS: Patch(items_df, key, cleared=existing_df),
        ITEM_ARRIVALS: Patch(arrivals_df, key),
    }


GENERATE_ITEMS_JOB = StreamJob(
    "generate_items",
    USER_RULES,
    partial(_generate, codebook=Codebook()),
    upstream=scan_matched_rules,
)


def stream_generate_items(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert items for matched rules as they arrive. Batches commit exactly once, so replays never bump a revision.

    Returns the upserted items with their arrival counts and whether the stream `inserted` them.
    """
    store = TableStore(spark, source, settings)
    GENERATE_ITEMS_JOB.run(store, settings)
    output_columns = (
        ITEMS.key,
        "user_id",
        "solution_id",
        "name",
        "frequency",
        "status",
        "sysflag",
        "revision",
    )
    return (
        store[ITEMS]
        .select(*output_columns)
        .join(store[ITEM_ARRIVALS].drop("rule_id"), ITEMS.key)
    )


def _get_due_profiles(batch: Batch) -> DataFrame:
    """Return the edited profiles of users whose latest edit changes in this batch.

    Once the stream has processed a user, their evaluation timestamp is in processing time and is not comparable
    with device event times. From then on, an edit only needs to be newer than the last applied edit.
    """
    applied_df = batch.stored(APPLIED_EDITS).select(
        "user_id", F.struct(*EDIT_ORDER).alias("applied")
    )

    def select_due_profiles(
        edits_df: DataFrame, profiles_df: DataFrame, applied_df: DataFrame
    ) -> DataFrame:
        edited_df = edited_profiles(newest_edits(edits_df), profiles_df).join(
            applied_df, "user_id", "left"
        )
        return edited_df.filter(
            F.coalesce(F.struct(*EDIT_ORDER) > F.col("applied"), "fresh")
        )

    # Find due users without the edited values first, so that only their edits and profiles are joined in full.
    edit_metadata_df = batch.rows.withColumns(dict.fromkeys(EDITED_FIELDS, F.lit(None)))
    due_users_df = materialize(
        select_due_profiles(edit_metadata_df, batch.stored(PROFILES), applied_df)
        .select("user_id", "applied")
        .distinct()
    )
    user_ids_df = due_users_df.select("user_id")
    due_profiles_df = select_due_profiles(
        bloom_prefilter(batch.rows, user_ids_df),
        batch.store.lookup_in_place(PROFILES, user_ids_df),
        due_users_df,
    )
    # Backdate `lastevaluatedon` so that Prepare treats all of these profiles as changed. Prepare then overwrites it.
    return due_profiles_df.withColumn(
        "lastevaluatedon", F.col("lastmodifiedon") - timedelta(seconds=1)
    )


def _build_item_replacement_patch(due_batch: Batch, items_df: DataFrame) -> Patch:
    """Build a patch that replaces all items of the due users, keyed by user ID instead of item ID where possible."""
    location = due_batch.store.locate(ITEMS)
    # Changing the key would force a table rewrite, and checking for ID collisions would scan every bucket.
    if location.key != ITEMS.key and location.buckets == 1:
        if (
            due_batch.store[ITEMS]
            .filter(may_have_id_collision(due_batch.catalog.named_solutions))
            .select(ITEMS.key)
            .isEmpty()
        ):
            return Patch(items_df, "user_id", cleared=due_batch.rows)
    # A new item's ID may already exist under another user.
    written_df = due_batch.update.write(ITEMS, ITEMS.conform(items_df))
    return Patch(
        written_df, ITEMS.key, cleared=written_df.unionByName(due_batch.stored(ITEMS))
    )


def _find_rejected_edits(batch: Batch) -> DataFrame:
    """Return the edits to quarantine with their `outcome`. Unknown users are found first to keep the join small."""
    unknown_users_df = (
        batch.rows.select("user_id")
        .distinct()
        .join(batch.stored(PROFILES), "user_id", "left_anti")
    )
    candidates_df = batch.rows.filter(edit_defect().isNotNull()).unionByName(
        bloom_prefilter(usable_edits(batch.rows), unknown_users_df)
    )
    return with_outcome(candidates_df, batch.profiles()).filter(
        F.col("outcome") != ACCEPTED
    )


def _cycle(batch: Batch) -> Outputs:
    due_profiles_df = materialize(_get_due_profiles(batch))
    due_batch = replace(batch, rows=due_profiles_df)
    state = {
        PROFILES: PROFILES.conform(due_profiles_df),
        USER_RULES: batch.store.lookup_in_place(
            USER_RULES, due_profiles_df.select("user_id")
        ),
        # Prepare purges all items of these users; `_build_item_replacement_patch` handles the deletion.
        ITEMS: create_local_df(batch.store.spark, [], ITEMS.ddl),
        **{table: due_batch.stored(table, table.key) for table in (PACKAGES, COUNTERS)},
        COUNTED_MATCHES: batch.store[COUNTED_MATCHES],
    }
    changes = cycle_within(
        batch.update, state, batch.catalog, batch.settings, all_changed=True
    )
    rejected_rules_df = changes.pop(
        REJECTED_RULES, batch.store[REJECTED_RULES].limit(0)
    )
    item_changes = changes[ITEMS]
    changes[ITEMS] = _build_item_replacement_patch(
        due_batch,
        item_changes.rows if isinstance(item_changes, Patch) else item_changes,
    )
    rejected_edits_df = _find_rejected_edits(batch)
    return {
        **{
            table: change if isinstance(change, Patch) else Patch(change, table.key)
            for table, change in changes.items()
        },
        REJECTED_RULES: Patch(rejected_rules_df, "user_id", cleared=due_profiles_df),
        APPLIED_EDITS: Patch(due_profiles_df, "user_id"),
        QUARANTINED_EDITS: Patch(
            rejected_edits_df.dropDuplicates(["edit_id"]), "edit_id"
        ),
    }


CYCLE_JOB = StreamJob(
    "cycle", EDITS, _cycle, reloads_catalog=True, builds=DERIVED_TABLES
)


def stream_cycle(
    spark: SparkSession, source: str, settings: Settings = EMPTY_START_SETTINGS
) -> DataFrame:
    """Apply edits as they arrive and run all five stages for the affected users only.

    Each micro-batch patches the five state tables in one commit. With `stream.start_empty` (the default for library
    calls), every state table except profiles starts empty. Rejected edits go to the `quarantined_edits` table,
    and rules with an invalid expression to `rejected_rules`. Returns the stored items after the run.
    """
    store = TableStore(spark, source, settings)
    CYCLE_JOB.run(store, settings)
    return store[ITEMS].select(
        ITEMS.key,
        "user_id",
        "solution_id",
        "risktype",
        "name",
        "frequency",
        "revision",
        "sysflag",
        "checkuppackage_id",
    )


def _rules_to_packages(batch: Batch) -> Outputs:
    store = batch.store
    catalog = batch.catalog
    settings = batch.settings
    codebook = Codebook.learn(batch.rows, RULE_TEXT_COLUMNS)
    state = {
        USER_RULES: codebook.shorten(batch.rows),
        PROFILES: materialize(batch.stored(PROFILES)),
        **{table: batch.stored(table, table.key) for table in (PACKAGES, COUNTERS)},
    }
    state |= apply_changes(state, match(state, settings))
    state[USER_RULES] = materialize(state[USER_RULES])

    matched_df = scan_matched_rules(state[USER_RULES])
    item_outputs = _generate(replace(batch, rows=matched_df), codebook)
    matched_with_counts_df = with_solution_count(matched_df, catalog.named_solutions)
    state |= apply_changes(
        state,
        take_matches(
            state | {COUNTED_MATCHES: store[COUNTED_MATCHES]},
            matched_with_counts_df,
            settings,
        ),
    )
    state[ITEMS] = item_outputs[ITEMS].applied_to(
        codebook.shorten(batch.stored(ITEMS).filter(~is_finalized())), wide=True
    )
    state[COUNTERS] = materialize(state[COUNTERS])

    # All of these items are written anyway, so finalize them inline instead of with a separate patch.
    counted_users_df = prepare_for_skewed_join(
        state[COUNTERS].select(COUNTERS.key).distinct()
    )
    finalized_df = finalize_items(
        add_membership_flag(state[ITEMS], counted_users_df, "user_id", "counted"),
        F.col("counted"),
    )
    state |= release(state, settings)
    state |= {
        USER_RULES: codebook.restore(state[USER_RULES]),
        ITEMS: codebook.restore(finalized_df),
    }
    return item_outputs | {table: Patch(df, table.key) for table, df in state.items()}


RULES_TO_PACKAGES_JOB = StreamJob(
    "rules_to_packages", USER_RULES, _rules_to_packages, builds=(USER_RULES,)
)


def stream_rules_to_packages(
    spark: SparkSession, source: str, settings: Settings = EMPTY_START_SETTINGS
) -> DataFrame:
    """Store rules as they arrive, run Match and Generate on them, and release their users' packages.

    Each micro-batch is a single commit, so replays do not double-count. Rules with an invalid expression are written
    to `rejected_rules`. With `stream.start_empty` (the default for library calls), the rules table starts empty.
    Once the stream has caught up, Clean and Release run on all data. Returns the final state of each user with rules.
    """
    store = TableStore(spark, source, settings)
    RULES_TO_PACKAGES_JOB.run(store, settings)
    for stage in (clean, release):
        store.commit_when_current(
            stage.__name__, partial(stage, store, settings.pinned())
        )

    timestamp_columns = [
        STAGE_TIMESTAMP_COLUMNS[stage] for stage in (MATCHED, GENERATED, RELEASED)
    ]
    packages_df = store[PACKAGES].selectExpr(
        f"{PACKAGES.key} AS user_id", "status AS package_status"
    )
    return (
        rule_tallies(store[USER_RULES], PENDING, DISMATCH, MATCH, DONE)
        .join(item_tallies(store[ITEMS]), "user_id", "left")
        .fillna(0)
        .join(
            store[COUNTERS].drop("status").withColumnRenamed(COUNTERS.key, "user_id"),
            "user_id",
            "left",
        )
        .join(packages_df, "user_id", "left")
        .join(
            store[PROFILES].selectExpr(
                "user_id", "status AS profile_status", *timestamp_columns
            ),
            "user_id",
            "left",
        )
    )
