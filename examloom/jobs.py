"""Job registry. Each job takes a session, the source folder and optional `Settings`, and returns a DataFrame."""

from examloom.analytics import demand, packages, risk, rule_reach
from examloom.audits import (
    drift,
    explanations,
    expressions,
    integrity,
    profile_quality,
    progress,
    verdicts,
)
from examloom.exchange import documents, relational
from examloom.history import editions, feed_checks, replay, versions
from examloom.learning import (
    drafts,
    duplicates,
    patterns,
    peers,
    segments,
    selection,
    suggestions,
    weights,
)
from examloom.maintenance import (
    erasure,
    profile_updates,
    recovery,
    regeneration,
    registration,
    rollout,
)
from examloom.plans import (
    bootstrap,
    clean,
    cycle,
    generate,
    match,
    polling,
    prepare,
    recommend,
    release,
)
from examloom.streaming import edits, recommendations, stages

_ALL_JOBS = (
    recommend.recommend_items,
    recommend.preview_unpublished_guidelines,
    prepare.prepare_rules,
    prepare.reset_changed_packages,
    match.match_rules,
    match.match_rules_ignoring_case,
    match.match_legacy_dialect_rules,
    match.match_imported_rules,
    generate.generate_items,
    generate.settle_matched_rules,
    generate.advance_rule_counters,
    generate.override_stage_queries,
    clean.clean_items,
    clean.clean_items_null_as_zero,
    release.release_packages,
    release.attach_items_to_packages,
    bootstrap.bootstrap_packages,
    bootstrap.bootstrap_changed_accounts,
    cycle.run_cycle,
    cycle.preview_cycle,
    cycle.resume_cycle_after_stop,
    polling.poll_stage,
    polling.run_stages_side_by_side,
    recovery.recover_lost_work,
    erasure.erase_closed_accounts,
    profile_updates.merge_profile_edits,
    profile_updates.refresh_ages,
    regeneration.regenerate_keeping_selections,
    registration.register_profiles,
    rollout.refresh_stored_rules,
    rollout.backfill_missing_rules,
    rollout.retire_withdrawn_rules,
    documents.export_profile_documents,
    documents.export_package_documents,
    relational.database_read_queues,
    relational.database_write_back,
    relational.database_cycle,
    edits.stream_ingest_edits,
    edits.stream_changed_users,
    edits.stream_edit_sessions,
    edits.stream_edit_load,
    recommendations.stream_recommendations,
    recommendations.stream_catalog_reload,
    recommendations.stream_rule_counters,
    recommendations.stream_high_risk_alerts,
    stages.stream_match_queue,
    stages.stream_generate_items,
    stages.stream_cycle,
    stages.stream_rules_to_packages,
    feed_checks.missed_edits,
    feed_checks.approx_heavy_editors,
    replay.recommendations_as_of,
    replay.replay_cycles,
    versions.profile_history,
    versions.verdict_transitions,
    editions.recommendations_on_arrival,
    editions.guideline_version_reach,
    drift.recommendation_drift,
    explanations.explain_matches,
    expressions.validate_rule_expressions,
    expressions.or_leak_audit,
    integrity.state_integrity_audit,
    integrity.catalog_integrity_audit,
    profile_quality.profile_quality_report,
    progress.work_queues,
    progress.queue_backlog,
    progress.empty_package_reasons,
    progress.approx_stage_latency,
    verdicts.stale_verdicts,
    verdicts.guideline_edit_impact,
    verdicts.sample_verdicts_for_review,
    demand.exam_demand_by_place,
    demand.top_selected_exams,
    demand.approx_exam_reach,
    demand.campaign_exam_choice,
    packages.consolidate_package_exams,
    packages.minimal_exam_cover,
    packages.next_birthday_changes,
    risk.disease_risk_by_user,
    risk.risk_prevalence_by_cohort,
    rule_reach.rule_match_rates,
    rule_reach.rule_overlap,
    rule_reach.estimate_draft_reach,
    drafts.learn_rule_drafts,
    duplicates.link_duplicate_profiles,
    patterns.frequent_condition_sets,
    peers.similar_profiles,
    segments.segment_profiles,
    selection.predict_item_selection,
    suggestions.suggest_exams_from_selections,
    weights.impute_weight,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
