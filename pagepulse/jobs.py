"""Job registry, grouped by topic. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from pagepulse.plans.insights import creators, domains, estimates, networks, titles
from pagepulse.plans.maintenance import (
    archive,
    compaction,
    merges,
    rebuild,
    recovery,
    refiling,
)
from pagepulse.plans.models import anomalies, bots, forecast, segments, templates
from pagepulse.plans.quality import (
    cleaner_checks,
    drift,
    freshness,
    log_health,
    rejects,
    store_checks,
)
from pagepulse.plans.reports import backfill, documents, hourly, refresh, schedule
from pagepulse.plans.serving import (
    answers,
    hour_ranges,
    inspection,
    lookups,
    staleness,
    traffic,
)
from pagepulse.streaming import chain, cleaner, intake, writer
from pagepulse.streaming.live import (
    board,
    counts,
    deliveries,
    latency,
    newcomers,
    sessions,
)

JOB_GROUPS = {
    "Streams": (
        intake.feed_intake,
        cleaner.clean_stream,
        writer.store_stream,
        chain.clean_to_store,
        chain.feed_to_reports,
    ),
    "Reports": (
        hourly.hourly_reports,
        backfill.domain_hour_stats_runs,
        backfill.bot_domain_stats_runs,
        backfill.top_users_stats_runs,
        backfill.publish_keyed_reports,
        refresh.refresh_domain_hour_stats,
        documents.domains_by_hour_report,
        documents.bots_report,
        documents.top_users_report,
        schedule.report_coverage,
        schedule.hour_settling,
    ),
    "Lookups": (
        lookups.list_domains,
        lookups.pages_of_users,
        lookups.domain_page_counts,
        lookups.page_lookups,
        hour_ranges.user_counts_in_range,
        hour_ranges.user_counts_for_ranges,
        hour_ranges.range_request_totals,
        inspection.hour_bucket_rows,
        inspection.table_preview,
        answers.store_to_lookups,
        staleness.stale_answers,
        traffic.request_traffic,
    ),
    "Upkeep": (
        merges.merge_pages_by_id,
        merges.merge_pages_by_time,
        rebuild.rebuild_pages_by_domain,
        rebuild.rebuild_pages_by_user,
        rebuild.repair_pages_by_id,
        refiling.refile_hour_buckets,
        recovery.republish_lost_events,
        compaction.compact_store,
        archive.archive_old_pages,
    ),
    "Data quality": (
        rejects.feed_rejects,
        rejects.clean_rejects,
        rejects.store_rejects,
        rejects.ingest_funnel,
        log_health.log_heads,
        log_health.log_overview,
        log_health.log_silences,
        log_health.duplicate_deliveries,
        log_health.out_of_order_records,
        drift.raw_field_profile,
        cleaner_checks.processed_log_audit,
        cleaner_checks.cleaner_reconciliation,
        store_checks.store_copies_audit,
        store_checks.page_id_collisions,
        store_checks.approx_stored_page_check,
        freshness.write_lag_by_hour,
        freshness.approx_lag_quantiles,
    ),
    "Live views": (
        deliveries.stream_first_deliveries,
        counts.stream_domain_hour_counts,
        counts.stream_bot_windows,
        board.stream_top_users,
        sessions.stream_user_sessions,
        newcomers.stream_new_creators,
        latency.stream_clean_latency,
    ),
    "Analyses": (
        creators.user_profiles,
        creators.user_name_history,
        creators.bot_flag_history,
        creators.unflagged_mass_creation,
        creators.creator_retention,
        domains.domain_rollup,
        domains.top_users_per_domain,
        domains.domain_hour_spikes,
        domains.creator_concentration,
        titles.recreated_titles,
        titles.cross_domain_titles,
        titles.namespace_mix,
        titles.trending_title_words,
        networks.domain_overlap,
        networks.recreation_rings,
        networks.domain_rank,
        networks.domain_communities,
        estimates.approx_distinct_creators,
        estimates.approx_heavy_creators,
        estimates.review_sample,
    ),
    "Models": (
        bots.bot_classifier,
        forecast.domain_volume_forecast,
        segments.creator_segments,
        templates.title_templates,
        anomalies.unusual_creators,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
