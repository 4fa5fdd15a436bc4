"""Every job by name, for the command line and for tests.

Each job takes ``(spark, tables)`` -- the folder holding the Parquet tables --
and returns a DataFrame.
"""

from __future__ import annotations

from aerolog.plans import history_jobs, ingest_jobs, repair_jobs, report_jobs, sample_jobs
from aerolog.streaming import jobs as stream_jobs

JOBS = {
    "daily_overview": report_jobs.daily_overview,
    "daily_overview_in_zone": report_jobs.daily_overview_in_zone,
    "overview_chart": report_jobs.overview_chart,
    "node_series": report_jobs.node_series,
    "node_charts": report_jobs.node_charts,
    "daily_report": report_jobs.daily_report,
    "daily_report_range": report_jobs.daily_report_range,
    "remap_history_overview": report_jobs.remap_history_overview,
    "chart_json_export": report_jobs.chart_json_export,
    "period_overview": report_jobs.period_overview,
    "floor_daily_overview": report_jobs.floor_daily_overview,
    "monthly_overview": report_jobs.monthly_overview,
    "hourly_profile": report_jobs.hourly_profile,
    "labelled_readings": report_jobs.labelled_readings,
    "decoded_envelopes": ingest_jobs.decoded_envelopes,
    "identify_nodes": ingest_jobs.identify_nodes,
    "parsed_messages": ingest_jobs.parsed_messages,
    "request_outcomes": ingest_jobs.request_outcomes,
    "reject_log": ingest_jobs.reject_log,
    "throttled_requests": ingest_jobs.throttled_requests,
    "ingest_requests": ingest_jobs.ingest_requests,
    "ingest_requests_incremental": ingest_jobs.ingest_requests_incremental,
    "scheduled_loads": ingest_jobs.scheduled_loads,
    "drop_recently_seen": ingest_jobs.drop_recently_seen,
    "reject_counts_daily": ingest_jobs.reject_counts_daily,
    "throttle_drop_rates": ingest_jobs.throttle_drop_rates,
    "top_senders_daily": ingest_jobs.top_senders_daily,
    "agent_variants": ingest_jobs.agent_variants,
    "duplicate_requests": ingest_jobs.duplicate_requests,
    "late_landings": ingest_jobs.late_landings,
    "landing_delay_quantiles": ingest_jobs.landing_delay_quantiles,
    "heavy_hitter_agents": ingest_jobs.heavy_hitter_agents,
    "local_day_readings": history_jobs.local_day_readings,
    "node_day_readings": history_jobs.node_day_readings,
    "active_node_readings": history_jobs.active_node_readings,
    "latest_per_second": history_jobs.latest_per_second,
    "remapped_readings": history_jobs.remapped_readings,
    "remap_closure": history_jobs.remap_closure,
    "unregistered_nodes": history_jobs.unregistered_nodes,
    "migrate_readings_store": history_jobs.migrate_readings_store,
    "node_last_accepted": history_jobs.node_last_accepted,
    "state_store_mismatch": history_jobs.state_store_mismatch,
    "daily_coverage": history_jobs.daily_coverage,
    "daily_extremes": history_jobs.daily_extremes,
    "same_second_conflicts": history_jobs.same_second_conflicts,
    "reading_gaps": history_jobs.reading_gaps,
    "node_sessions": history_jobs.node_sessions,
    "polluted_spells": history_jobs.polluted_spells,
    "resampled_series": history_jobs.resampled_series,
    "rolling_means": history_jobs.rolling_means,
    "node_lifetimes": history_jobs.node_lifetimes,
    "stale_nodes": history_jobs.stale_nodes,
    "silent_registered_nodes": history_jobs.silent_registered_nodes,
    "day_over_day_changes": history_jobs.day_over_day_changes,
    "daily_percentiles_approx": history_jobs.daily_percentiles_approx,
    "active_nodes_approx": history_jobs.active_nodes_approx,
    "measure_anomalies": history_jobs.measure_anomalies,
    "iaq_forecast": history_jobs.iaq_forecast,
    "node_health_daily": history_jobs.node_health_daily,
    "drop_after_fault": sample_jobs.drop_after_fault,
    "calibrated_samples": sample_jobs.calibrated_samples,
    "quantized_samples": sample_jobs.quantized_samples,
    "sensor_faults": sample_jobs.sensor_faults,
    "device_boots": sample_jobs.device_boots,
    "daily_fault_counts": sample_jobs.daily_fault_counts,
    "sample_daily_means": sample_jobs.sample_daily_means,
    "clean_samples": sample_jobs.clean_samples,
    "backfill_late_requests": repair_jobs.backfill_late_requests,
    "recovered_subzero_readings": repair_jobs.recovered_subzero_readings,
    "repaired_readings_store": repair_jobs.repaired_readings_store,
    "delivery_loss_daily": repair_jobs.delivery_loss_daily,
    "throttle_stream": stream_jobs.throttle_stream_job,
    "ingest_requests_stream": stream_jobs.ingest_requests_stream,
    "dedupe_request_stream": stream_jobs.dedupe_request_stream,
    "live_fault_alerts": stream_jobs.live_fault_alerts,
    "request_rate_windows": stream_jobs.request_rate_windows,
    "refresh_overview_stream": stream_jobs.refresh_overview_stream,
    "clean_samples_stream": stream_jobs.clean_samples_stream,
}
