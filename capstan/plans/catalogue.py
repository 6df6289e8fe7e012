"""Every job by name, for the command line: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from capstan.plans import daily, dimensions, history, ingest, market, materialize, models, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # loading
    "decode_pages": ingest.decode_pages,
    "walk_pages": ingest.walk_pages,
    "flatten_postings": ingest.flatten_postings,
    "failed_pages_quarantine": ingest.failed_pages_quarantine,
    "load_audit": ingest.load_audit_job,
    "term_overlap": ingest.term_overlap_job,
    "posting_fields_by_run": ingest.posting_fields_by_run,
    "ensure_raw_tables": ingest.ensure_raw_tables,
    "stage_batch": ingest.stage_batch,
    "merge_staged_insert_new": ingest.merge_staged_insert_new,
    "merge_staged_append": ingest.merge_staged_append,
    "ingest_pages_insert_new": ingest.ingest_pages_insert_new,
    "ingest_pages_append": ingest.ingest_pages_append,
    "ingest_stream_available_now": streams.ingest_stream_available_now,
    # models and marts
    "typed_captures": models.typed_captures_job,
    "unparsed_created": models.unparsed_created_job,
    "latest_capture_per_posting": models.latest_capture_per_posting_job,
    "duplicate_captures": models.duplicate_captures_job,
    "first_captures": models.first_captures_job,
    "captures_per_run": models.captures_per_run,
    "posting_lifecycle": models.posting_lifecycle,
    "current_postings": models.current_postings,
    "enriched_postings": models.enriched_postings,
    "fct_postings": models.fct_postings,
    "dim_companies": models.dim_companies,
    "dim_categories": models.dim_categories,
    "agg_postings_by_category": models.agg_postings_by_category,
    "category_chart_series": models.category_chart_series,
    "companies_ranked": models.companies_ranked,
    "experience_level_mix": models.experience_level_mix,
    "category_report_from_captures": models.category_report_from_captures,
    "materialize_models": materialize.materialize_models,
    "published_model_catalog": materialize.published_model_catalog,
    "nightly_transform_run": history.nightly_transform_run,
    "daily_runs_end_to_end": daily.daily_runs_end_to_end,
    "published_versions_kept": daily.published_versions_kept,
    "dimension_changes_by_run": dimensions.dimension_changes_by_run,
    "category_mart_changes_by_run": dimensions.category_mart_changes_by_run,
    # history
    "scd2_snapshot_step": history.scd2_snapshot_step,
    "scd2_history_from_captures": history.scd2_history_from_captures,
    "scd2_replay_runs": history.scd2_replay_runs,
    "history_as_of": models.history_as_of,
    "history_at_month_starts": models.history_at_month_starts,
    "version_counts": models.version_counts,
    "salary_change_log": models.salary_change_log,
    "stale_open_titles": models.stale_open_titles,
    "absent_open_postings": models.absent_open_postings,
    "scd2_integrity_check": models.scd2_integrity_check,
    "untracked_changes": models.untracked_changes,
    # metrics
    "metric_avg_salary": models.metric_avg_salary,
    "metric_active_postings": models.metric_active_postings,
    "metrics_by_day": models.metrics_by_day,
    "metrics_by_week": models.metrics_by_week,
    "metrics_by_month": models.metrics_by_month,
    "metrics_by_quarter": models.metrics_by_quarter,
    "metrics_by_year": models.metrics_by_year,
    "metrics_by_company": models.metrics_by_company,
    "metrics_by_category": models.metrics_by_category,
    "metrics_by_posting": models.metrics_by_posting,
    "metrics_by_category_and_month": models.metrics_by_category_and_month,
    "metrics_on_spine": models.metrics_on_spine,
    # checks and dashboards
    "check_not_null": models.check_not_null,
    "check_unique": models.check_unique,
    "check_freshness": models.check_freshness,
    "salary_anomalies": models.salary_anomalies,
    "approx_company_count_by_category": models.approx_company_count_by_category,
    "approx_postings_per_day": models.approx_postings_per_day,
    "approx_midpoint_quantiles": models.approx_midpoint_quantiles,
    "company_share_by_run": models.company_share_by_run,
    "live_postings_by_run": market.live_postings_by_run,
    "demand_and_pay_by_word": market.demand_and_pay_by_word,
    "reposted_ads": market.reposted_ads,
    "salary_outliers_by_company": market.salary_outliers_by_company,
    "salary_by_location": models.salary_by_location,
    "last_seen_per_run": models.last_seen_per_run,
    "listing_duration_by_category": models.listing_duration_by_category,
    # streams and learned fill-ins
    "stream_latest_postings": streams.stream_latest_postings,
    "stream_captures_per_run": streams.stream_captures_per_run,
    "stream_scd2_history": streams.stream_scd2_history,
    "stream_load_audit": streams.stream_load_audit,
    "salary_estimate_model": models.salary_estimate_model,
    "category_classifier": models.category_classifier,
}
