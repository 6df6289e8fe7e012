"""Every job with a reference SQL statement returns the same bag of rows as DuckDB.

Runs on the sf0.01 tables and on the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest
from conftest import duck, same_bag

from capstan.plans import dimensions, history, ingest, market, models, streams
from capstan.plans import ingest_sql as isql
from capstan.plans import models_sql as msql

CASES = {
    "typed_captures": (models.typed_captures_job, msql.TYPED_CAPTURES),
    "latest_capture_per_posting": (models.latest_capture_per_posting_job, msql.LATEST_CAPTURE_PER_POSTING),
    "current_postings": (models.current_postings, msql.CURRENT_POSTINGS),
    "enriched_postings": (models.enriched_postings, msql.ENRICHED_POSTINGS),
    "fct_postings": (models.fct_postings, msql.ENRICHED_POSTINGS),
    "agg_postings_by_category": (models.agg_postings_by_category, msql.AGG_POSTINGS_BY_CATEGORY),
    "category_chart_series": (models.category_chart_series, msql.CATEGORY_CHART_SERIES),
    "experience_level_mix": (models.experience_level_mix, msql.EXPERIENCE_LEVEL_MIX),
    "category_report_from_captures": (models.category_report_from_captures, msql.CATEGORY_REPORT_FROM_CAPTURES),
    "salary_change_log": (models.salary_change_log, msql.SALARY_CHANGE_LOG),
    "dim_companies": (models.dim_companies, msql.DIM_COMPANIES),
    "dim_categories": (models.dim_categories, msql.DIM_CATEGORIES),
    "companies_ranked": (models.companies_ranked, msql.COMPANIES_RANKED),
    "metric_avg_salary": (models.metric_avg_salary, msql.METRIC_AVG_SALARY),
    "metric_active_postings": (models.metric_active_postings, msql.METRIC_ACTIVE_POSTINGS),
    "metrics_by_day": (models.metrics_by_day, msql.METRICS_BY_DAY),
    "metrics_by_week": (models.metrics_by_week, msql.METRICS_BY_WEEK),
    "metrics_by_month": (models.metrics_by_month, msql.METRICS_BY_MONTH),
    "metrics_by_quarter": (models.metrics_by_quarter, msql.METRICS_BY_QUARTER),
    "metrics_by_year": (models.metrics_by_year, msql.METRICS_BY_YEAR),
    "metrics_by_company": (models.metrics_by_company, msql.METRICS_BY_COMPANY),
    "metrics_by_category": (models.metrics_by_category, msql.METRICS_BY_CATEGORY),
    "metrics_by_posting": (models.metrics_by_posting, msql.METRICS_BY_POSTING),
    "metrics_by_category_and_month": (models.metrics_by_category_and_month, msql.METRICS_BY_CATEGORY_AND_MONTH),
    "metrics_on_spine": (models.metrics_on_spine, msql.METRICS_ON_SPINE),
    "query_metrics_any": (models.query_metrics_any, msql.METRICS_BY_CATEGORY_AND_WEEK),
    "check_not_null": (models.check_not_null, msql.CHECK_NOT_NULL),
    "check_unique": (models.check_unique, msql.CHECK_UNIQUE),
    "check_freshness": (models.check_freshness, msql.CHECK_FRESHNESS),
    "salary_anomalies": (models.salary_anomalies, msql.SALARY_ANOMALIES),
    "posting_lifecycle": (models.posting_lifecycle, msql.POSTING_LIFECYCLE),
    "captures_per_run": (models.captures_per_run, msql.CAPTURES_PER_RUN),
    "duplicate_captures": (models.duplicate_captures_job, msql.DUPLICATE_CAPTURES),
    "first_captures": (models.first_captures_job, msql.FIRST_CAPTURES),
    "unparsed_created": (models.unparsed_created_job, msql.UNPARSED_CREATED),
    "history_as_of": (models.history_as_of, msql.HISTORY_AS_OF),
    "history_at_month_starts": (models.history_at_month_starts, msql.HISTORY_AT_MONTH_STARTS),
    "version_counts": (models.version_counts, msql.VERSION_COUNTS),
    "stale_open_titles": (models.stale_open_titles, msql.STALE_OPEN_TITLES),
    "absent_open_postings": (models.absent_open_postings, msql.ABSENT_OPEN_POSTINGS),
    "scd2_integrity_check": (models.scd2_integrity_check, msql.SCD2_INTEGRITY_CHECK),
    "scd2_snapshot_step": (history.scd2_snapshot_step, msql.SCD2_SNAPSHOT_STEP),
    "scd2_history_from_captures": (history.scd2_history_from_captures, msql.SCD2_HISTORY_FROM_CAPTURES),
    "nightly_transform_run": (history.nightly_transform_run, msql.NIGHTLY_TRANSFORM_RUN),
    "decode_pages": (ingest.decode_pages, isql.DECODE_PAGES),
    "walk_pages": (ingest.walk_pages, isql.WALK_PAGES),
    "flatten_postings": (ingest.flatten_postings, isql.FLATTEN_POSTINGS),
    "load_audit": (ingest.load_audit_job, isql.LOAD_AUDIT),
    "failed_pages_quarantine": (ingest.failed_pages_quarantine, isql.FAILED_PAGES_QUARANTINE),
    "term_overlap": (ingest.term_overlap_job, isql.TERM_OVERLAP),
    "ingest_pages_append": (ingest.ingest_pages_append, isql.INGEST_PAGES_APPEND),
    "ingest_pages_insert_new": (ingest.ingest_pages_insert_new, isql.INGEST_PAGES_INSERT_NEW),
    "stage_batch": (ingest.stage_batch, isql.STAGE_BATCH),
    "ensure_raw_tables": (ingest.ensure_raw_tables, isql.ENSURE_RAW_TABLES),
    "merge_staged_insert_new": (ingest.merge_staged_insert_new, isql.MERGE_STAGED_INSERT_NEW),
    "merge_staged_append": (ingest.merge_staged_append, isql.MERGE_STAGED_APPEND),
    "company_share_by_run": (models.company_share_by_run, msql.COMPANY_SHARE_BY_RUN),
    "untracked_changes": (models.untracked_changes, msql.UNTRACKED_CHANGES),
    "live_postings_by_run": (market.live_postings_by_run, market.LIVE_POSTINGS_BY_RUN),
    "demand_and_pay_by_word": (market.demand_and_pay_by_word, market.DEMAND_AND_PAY_BY_WORD),
    "reposted_ads": (market.reposted_ads, market.REPOSTED_ADS),
    "salary_outliers_by_company": (market.salary_outliers_by_company, market.SALARY_OUTLIERS_BY_COMPANY),
    "category_mart_changes_by_run": (dimensions.category_mart_changes_by_run, msql.CATEGORY_MART_CHANGES_BY_RUN),
    "salary_by_location": (models.salary_by_location, msql.SALARY_BY_LOCATION),
    "last_seen_per_run": (models.last_seen_per_run, msql.LAST_SEEN_PER_RUN),
    "listing_duration_by_category": (models.listing_duration_by_category, msql.LISTING_DURATION_BY_CATEGORY),
    "stream_latest_postings": (streams.stream_latest_postings, msql.LATEST_CAPTURE_PER_POSTING),
    "stream_captures_per_run": (streams.stream_captures_per_run, msql.CAPTURES_PER_RUN),
    "stream_scd2_history": (streams.stream_scd2_history, msql.SCD2_HISTORY_FROM_CAPTURES),
    "stream_load_audit": (streams.stream_load_audit, isql.LOAD_AUDIT),
    "ingest_stream_available_now": (streams.ingest_stream_available_now, isql.INGEST_PAGES_INSERT_NEW),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    import os

    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    got = job(spark, data_dir)
    same_bag(got.collect(), duck(data_dir, sql))


def test_schemas_follow_the_model_column_order(spark, sf001):
    fact = models.enriched_postings(spark, sf001)
    assert fact.columns[:6] == ["posting_id", "title", "company", "location", "salary_max", "salary_min"]
    assert dict(fact.dtypes)["created"] == "timestamp_ntz"
    raw = models.typed_captures_job(spark, sf001)
    assert raw.columns[4:6] == ["salary_min", "salary_max"]
