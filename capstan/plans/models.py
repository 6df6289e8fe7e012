"""The transform layer over a data folder: staging, deduplicated, history-based models and marts.

Lineage: raw_postings -> typed captures -> latest capture per posting -> dimensions;
posting_history -> current -> enriched (the fact rows) -> category mart, metrics.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.operators import captures, history, learn, marts, metrics, quality
from capstan.operators.approx import approx_distinct_per_group, approx_quantiles_per_group
from capstan.operators.dedup import duplicate_captures, first_captures, latest_capture_per_posting
from capstan.operators.staging import typed_captures, unparsed_created
from capstan.sources.tables import TableStore, read_input, workspace

# Job parameters: the instants and thresholds the scheduled runs use.
AS_OF = datetime(2026, 5, 1)
MONTH_STARTS = (datetime(2026, 3, 1), datetime(2026, 4, 1), datetime(2026, 5, 1), datetime(2026, 6, 1))
FRESHNESS_NOW = datetime(2026, 6, 1, 12, 0, 0)
LABELS_UNTIL = datetime(2026, 5, 13)
WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)


# Models ------------------------------------------------------------------------------------


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_postings")


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_captures(raw(spark, data_dir))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_capture_per_posting(typed(spark, data_dir))


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.typed_history(read_input(spark, data_dir, "posting_history"))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.current_postings(stored_history(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.enrich_postings(current(spark, data_dir))


def publish(spark: SparkSession, name: str, df: DataFrame, root: str | None = None) -> DataFrame:
    """Publish `df` as the new version of table `name`, in `root` or a fresh workspace; return it read back."""
    return TableStore(spark, workspace(spark, "published", root)).publish_and_read(name, df)


# Marts ------------------------------------------------------------------------------------


def dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, "dim_companies", marts.dim_companies(latest(spark, data_dir)))


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, "dim_categories", marts.dim_categories(latest(spark, data_dir)))


def agg_postings_by_category(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return publish(spark, "agg_postings_by_category", marts.agg_postings_by_category(enriched(spark, data_dir)), root)


def fct_postings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The fact table: enriched current postings, written in place of the previous version.

    With `root`, the table lasts there: the next run replaces it, and readers find it by name.
    """
    return publish(spark, "fct_postings", enriched(spark, data_dir), root)


def category_chart_series(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The chart's series from the category mart last published in `root`, or else from the history."""
    mart = marts.agg_postings_by_category(enriched(spark, data_dir))
    store = TableStore(spark, workspace(spark, "published", root)) if root else None
    published = store and store.read_published("agg_postings_by_category", mart.schema)
    return marts.category_chart_series(published or mart)


def companies_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.companies_ranked(marts.dim_companies(latest(spark, data_dir)))


def experience_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.experience_level_mix(enriched(spark, data_dir))


def category_report_from_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many postings each category has and what they pay, from the capture log alone.

    The history is rebuilt from the captures in one pass; its open versions are enriched
    and aggregated without writing anything in between.
    """
    hist = history.scd2_history(typed(spark, data_dir))
    return marts.agg_postings_by_category(marts.enrich_postings(marts.current_postings(hist)))


# Metrics ----------------------------------------------------------------------------------


def metric_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.query_metrics(enriched(spark, data_dir), ["avg_salary"])


def metric_active_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.query_metrics(enriched(spark, data_dir), ["active_postings"])


def metrics_by_grain(grain: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return metrics.query_metrics(enriched(spark, data_dir), grain=grain)

    job.__name__ = f"metrics_by_{grain}"
    job.__doc__ = f"Both metrics per {grain} of the posting's created time."
    return job


metrics_by_day = metrics_by_grain("day")
metrics_by_week = metrics_by_grain("week")
metrics_by_month = metrics_by_grain("month")
metrics_by_quarter = metrics_by_grain("quarter")
metrics_by_year = metrics_by_grain("year")


def metrics_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.query_metrics(enriched(spark, data_dir), group_by=["company"])


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.query_metrics(enriched(spark, data_dir), group_by=["category"])


def metrics_by_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.query_metrics(enriched(spark, data_dir), group_by=["posting_id"])


def metrics_by_category_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.query_metrics(enriched(spark, data_dir), group_by=["category"], grain="month")


def metrics_on_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_on_spine(enriched(spark, data_dir), metrics.time_spine(spark))


def query_metrics_any(
    spark: SparkSession,
    data_dir: str,
    metric_names: tuple[str, ...] = ("avg_salary", "active_postings"),
    group_by: tuple[str, ...] = ("category",),
    grain: str | None = "week",
) -> DataFrame:
    """Answer a metric request as the metrics command line does: metrics, entities, grain."""
    return metrics.query_metrics(enriched(spark, data_dir), metric_names, group_by, grain)


# Staging and capture-log reports ----------------------------------------------------------


def typed_captures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed(spark, data_dir)


def latest_capture_per_posting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest(spark, data_dir)


def unparsed_created_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine captures whose created text does not type; written to its own table."""
    return publish(spark, "unparsed_created", unparsed_created(raw(spark, data_dir)))


def duplicate_captures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_captures(raw(spark, data_dir))


def first_captures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_captures(raw(spark, data_dir))


def captures_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.captures_per_run(raw(spark, data_dir))


def posting_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.posting_lifecycle(raw(spark, data_dir))


def salary_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.salary_anomalies(raw(spark, data_dir))


# History reports --------------------------------------------------------------------------


def current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir)


def enriched_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir)


def history_as_of(spark: SparkSession, data_dir: str, t: datetime = AS_OF) -> DataFrame:
    """Each posting as it stood at t, straight from the stored history (created stays text)."""
    return history.history_as_of(read_input(spark, data_dir, "posting_history"), t)


def history_at_month_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and mean upper salary per category at the start of each month."""
    hist = stored_history(spark, data_dir)
    at = history.history_at_instants(hist, MONTH_STARTS)
    return at.groupBy("as_of", "category").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("salary_max").alias("avg_salary_max"),
    )


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.version_counts(read_input(spark, data_dir, "posting_history"))


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.integrity_issues(read_input(spark, data_dir, "posting_history"))


def stale_open_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.stale_open_titles(read_input(spark, data_dir, "posting_history"), latest(spark, data_dir))


def absent_open_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.absent_open_postings(read_input(spark, data_dir, "posting_history"), raw(spark, data_dir))


def salary_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.salary_changes(history.scd2_history(typed(spark, data_dir)))


# Data tests -------------------------------------------------------------------------------


def not_null_checks(spark: SparkSession, data_dir: str) -> dict:
    return {
        "raw": (raw(spark, data_dir), ["posting_id", "title", "loaded_at"]),
        "typed": (typed(spark, data_dir), ["posting_id", "title"]),
        "deduplicated": (latest(spark, data_dir), ["posting_id", "title"]),
    }


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven not-null tests; the failing rows of every check are written for inspection."""
    checks = not_null_checks(spark, data_dir)
    store = TableStore(spark, workspace(spark, "data_tests"))
    failures = store.publish_and_read("not_null_failures", quality.failing_rows(checks))
    return quality.counts_from_failures(failures, checks)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(latest(spark, data_dir), "posting_id")


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_freshness(raw(spark, data_dir), FRESHNESS_NOW, WARN_AFTER, ERROR_AFTER)


# Approximate dashboards -------------------------------------------------------------------


def approx_company_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_per_group(enriched(spark, data_dir), "category", "company", "company_count_approx", 0.01)


def approx_postings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    captured = raw(spark, data_dir).withColumn("capture_date", F.to_date("loaded_at"))
    return approx_distinct_per_group(captured, "capture_date", "posting_id", "postings_approx", 0.005, "captures")


def approx_midpoint_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = enriched(spark, data_dir).withColumn("_mid", (F.col("salary_min") + F.col("salary_max")) / 2)
    return approx_quantiles_per_group(fact, "category", "_mid", {"p50": 0.5, "p90": 0.9}, "postings")


# Learned fill-ins -------------------------------------------------------------------------


def salary_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated salary midpoint of every posting without a complete published range."""
    return learn.estimate_salaries(latest(spark, data_dir))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of postings that arrive without one, and of the newest labelled ones."""
    return learn.classify_categories(read_input(spark, data_dir, "labelled_postings"), latest(spark, data_dir), LABELS_UNTIL)


# Further reports --------------------------------------------------------------------------


def company_share_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.company_share_by_run(raw(spark, data_dir))


def untracked_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.untracked_changes(typed(spark, data_dir))


def salary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.salary_by_location(enriched(spark, data_dir))


def last_seen_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.last_seen_per_run(raw(spark, data_dir))


def listing_duration_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.listing_duration_by_category(raw(spark, data_dir), latest(spark, data_dir))
