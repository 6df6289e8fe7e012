"""Reports over the capture log: growth per run, posting lifecycles, overlaps and stale versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "posting_id"
MICROS_PER_DAY = 86_400_000_000


CAPTURES_PER_RUN_SCHEMA = T.StructType(
    [
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("captures", T.LongType()),
        T.StructField("postings", T.LongType()),
        T.StructField("new_postings", T.LongType()),
        T.StructField("null_ids", T.LongType()),
    ]
)


def captures_per_run(raw: DataFrame) -> DataFrame:
    """Per run: captures, distinct postings, postings seen for the first time, and NULL ids.

    Rows are first folded to one per (run, id), which map-side aggregation does cheaply even
    for a hot id; everything after works on that folded table.
    """
    return captures_per_run_from_pairs(raw.groupBy("loaded_at", KEY).agg(F.count(F.lit(1)).alias("_n")))


def captures_per_run_from_pairs(pairs: DataFrame) -> DataFrame:
    """captures_per_run from a table of (loaded_at, posting_id, _n) capture counts.

    A posting is new in its first run. NULL ids are spread over the runs, as they have none.
    """
    posting = Window.partitionBy(F.coalesce(KEY, F.concat(F.lit("\u0000"), F.col("loaded_at").cast("string"))))
    first = F.col("loaded_at") == F.col("_first")
    return (
        pairs.withColumn("_first", F.min("loaded_at").over(posting))
        .groupBy("loaded_at")
        .agg(
            F.sum("_n").alias("captures"),
            F.count(KEY).alias("postings"),
            F.count_if(F.col(KEY).isNotNull() & first).alias("new_postings"),
            F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("_n"))), F.lit(0)).alias("null_ids"),
        )
    )


def posting_lifecycle(raw: DataFrame) -> DataFrame:
    """Per non-null id: first and last capture, runs seen and captures, copies included."""
    return (
        raw.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
            F.count_distinct("loaded_at").alias("runs_seen"),
            F.count(F.lit(1)).alias("captures"),
        )
    )


def term_overlap(flat: DataFrame) -> DataFrame:
    """Postings found under at least two distinct search terms of one run."""
    return (
        flat.where(F.col(KEY).isNotNull())
        .groupBy("loaded_at", KEY)
        .agg(F.count_distinct("term").alias("term_count"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("term_count") >= 2)
    )


def absent_open_postings(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Open versions whose posting is missing from the newest run, with the posting's last capture."""
    newest = raw.select(F.max("loaded_at")).scalar()
    seen = raw.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max("loaded_at").alias("last_seen"))
    open_ = history.where(F.col("valid_to").isNull()).select(KEY, "valid_from")
    joined = open_.join(seen, KEY, "left")
    return joined.where(F.col("last_seen").isNull() | (F.col("last_seen") != newest)).select(
        KEY, "valid_from", "last_seen"
    )


def stale_open_titles(history: DataFrame, latest: DataFrame) -> DataFrame:
    """Open versions whose title differs from the latest capture's title (NULL equal only to NULL)."""
    open_ = history.where(F.col("valid_to").isNull()).select(KEY, "valid_from", F.col("title").alias("history_title"))
    newest = latest.where(F.col(KEY).isNotNull()).select(
        KEY, F.col("title").alias("latest_title"), F.col("loaded_at").alias("latest_loaded_at")
    )
    return open_.join(newest, KEY).where(~F.col("history_title").eqNullSafe(F.col("latest_title")))


def company_share_by_run(raw: DataFrame) -> DataFrame:
    """Per run and company (NULL its own group): captures and their share of the run's captures.

    Counts are folded map-side per (run, company), so the staffing company that dominates
    the log costs one partial count per task; the run totals come from that folded table.
    """
    per_company = raw.groupBy("loaded_at", "company").agg(F.count(F.lit(1)).alias("captures"))
    totals = per_company.groupBy("loaded_at").agg(F.sum("captures").alias("_run_captures"))
    return per_company.join(totals, "loaded_at").select(
        "loaded_at", "company", "captures", (F.col("captures") / F.col("_run_captures")).alias("share")
    )


def untracked_changes(typed: DataFrame) -> DataFrame:
    """Postings whose title, company or category changed between captures.

    These columns are not tracked by the history, so a version keeps the values of its first
    capture; this report lists, per posting and column, how many distinct values were seen.
    """
    watched = ("title", "company", "category")
    counts = (
        typed.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(*[F.count_distinct(F.coalesce(F.col(c), F.lit("\u0000null"))).alias(c) for c in watched])
    )
    stacked = counts.select(
        KEY,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values_seen")) for c in watched])).alias(
            "r"
        ),
    )
    return stacked.select(KEY, "r.column_name", "r.values_seen").where(F.col("values_seen") > 1)


def last_seen_per_run(raw: DataFrame) -> DataFrame:
    """Per run: postings whose last capture was in it; in the newest run these are still live."""
    lifecycle = raw.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max("loaded_at").alias("loaded_at"))
    return lifecycle.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("postings_last_seen"))


def listing_duration_by_category(raw: DataFrame, latest: DataFrame) -> DataFrame:
    """Per category of each posting's latest capture (NULL its own group): how long postings stay listed.

    Days listed is the time from a posting's first to its last capture, in days (fractional).
    Both inputs are folded to one row per posting before they meet.
    """
    span = (
        raw.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.timestamp_diff("MICROSECOND", F.min("loaded_at"), F.max("loaded_at")).alias("_micros"),
            F.count_distinct("loaded_at").alias("_runs"),
        )
    )
    per_posting = latest.where(F.col(KEY).isNotNull()).select(KEY, "category").join(span, KEY)
    return per_posting.groupBy("category").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg(F.col("_micros") / MICROS_PER_DAY).alias("avg_days_listed"),
        F.max(F.col("_micros") / MICROS_PER_DAY).alias("max_days_listed"),
        F.avg("_runs").alias("avg_runs_seen"),
    )
