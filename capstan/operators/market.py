"""What the job market asks for and pays: live postings over time, reposts, words, odd salaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstan.functions import micros_since_epoch
from capstan.operators.history import dedup_per_key_and_run
from capstan.operators.spans import groups_of_span, levels

KEY = "posting_id"

#: A word is a longest run of letters, combining marks and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"

#: Bounds this many times above or below what the company usually pays are far out.
FAR = 3


def _midpoint() -> Column:
    return (F.col("salary_min") + F.col("salary_max")) / 2


def live_postings_by_run(typed: DataFrame) -> DataFrame:
    """Postings live at each run and their mean midpoint, per category.

    A posting is live from its first to its last capture, with the values of its latest capture
    so far. Each capture counts for a span of runs, and spans are added up by few groups of runs;
    so the work follows the captures, not postings times runs, and no sum is ever taken back.
    """
    runs = sorted(r[0] for r in typed.select("loaded_at").distinct().collect())
    top = levels(len(runs))
    calendar = typed.sparkSession.createDataFrame(list(enumerate(runs)), "_at int, loaded_at timestamp_ntz")
    captures = dedup_per_key_and_run(typed.where(F.col(KEY).isNotNull())).join(F.broadcast(calendar), "loaded_at")
    following = F.lead("_at").over(Window.partitionBy(KEY).orderBy("_at"))
    spans = captures.select("category", _midpoint().alias("_mid"), "_at", F.coalesce(following, F.col("_at") + 1).alias("_end"))
    totals = spans.select("category", "_mid", F.inline(groups_of_span(F.col("_at"), F.col("_end"), top))).groupBy("category", "level", "group").agg(
        F.count("*").alias("_live"), F.sum("_mid").alias("_paid"), F.count("_mid").alias("_paying")
    )
    size = F.pow(F.lit(2), F.col("level")).cast("int")
    each = totals.select("*", F.explode(F.sequence(F.col("group") * size, (F.col("group") + 1) * size - 1)).alias("_at"))
    live = each.groupBy("_at", "category").agg(F.sum("_live").alias("live_postings"), (F.sum("_paid") / F.nullif(F.sum("_paying"), F.lit(0))).alias("avg_salary"))
    return live.join(F.broadcast(calendar), "_at").select("loaded_at", "category", "live_postings", "avg_salary")


def demand_and_pay_by_word(postings: DataFrame) -> DataFrame:
    """Each word of the descriptions, in how many postings it occurs and their mean midpoint."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("description", F.lit(WORD), F.lit(0)), F.lower))
    found = postings.select(F.explode(words).alias("word"), _midpoint().alias("_mid"))
    return found.groupBy("word").agg(F.count("*").alias("postings"), F.avg("_mid").alias("avg_salary"))


def reposted_ads(latest: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Postings that repeat an earlier, ended one of the same title, company and location.

    Per job only one row per run is compared: the smallest id that ended in it. So a job posted
    any number of times costs at most a row per run in the ordered pass.
    """
    texts = [F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")) for c in ("title", "company", "location")]
    jobs = latest.where(F.col(KEY).isNotNull()).select(KEY, *(t.alias(f"_{k}") for k, t in enumerate(texts)))
    job = ["_0", "_1", "_2"]
    jobs = jobs.where(" AND ".join(f"{c} <> ''" for c in job)).join(lifecycle.select(KEY, "first_seen", "last_seen"), KEY)
    ends = jobs.groupBy(*job, F.col("last_seen").alias("at")).agg(F.min(KEY).alias("ended"))
    starts = jobs.select(*job, F.col("first_seen").alias("at")).distinct().withColumn("ended", F.lit(None).cast("string"))
    earlier = Window.partitionBy(*job).orderBy(micros_since_epoch("at")).rangeBetween(Window.unboundedPreceding, -1)
    before = F.max(F.when(F.col("ended").isNotNull(), F.struct("at", "ended"))).over(earlier)
    found = starts.unionByName(ends).withColumn("_before", before).where("ended IS NULL AND _before IS NOT NULL")
    found = found.select(*job, F.col("at").alias("first_seen"), F.col("_before.ended").alias("reposted_from"), F.col("_before.at").alias("previous_last_seen"))
    return jobs.join(found, [*job, "first_seen"]).select(KEY, "first_seen", "reposted_from", "previous_last_seen")


def salary_outliers_by_company(typed: DataFrame, latest: DataFrame) -> DataFrame:
    """Captures with a bound far outside the median of their company's current bounds.

    The exact median folds equal values map-side, so a large company costs its distinct salaries.
    """
    bounds = latest.where("company IS NOT NULL").select("company", F.explode(F.array("salary_min", "salary_max")).alias("_bound"))
    usual = bounds.groupBy("company").agg(F.median("_bound").alias("usual_salary")).where("usual_salary IS NOT NULL")
    far = lambda c: (F.col(c) < F.col("usual_salary") / FAR) | (F.col(c) > F.col("usual_salary") * FAR)
    out = typed.join(usual, "company").where(F.coalesce(far("salary_min"), F.lit(False)) | F.coalesce(far("salary_max"), F.lit(False)))
    return out.select(KEY, "loaded_at", "company", "salary_min", "salary_max", "usual_salary")
