"""Company and category dimensions and the category mart, kept current run by run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.functions import round_whole, salary_midpoint, salary_range
from capstan.operators.history import dedup_per_key_and_run
from capstan.operators.marts import with_salary
from capstan.operators.spans import groups_touched_by_run, levels, spans_of_values
from capstan.schemas import CATEGORY_REPORT_SCHEMA

KEY = "posting_id"
SALARIES = ("salary_max", "salary_min")
NAME = ["dimension", "name"]
VALUES = ["company", "category", *SALARIES]

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("posting_count", T.LongType()),
        T.StructField("other_count", T.LongType()),
        T.StructField("avg_salary_max", T.DoubleType()),
        T.StructField("avg_salary_min", T.DoubleType()),
    ]
)


def _calendar(spark: SparkSession, runs: list[datetime]) -> DataFrame:
    """The runs with their numbers, from 1: one row per daily run."""
    return F.broadcast(spark.createDataFrame(list(enumerate(runs, 1)), "_at int, loaded_at timestamp_ntz"))


def dimension_changes(latest: DataFrame, captures: DataFrame, runs: list[datetime]) -> DataFrame:
    """The new row of every company and category that a run touches, for each of `runs`.

    `latest` has the latest capture of each posting before the runs, which are in time order;
    `captures` the typed captures of the runs. A posting counts under its company and category
    from one capture to the next that differs, so the work follows what changed, not postings
    times runs. A name without any posting left gets a last row, with counts of 0.
    """
    top = levels(len(runs) + 1)
    calendar = _calendar(latest.sparkSession, runs)
    taken = dedup_per_key_and_run(captures).join(calendar, "loaded_at").select(KEY, *VALUES, "_at")
    spans = spans_of_values(latest.select(KEY, *VALUES, F.lit(0).alias("_at")).unionByName(taken), KEY, VALUES, top)

    sides = [F.struct(F.struct(F.lit(a).alias("dimension"), F.col(a).alias("name")).alias("_group"), F.col(b).alias("other")) for a, b in (("company", "category"), ("category", "company"))]
    under = spans.select("*", F.inline(F.array(*sides))).where("_group.name IS NOT NULL")
    touched = groups_touched_by_run(under, "_group", "other", len(runs), means=SALARIES)
    return touched.join(calendar, "_at").select(
        "loaded_at", "_group.*", F.col("_rows").alias("posting_count"), F.col("_others").alias("other_count"),
        *(round_whole(f"mean_{c}").alias(f"avg_{c}") for c in SALARIES),
    )


def category_mart_changes(others: DataFrame, versions: DataFrame, runs: list[datetime]) -> DataFrame:
    """The new row of every category, NULL included, that a run touches in the category mart, for each of `runs`.

    `versions` is the history of the postings captured in `runs`, from the versions that were open
    before; `others` holds the open versions of all other postings. A run touches a category if a
    posting with both salary bounds enters or leaves it, or has another company or salary. A
    category without any posting left gets a last row, with counts of 0.
    """
    top = levels(len(runs) + 1)
    calendar = _calendar(versions.sparkSession, runs)
    states = versions.join(calendar, "loaded_at", "left").select(KEY, *VALUES, F.coalesce("_at", F.lit(0)).alias("_at"))
    unchanged = others.select(KEY, *VALUES, F.lit(0).alias("_at"), F.lit(2**top).alias("_end"))
    paid = with_salary(spans_of_values(states, KEY, VALUES, top).unionByName(unchanged)).select(
        F.struct("category").alias("_group"), "company", "salary_min", "salary_max", "_at", "_end",
        salary_midpoint().alias("midpoint"), salary_range().alias("range"),
    )
    touched = groups_touched_by_run(paid, "_group", "company", len(runs), means=["midpoint", "range"], least=["salary_min"], greatest=["salary_max"])
    return touched.join(calendar, "_at").select(
        "loaded_at", "_group.category", F.col("_rows").alias("posting_count"), F.col("_others").alias("company_count"),
        round_whole("mean_midpoint").alias("avg_salary"), round_whole("least_salary_min").alias("min_salary"),
        round_whole("greatest_salary_max").alias("max_salary"), round_whole("mean_range").alias("avg_range"),
    ).select(*CATEGORY_REPORT_SCHEMA.names)
