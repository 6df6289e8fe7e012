"""The semantic layer: two metrics over the fact table, sliced by time grain and entities.

A metric is a named aggregate Column over the fact rows. `query_metrics` answers any
request (metrics, a grain of created, entity columns) with one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.functions import time_grain, unrounded_midpoint

TIME_DIMENSION = "created"
ENTITIES = ("posting_id", "company", "category")


def metric_columns() -> dict[str, Column]:
    """avg_salary: mean of the unrounded midpoint. active_postings: count of non-null ids, not distinct."""
    return {
        "avg_salary": F.avg(unrounded_midpoint()),
        "active_postings": F.count("posting_id"),
    }


def time_column(grain: str) -> str:
    return f"metric_time__{grain}"


def query_metrics(
    fact: DataFrame,
    metrics: Sequence[str] = ("active_postings", "avg_salary"),
    group_by: Sequence[str] = (),
    grain: str | None = None,
    time_dimension: str = TIME_DIMENSION,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the requested metrics per requested entity and, optionally, time grain.

    A group-by name `metric_time__<grain>` asks for the time grain, as the metrics command
    line writes it, e.g. group_by=["category", "metric_time__month"]. `order_by` names
    output columns to sort by, a leading `-` for descending; NULLs sort last.
    """
    for g in group_by:
        if g.startswith("metric_time__"):
            asked = g.removeprefix("metric_time__")
            if grain is not None and grain != asked:
                raise ValueError(f"two time grains requested: {grain!r} and {asked!r}")
            grain = asked
    group_by = [g for g in group_by if not g.startswith("metric_time__")]
    known = metric_columns()
    unknown = [m for m in metrics if m not in known]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; known: {sorted(known)}")
    bad = [g for g in group_by if g not in ENTITIES]
    if bad:
        raise ValueError(f"unknown entities {bad}; known: {ENTITIES}")
    keys: list[Column] = [F.col(g) for g in group_by]
    if grain is not None:
        keys.append(time_grain(time_dimension, grain).alias(time_column(grain)))
    aggs = [known[m].alias(m) for m in metrics]
    result = fact.groupBy(*keys).agg(*aggs) if keys else fact.agg(*aggs)
    if order_by:
        missing = [o for o in order_by if o.lstrip("-") not in result.columns]
        if missing:
            raise ValueError(f"cannot order by {missing}; columns: {result.columns}")
        result = result.orderBy(
            *[F.col(o[1:]).desc_nulls_last() if o.startswith("-") else F.col(o).asc_nulls_last() for o in order_by]
        )
    return result


SPINE_START = date(2020, 1, 1)
SPINE_END = date(2030, 1, 1)


def time_spine(spark: SparkSession, start: date = SPINE_START, end: date = SPINE_END) -> DataFrame:
    """One row per day from start up to, not including, end."""
    days = F.sequence(F.lit(start), F.date_sub(F.lit(end), 1), F.expr("interval 1 day"))
    return spark.range(1).select(F.explode(days).alias("date_day"))


def metrics_on_spine(fact: DataFrame, spine: DataFrame) -> DataFrame:
    """Daily metrics on every spine day: 0 postings and NULL salary where nothing was created.

    Days are aggregated first, so the join meets at most one row per day on each side.
    """
    daily = query_metrics(fact, grain="day").withColumnRenamed(time_column("day"), "date_day")
    joined = spine.join(daily, "date_day", "left")
    return joined.select(
        "date_day",
        F.coalesce(F.col("active_postings"), F.lit(0)).alias("active_postings"),
        F.col("avg_salary"),
    )
