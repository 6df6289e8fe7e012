"""Current and enriched models, the dimensions, the category mart and the series read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.functions import description_preview, experience_level, round_whole, salary_midpoint, salary_range
from capstan.schemas import CURRENT_COLUMNS


def current_postings(history: DataFrame) -> DataFrame:
    """The open version of every posting in a typed history, without the version id."""
    return history.where(F.col("valid_to").isNull()).select(*CURRENT_COLUMNS)


def drop_null_key(df: DataFrame, key: str) -> DataFrame:
    """Remove the NULL group ahead of a dimension."""
    return df.where(F.col(key).isNotNull())


def with_salary(df: DataFrame) -> DataFrame:
    """Rows with both bounds present; zero and inverted ranges pass."""
    return df.where(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull())


def enrich_postings(current: DataFrame) -> DataFrame:
    """Postings with both bounds, plus rounded midpoint, experience level and a description preview."""
    return with_salary(current).select(
        *current.columns,
        salary_midpoint().alias("salary_midpoint"),
        experience_level().alias("experience_level"),
        description_preview().alias("description_preview"),
    )


def _rounded_avg(c: str):
    return round_whole(F.avg(c))


def dim_companies(deduped: DataFrame) -> DataFrame:
    """Per non-null company: postings, distinct categories and rounded mean bounds."""
    return (
        drop_null_key(deduped, "company")
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("posting_count"),
            F.count_distinct("category").alias("category_count"),
            _rounded_avg("salary_max").alias("avg_salary_max"),
            _rounded_avg("salary_min").alias("avg_salary_min"),
        )
    )


def dim_categories(deduped: DataFrame) -> DataFrame:
    """Per non-null category: postings, distinct companies and rounded mean bounds."""
    return (
        drop_null_key(deduped, "category")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("posting_count"),
            F.count_distinct("company").alias("company_count"),
            _rounded_avg("salary_max").alias("avg_salary_max"),
            _rounded_avg("salary_min").alias("avg_salary_min"),
        )
    )


def agg_postings_by_category(enriched: DataFrame) -> DataFrame:
    """Per category, NULL included: postings, companies, mean midpoint, extreme bounds, mean range."""
    return enriched.groupBy("category").agg(
        F.count(F.lit(1)).alias("posting_count"),
        F.count_distinct("company").alias("company_count"),
        _rounded_avg("salary_midpoint").alias("avg_salary"),
        round_whole(F.min("salary_min")).alias("min_salary"),
        round_whole(F.max("salary_max")).alias("max_salary"),
        round_whole(F.avg(salary_range())).alias("avg_range"),
    )


def rank_by(df: DataFrame, count_col: str, name: str, ascending: bool) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a smaller (or larger) count; ties share it.

    Rows are never gathered into one task: the rank only depends on the histogram of
    counts, which has at most about sqrt(2 * total) distinct values. The running sum
    runs over that histogram and is joined back on the count value.
    """
    hist = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    ahead = F.sum("_n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(count_col, (F.coalesce(ahead, F.lit(0)) + 1).cast("int").alias(name))
    return df.join(F.broadcast(ranks), count_col).select(*df.columns, name)


def category_chart_series(agg: DataFrame) -> DataFrame:
    """Category and posting count with the bar position, smallest first."""
    ranked = rank_by(agg.select("category", "posting_count"), "posting_count", "position", ascending=True)
    return ranked.orderBy("position", F.col("category").asc_nulls_last())


def companies_ranked(dim: DataFrame) -> DataFrame:
    """The company dimension with posting_rank, largest first."""
    ranked = rank_by(dim, "posting_count", "posting_rank", ascending=False)
    return ranked.orderBy("posting_rank", "company")


def experience_level_mix(enriched: DataFrame) -> DataFrame:
    """Postings per category and experience level, and their share of the category."""
    counts = enriched.groupBy("category", "experience_level").agg(F.count(F.lit(1)).alias("postings"))
    total = F.sum("postings").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("postings") / total)


def salary_by_location(enriched: DataFrame) -> DataFrame:
    """Per location (NULL its own group): postings, mean and spread of the unrounded midpoint.

    Aggregates are partial on the map side, so a hot location is folded per task.
    """
    mid = (F.col("salary_min") + F.col("salary_max")) / 2
    return enriched.groupBy("location").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg(mid).alias("avg_midpoint"),
        F.stddev_samp(mid).alias("stddev_midpoint"),
        F.min(mid).alias("min_midpoint"),
        F.max(mid).alias("max_midpoint"),
    )


def order_by_count(mart: DataFrame, key: str) -> DataFrame:
    """A mart as published for reading: largest posting_count first, ties by key, NULL key last."""
    return mart.orderBy(F.col("posting_count").desc(), F.col(key).asc_nulls_last())
