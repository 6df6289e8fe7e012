"""Data tests: not-null and uniqueness checks, freshness, and salary anomalies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.functions import ntz_literal


def not_null_failures(relation: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: the number of NULLs (empty text is not NULL) and whether it passed.

    All columns of one relation are counted in a single aggregation pass.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failing_rows")) for c in columns])
        ).alias("r")
    )
    return stacked.select(
        F.lit(relation).alias("relation"),
        "r.column_name",
        "r.failing_rows",
        (F.col("r.failing_rows") == 0).alias("passed"),
    )


def check_not_null(checks: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Run the not-null tests of several relations and stack their results."""
    parts = [not_null_failures(rel, df, cols) for rel, (df, cols) in checks.items()]
    return reduce(DataFrame.unionByName, parts)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """The rows failing a not-null test, for inspection."""
    return df.where(F.col(column).isNull())


def failing_rows(checks: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Every row failing any not-null test, tagged with the test, as JSON; one pass per relation."""
    parts = []
    for relation, (df, columns) in checks.items():
        failed = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
        )
        parts.append(
            df.where(F.size(failed) > 0).select(
                F.lit(relation).alias("relation"),
                F.explode(failed).alias("column_name"),
                F.to_json(F.struct(*df.columns)).alias("row"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def counts_from_failures(failures: DataFrame, checks: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """The not-null report from written failing rows: every check listed, 0 where none failed.

    The checks are a short list given by the caller; the failing rows are usually few, so
    the report costs one small aggregation instead of another pass over the relations.
    """
    listed = [(rel, c) for rel, (_, cols) in checks.items() for c in cols]
    expected = failures.sparkSession.createDataFrame(listed, "relation string, column_name string")
    found = failures.groupBy("relation", "column_name").agg(F.count(F.lit(1)).alias("_n"))
    report = expected.join(found, ["relation", "column_name"], "left")
    failing = F.coalesce(F.col("_n"), F.lit(0))
    return report.select("relation", "column_name", failing.alias("failing_rows"), (failing == 0).alias("passed"))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Every non-null key value present on more than one row, with its row count."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_freshness(
    df: DataFrame,
    now: datetime,
    warn_after: timedelta,
    error_after: timedelta,
    column: str = "loaded_at",
) -> DataFrame:
    """Age of the newest load in whole seconds (rounded down) against warn and error thresholds.

    The exact age decides. A table that was never loaded is an error.
    """
    newest = df.agg(F.max(column).alias("max_loaded_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), ntz_literal(now))
    age = F.floor(micros / 1_000_000).cast("bigint")
    limit = lambda after: int(after / timedelta(microseconds=1))
    status = (
        F.when(micros.isNull() | (micros > limit(error_after)), F.lit("error"))
        .when(micros > limit(warn_after), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return newest.select("max_loaded_at", age.alias("age_seconds"), status.alias("status"))


SALARY_FLOOR = 1000


def salary_anomalies(df: DataFrame, floor: float = SALARY_FLOOR) -> DataFrame:
    """One row per capture and salary issue it shows; a capture may show several."""
    lo, hi = F.col("salary_min"), F.col("salary_max")

    def number(c):
        return c.isNotNull() & ~F.isnan(c)

    issues = F.array(
        F.when(F.isnan(lo) | F.isnan(hi), F.lit("nan")),
        F.when(lo.isNull() != hi.isNull(), F.lit("one_bound_missing")),
        F.when(number(lo) & number(hi) & (lo > hi), F.lit("inverted")),
        F.when(number(lo) & number(hi) & (lo == hi), F.lit("zero_range")),
        F.when((number(lo) & (lo < floor)) | (number(hi) & (hi < floor)), F.lit("below_1000")),
    )
    return df.select(
        "posting_id",
        "loaded_at",
        "salary_min",
        "salary_max",
        F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
    )
