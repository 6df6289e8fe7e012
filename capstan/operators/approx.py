"""Approximate aggregates for dashboards at scale: distinct counts and quantiles per group.

Both are mergeable sketches (HyperLogLog++ and a quantile summary) computed with partial
aggregation on the map side, so a hot group costs one small sketch per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(
    df: DataFrame,
    group: str,
    column: str,
    name: str,
    rsd: float,
    count_name: str = "posting_count",
) -> DataFrame:
    """Exact row count and approximate distinct non-null `column` per group (NULL group kept).

    `rsd` is the sketch's relative standard deviation; choose it well below the error the
    reader tolerates.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.approx_count_distinct(column, rsd).alias(name),
    )


def approx_quantiles_per_group(
    df: DataFrame,
    group: str,
    column: str,
    quantiles: Mapping[str, float],
    count_name: str,
    accuracy: int = 10000,
) -> DataFrame:
    """Exact row count and approximate quantiles per group; rank error about 1/accuracy."""
    probs = list(quantiles.values())
    q = F.percentile_approx(column, probs, accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return agg.select(group, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(quantiles)])
