"""Dense positions and running totals of rows within groups of any size.

The rows are dealt to tasks by ranges of group and order, so a group of any size spreads over
many. Each task places its own rows; the totals of the ranges before give the rest. `group` must
not be NULL, and the rows should be a table or cheap, as finding the ranges reads them once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.tables import stored


def _dealt(rows: DataFrame, group: str, order: Sequence[str], amount: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows, in order by `_nth` and task `_part`, and for each task and group what came before it."""
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_nth", F.monotonically_increasing_id())
    placed = stored(placed, "places").withColumn("_part", F.shiftright("_nth", 33))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum(amount) if amount else F.count("*")
    runs = placed.groupBy(group, "_part").agg(F.min("_nth").alias("_first"), total.alias("_sum"))
    runs = runs.withColumn("_earlier", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    runs = runs.withColumn("_total", F.sum("_sum").over(Window.partitionBy(group)))
    # Written as it is made, a row per task and group: Spark then knows its size, and where it is small shuffles no other row.
    return placed, stored(runs.drop("_sum"), "places")


def numbered(rows: DataFrame, group: str, order: Sequence[str], to: str = "at", size: str = "size") -> DataFrame:
    """Add `to`, a row's position from 0 in its group under `order`, and `size`, the group's rows."""
    placed, runs = _dealt(rows, group, order)
    at = (F.col("_nth") - F.col("_first") + F.col("_earlier")).alias(to)
    return placed.join(runs, [group, "_part"]).select(*rows.columns, at, F.col("_total").alias(size))


def running_total(rows: DataFrame, group: str, order: Sequence[str], amount: str, to: str = "before") -> DataFrame:
    """Add `to`, the sum of `amount` over the rows that stand before a row in its group under `order`."""
    placed, runs = _dealt(rows, group, order, amount)
    earlier = Window.partitionBy(group, "_part").orderBy("_nth").rowsBetween(Window.unboundedPreceding, -1)
    here = F.coalesce(F.sum(amount).over(earlier), F.lit(0))
    return placed.withColumn(to, here).join(runs, [group, "_part"]).select(*rows.columns, (F.col(to) + F.col("_earlier")).alias(to))
