"""Totals over spans of runs, without ever subtracting.

A value that counts from one run to another could be added where it starts and taken back where
it ends, but floating point sums do not survive that: what a huge value leaves behind is wrong.
So runs, numbered from 0, are grouped in pairs, pairs of pairs and so on. Few such groups make up
any span, a value is added to each of them, and a run's total is the sum over the groups it is in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def levels(runs: int) -> int:
    """How often `runs` runs are paired until one group holds them all."""
    return max(runs - 1, 0).bit_length()


def groups_of_span(start: Column, end: Column, top: int) -> Column:
    """The groups (`level`, `group`) that make up the runs from `start` to before `end`, at most 2 ** top."""
    parts = []
    for level in range(top + 1):
        first, last = F.ceil(start / 2**level).cast("int"), F.floor(end / 2**level).cast("int")
        part = lambda group, odd: F.when((first < last) & (odd % 2 == 1), F.struct(F.lit(level).alias("level"), group.alias("group")))
        parts += [part(first, first), part(last - 1, last)]
    return F.filter(F.array(*parts), lambda part: part.isNotNull())


def groups_of_run(run: Column, top: int) -> Column:
    """All groups that a run is in."""
    return F.array(*(F.struct(F.lit(level).alias("level"), F.floor(run / 2**level).cast("int").alias("group")) for level in range(top + 1)))


def spans_of_values(states: DataFrame, key: str, values: Sequence[str], top: int) -> DataFrame:
    """From one state of `key` to the next that differs in `values`: the runs `_at` to before `_end`.

    `states` holds at most one state per key and run `_at`; the last one holds to the end, 2 ** top.
    """
    by_key = Window.partitionBy(key).orderBy("_at")
    before = F.lag(F.struct(*values)).over(by_key)
    starts = states.withColumn("_same", before.eqNullSafe(F.struct(*values))).where("NOT _same").drop("_same")
    return starts.withColumn("_end", F.coalesce(F.lead("_at").over(by_key), F.lit(2**top)))


def groups_touched_by_run(
    rows: DataFrame, group: str, other: str, runs: int, means: Sequence[str] = (), least: Sequence[str] = (), greatest: Sequence[str] = ()
) -> DataFrame:
    """What each group holds after every run, from 1 to `runs`, at which a row enters or leaves it.

    A row is in its group from run `_at` to before `_end`. Per group and run: `_rows`, how many there
    are; `_others`, how many values of `other` they have; and the mean, least or greatest value of
    the columns named, NULL in a group that is left empty. `group` is a struct, so that a NULL in it
    counts as a value.
    """
    top = levels(runs + 1)
    border = lambda at, n: F.struct(at.alias("_at"), F.lit(n).alias("_n"))
    borders = rows.select(group, other, F.inline(F.array(border(F.col("_at"), 1), border(F.col("_end"), -1))))
    borders = borders.where(F.col("_at") <= runs).groupBy(group, other, "_at").agg(F.sum("_n").alias("_n"))

    # How many rows, and how many others with any, at each run that touches the group: both whole numbers.
    so_far = F.sum("_n").over(Window.partitionBy(group, other).orderBy("_at"))
    there = (F.col("_now") > 0).cast("int") - (F.col("_now") - F.col("_n") > 0).cast("int")
    counts = borders.withColumn("_now", so_far).groupBy(group, "_at").agg(
        F.sum("_n").alias("_n"), F.coalesce(F.sum(F.when(F.col(other).isNotNull(), there)), F.lit(0)).alias("_more")
    )
    by_group = Window.partitionBy(group).orderBy("_at")
    touched = counts.select(group, "_at", F.sum("_n").over(by_group).alias("_rows"), F.sum("_more").over(by_group).alias("_others")).where("_at > 0")

    folds = [(F.sum, c, f"_sum_{c}") for c in means] + [(F.min, c, f"_min_{c}") for c in least] + [(F.max, c, f"_max_{c}") for c in greatest]
    columns = list(dict.fromkeys([*means, *least, *greatest]))
    parts = rows.select(group, *columns, F.inline(groups_of_span(F.col("_at"), F.col("_end"), top))).groupBy(group, "level", "group")
    parts = parts.agg(*(fold(c).alias(name) for fold, c, name in folds), *(F.count(c).alias(f"_n_{c}") for c in means))
    asked = touched.select(group, "_at", F.inline(groups_of_run(F.col("_at"), top)))
    values = [(F.sum(f"_sum_{c}") / F.nullif(F.sum(f"_n_{c}"), F.lit(0))).alias(f"mean_{c}") for c in means]
    values += [F.min(f"_min_{c}").alias(f"least_{c}") for c in least] + [F.max(f"_max_{c}").alias(f"greatest_{c}") for c in greatest]
    return touched.join(asked.join(parts, [group, "level", "group"]).groupBy(group, "_at").agg(*values), [group, "_at"], "left")
