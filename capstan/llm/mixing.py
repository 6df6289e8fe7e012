"""Mixing sources to target weights, in DataFrame functions only.

Every document has a random place, a hash of its key. A source's documents in the order of
their places are one epoch of it; its budget takes whole epochs, then an epoch up to the exact
word. Finding that word needs prefix sums: places are cut into ranges, the ranges' totals are
summed up in order, and only the one range in which the budget ends is looked at row by row.
So texts are never shuffled, and a document's share follows from its own place and one small
row about its source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.tables import stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3

#: Ranges of places in each source: 2 to this power.
RANGE_BITS = 12

#: Words are runs without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _place(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string")), 1)


def targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0, most: int = MOST_EPOCHS) -> DataFrame:
    """Add `target`, the words to take, to `source`, `source_size`.

    Sources in code point order, NULL last, have the given weights, repeating. They divide
    `share` of all words by weight; a target stops at `most` times its source's size and the
    excess is shared again by weight until none is above. Filling the sources in order of
    their size per weight gives that level at once: it is the highest that any step reaches.
    There is one row per source, so the two ordered passes are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limited = totals.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("_most", F.lit(float(most)) * F.col("source_size"))
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    leveled = limited.withColumn("_level", left / weight_left)
    level = F.max("_level").over(everything)
    return leveled.withColumn("target", F.least("_most", F.col("_weight") * level)).select("source", "source_size", "target")


def budgets(sized: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", **how) -> DataFrame:
    """One row per source: its size and target, full epochs, and where the last epoch ends.

    The last epoch takes all documents before `_cut`, and `_part` of the `_block` words that
    stand at that place. The small tables are written as they are made: Spark then knows their
    size and sends them to the documents, so a source with a third of all rows stays spread.
    """
    rows = sized.select(F.col(source).alias("source"), _place(key).alias("_place"), F.col(size).alias("_size"))
    rows = rows.withColumn("_range", F.shiftrightunsigned("_place", 63 - RANGE_BITS))
    ranges = stored(rows.groupBy("source", "_range").agg(F.sum("_size").alias("_in_range")), "mixing-ranges")
    plan = targets(ranges.groupBy("source").agg(F.sum("_in_range").alias("source_size")), **how)
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    plan = plan.withColumn("_epochs", whole).withColumn("_rest", budget - F.col("_epochs") * F.col("source_size"))

    so_far = Window.partitionBy("source").orderBy("_range")
    ends = ranges.withColumn("_before", F.sum("_in_range").over(so_far) - F.col("_in_range"))
    rest = plan.select(F.col("source").alias("_of"), "_rest")
    last = ends.join(rest, _same_source()).where("_rest >= _before and _rest < _before + _in_range")
    last = last.select(F.col("source").alias("_of"), F.col("_range").alias("_at"), (F.col("_rest") - F.col("_before")).alias("_left"))
    last = stored(last, "mixing-ends")

    near = rows.join(last, _same_source() & (F.col("_range") == F.col("_at")))
    blocks = near.groupBy("source", "_place", "_left").agg(F.sum("_size").alias("_block"))
    start = F.sum("_block").over(Window.partitionBy("source").orderBy("_place")) - F.col("_block")
    cut = blocks.withColumn("_part", F.col("_left") - start).where("_part >= 0 and _part < _block")
    cut = cut.select(F.col("source").alias("_of"), F.col("_place").alias("_cut"), "_part", "_block")
    return stored(plan.join(cut, _same_source(), "left").drop("_of", "_rest"), "mixing-plan")


def _same_source(source: str = "source") -> Column:
    return F.col(source).eqNullSafe(F.col("_of"))


def with_shares(df: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", taken: str = "taken") -> DataFrame:
    """Add `source_size`, `target` and `taken`, the words that the mix takes of each document.

    Documents that share a place, as repeated rows do, divide its words by size. Columns that
    already have these names are replaced.
    """
    joined = df.drop("source_size", "target", taken).join(plan.withColumnRenamed("source", "_of"), _same_source(source))
    place = _place(key)
    last = F.when(place < F.col("_cut"), F.col(size)).when(
        place == F.col("_cut"), F.floor(F.col("_part") * F.col(size) / F.col("_block"))
    )
    words = F.col("_epochs") * F.col(size) + F.coalesce(last, F.lit(0))
    return joined.withColumn(taken, words.cast("long")).drop("_of", "_epochs", "_cut", "_part", "_block")


def take(df: DataFrame, text: str = "text", size: str = "size", taken: str = "taken") -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time cut to its share.

    Documents of which nothing is taken go, and so do texts without a word.
    """
    copy = F.explode(F.sequence(F.lit(1), F.ceil(F.col(taken) / F.col(size)).cast("int")))
    left = F.col(taken) - (F.col("_copy") - 1) * F.col(size)
    words = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    start = F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    copies = df.where(F.col(taken) > 0).withColumn("_copy", copy)
    return copies.withColumn(text, F.when(left < F.col(size), start).otherwise(F.col(text))).drop("_copy")
