"""Reading inputs, keeping intermediate tables, and drawing bounded training samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.sources.tables import workspace

GROUP_CHARS = 2_000_000

#: Queries of a shard that one task answers.
QUERIES_AT_ONCE = 2_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back.

    The rows are then computed once, later steps start from files that every executor
    reaches, and the loss of an executor costs only its running tasks.
    """
    path = f"{workspace(df.sparkSession, purpose)}/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, group: str, key: str, per_group: int) -> DataFrame:
    """`key`, `group` of about `per_group` rows of each group, the same on every run.

    A row is chosen when a hash of its key lies under its group's cut, so nothing is sorted and
    the result stays the same size however large the input is. Only the two columns are read;
    what else a sampled row holds is joined to this small result. Rows whose group or key is
    NULL are left out. There should be few groups, such as labels or languages.
    """
    narrow = rows.select(key, group).dropna()
    sizes = narrow.groupBy(group).agg(F.count("*").alias("_size"))
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_003)) / 1_000_003
    chosen = narrow.join(F.broadcast(sizes), group).where(place * F.col("_size") < per_group)
    return chosen.select(key, group).distinct()


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by `key` so that no run of equal keys is cut."""
    waiting: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        keys = frame[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut or (waiting and waiting[-1][key].iloc[-1] != keys[0]):
            yield pd.concat([*waiting, frame.iloc[:cut]])
            waiting = []
        waiting.append(frame.iloc[cut:])
    if waiting:
        yield pd.concat(waiting)


def search_shards(
    members: DataFrame, queries: DataFrame, index: Callable[[pd.DataFrame], Callable[[pd.DataFrame], pd.DataFrame]], schema: str, by: str
) -> DataFrame:
    """Ask every query of its shard's members.

    Both tables have the same columns, among them `shard`. A shard's queries are dealt to blocks
    of bounded size by a hash of the column `by`, and its members are copied to each: so more
    queries keep more tasks busy. Where a block lands, the members come first and are handed to
    `index` together, so a shard must be of bounded size; its queries then stream through what
    `index` returned.
    """
    # Written as it is made, a row per shard: Spark then knows its size.
    blocks = stored(queries.groupBy("shard").agg(F.ceil(F.count("*") / QUERIES_AT_ONCE).alias("_blocks")), "search-blocks")
    # A stated number of tasks: left to itself, Spark would join small ones, however long their search takes.
    # Several for each block make it unlikely that two blocks share one.
    tasks = 8 * blocks.agg(F.coalesce(F.sum("_blocks"), F.lit(1))).first()[0]
    tasks = min(tasks, int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    copied = members.join(blocks, "shard").withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    dealt = queries.join(blocks, "shard").withColumn("_block", F.pmod(F.xxhash64(by), F.col("_blocks")))
    both = copied.withColumn("_asks", F.lit(False)).unionByName(dealt.withColumn("_asks", F.lit(True))).drop("_blocks")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, waiting, ask = None, [], None
        for frame in frames:
            for (shard, block, asks), rows in frame.groupby(["shard", "_block", "_asks"], sort=True):
                if (shard, block) != place:
                    place, waiting, ask = (shard, block), [], None
                if not asks:
                    waiting.append(rows)
                elif waiting or ask:
                    if ask is None:
                        ask, waiting = index(pd.concat(waiting, ignore_index=True)), []
                    yield ask(rows)

    return both.repartition(tasks, "shard", "_block").sortWithinPartitions("shard", "_block", "_asks").mapInPandas(search, schema)


def text_groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of about `GROUP_CHARS` characters, NULL as empty; this bounds a task's memory."""
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= GROUP_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group
