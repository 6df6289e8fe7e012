"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points (pivots), nearest first. Every pivot has
an inverted list of the vectors that name it. Vectors close to each other name mostly the
same pivots, so a vector looks up the lists of its own pivots, counts how many each entry
shares with it, and compares only with those that share enough. Equal vectors are folded
into one first.

The pivots are a sample whose size grows with the square root of the vectors up to a bound, so
lists grow slowly; a list that is still too long is split, and its vectors look into each part.
Pivots keep a distance from each other: among many almost equal ones, the members of a dense
group would each name others, and miss each other.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.llm.components import connected_components
from capstan.llm.tables import search_shards, stored
from capstan.llm.vectors import as_matrix, is_finite

MOST_PIVOTS = 16_384

#: Pivots have a lower cosine than this with each other.
APART = 0.9

#: Pivots that describe a vector, and how many of them two vectors must share to be compared.
NAMED = 12
SHARED = 3

#: Vectors of an inverted list that are held at once.
LIST_PART = 10_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(classes: DataFrame, count: int) -> np.ndarray:
    """Of `count` vectors, taken by a hash of their ids, those that are `APART` from all chosen before.

    At most `MOST_PIVOTS` rows reach the driver.
    """
    rows = classes.orderBy(F.xxhash64("node"), "node").limit(count).select("vector").toPandas()
    if not len(rows):
        return np.zeros((0, 0))
    sample = _unit(as_matrix(rows["vector"]))
    free = np.ones(len(sample), bool)
    for k in range(len(sample)):
        if free[k]:
            free[k + 1 :] &= sample[k + 1 :] @ sample[k] < APART
    return sample[free]


def describe(classes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add `pivots`, the numbers of the `NAMED` nearest pivots in order."""

    @F.arrow_udf("array<int>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            rows = _unit(as_matrix(vectors.to_numpy(zero_copy_only=False), pivots.shape[1]))
            order = np.argsort(-(rows[:, : pivots.shape[1]] @ pivots.T), axis=1, kind="stable")[:, :NAMED]
            yield pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))

    return classes.withColumn("pivots", nearest("vector"))


class ListPart:
    """A part of one pivot's inverted list, with inverted lists of the other pivots within it."""

    def __init__(self, frame: pd.DataFrame, least: float, shared: int):
        self.nodes, self.copies = frame["node"].to_numpy(), frame["copies"].to_numpy()
        self.vectors, self.least, self.shared = _unit(as_matrix(frame["vector"])), least, shared
        lists = defaultdict(list)
        for row, named in enumerate(frame["pivots"]):
            for pivot in named.tolist():
                lists[pivot].append(row)
        self.lists = {pivot: np.array(rows) for pivot, rows in lists.items()}
        self.group = np.arange(len(frame))

    def links(self, node: int, vector: np.ndarray, named: np.ndarray, place: int) -> tuple[int, list[int]]:
        """How many vectors (copies counted) `node` links with here, and enough of them to connect all.

        Pairs that also meet in the list of an earlier pivot of `node` are left to that list.
        """
        on = [self.lists[pivot] for pivot in named.tolist() if pivot in self.lists]
        counts = np.bincount(np.concatenate(on), minlength=len(self.nodes))
        for pivot in named[:place].tolist():
            if pivot in self.lists:
                counts[self.lists[pivot]] = 0
        rows = np.flatnonzero(counts >= self.shared)
        rows = rows[self.nodes[rows] != node]
        width = min(len(vector), self.vectors.shape[1])
        rows = rows[self.vectors[rows, :width] @ vector[:width] >= self.least]
        groups, first = np.unique(self.group[rows], return_index=True)
        if len(groups) > 1:
            self.group[np.isin(self.group, groups)] = groups[0]
        return int(self.copies[rows].sum()), self.nodes[rows[first]].tolist()


def near_pairs(classes: DataFrame, pivots: np.ndarray, least: float, named: int = NAMED, shared: int = SHARED) -> DataFrame:
    """`node`, `links`, `other`: sums of `links` count a node's links; `node` and `other` connect them.

    Two vectors that share `shared` pivots share one among the first `named - shared + 1` of
    either, so only those lists are looked up.
    """
    shared = min(shared, len(pivots))
    described = stored(describe(classes, pivots), "described-vectors")
    entry = described.select("*", F.posexplode("pivots").alias("place", "pivot"))
    sizes = entry.groupBy("pivot").agg(F.ceil(F.count("*") / LIST_PART).alias("parts"))
    entry = entry.join(F.broadcast(sizes), "pivot")  # a row per pivot
    shard = lambda part: F.col("pivot").cast("long") * (1 << 32) + part
    members = entry.withColumn("shard", shard(F.pmod(F.xxhash64("node"), F.col("parts"))))
    looking = entry.where(F.col("place") <= min(named, len(pivots)) - shared)
    looking = looking.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    looking = looking.withColumn("shard", shard(F.col("part"))).drop("part")

    def index(frame: pd.DataFrame) -> Callable[[pd.DataFrame], pd.DataFrame]:
        part = ListPart(frame, least, shared)

        def ask(asking: pd.DataFrame) -> pd.DataFrame:
            rows = []
            vectors = _unit(as_matrix(asking["vector"]))
            for node, vector, names, place in zip(asking["node"], vectors, asking["pivots"], asking["place"], strict=True):
                links, others = part.links(node, vector, names, place)
                rows += [(node, links if k == 0 else 0, other) for k, other in enumerate(others)]
            return pd.DataFrame(rows, columns=["node", "links", "other"])

        return ask

    columns = ["shard", "node", "copies", "vector", "pivots", "place"]
    return search_shards(members.select(columns), looking.select(columns), index, "node long, links long, other long", by="node")


def near_duplicates(df: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`key`, `n_links`, `component_id` for every row: how many other vectors have a cosine of at
    least `least` with it, and the smallest key that such links lead to, its own included.

    Pairs are found by the index, so a few may be missed; none below `least` is linked. Vectors
    that are NULL, all zero, or hold NULL or non-finite components link with nothing, nor do
    rows without a key.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    links = F.col("id").isNotNull() & is_finite("vector") & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    usable = rows.where(links)
    classes = stored(usable.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vector-classes")
    pivots = choose_pivots(classes, min(max(math.isqrt(classes.count()), 16), MOST_PIVOTS))
    found = classes.select("vector", "node", F.col("copies").alias("n_links"))
    if len(pivots):
        pairs = stored(near_pairs(classes, pivots, least), "vector-links")
        counts = pairs.groupBy("node").agg(F.sum("links").alias("links"))
        found = classes.join(counts, "node", "left").join(connected_components(pairs, "node", "other"), "node", "left").select(
            "vector", F.coalesce("component", "node").alias("node"), (F.col("copies") + F.coalesce("links", F.lit(0))).alias("n_links")
        )
    linked = usable.join(found, "vector").select("id", (F.col("n_links") - 1).alias("n_links"), F.col("node").alias("component_id"))
    alone = rows.where(~links).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("id", key)
