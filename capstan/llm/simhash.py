"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints are folded first, so copies cost nothing. The rest are searched by BK-trees,
one for each shard: a tree's children are keyed by their distance to the parent, and only edges
within the radius are followed.

Two fingerprints that differ in at most r bits agree on all but r of their blocks of bits, for any
cut into blocks. With r + 1 blocks they agree on one, so each fingerprint goes to r + 1 shards, and
every linked pair meets in some tree. As many bits of a block name the shard as give trees of a few
hundred members. A large group of near copies shares most of its bits and crowds its shards;
the members of such shards are dealt again by finer blocks, of which most have to agree. That bounds
a tree's size by the bits left over, however many documents there are. Shard trees travel by
shuffle, not by broadcast, as their number grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.llm.components import connected_components
from capstan.llm.tables import stored, whole_groups

SEED = 42

#: Members that a tree has on average, where fingerprints are spread evenly.
TREE_SIZE = 256

#: Shards with more members are dealt again, by this many blocks.
CROWDED = 8 * TREE_SIZE
FINE_BLOCKS = 6

#: Hashes whose bits are counted at once.
HASHES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased; words are runs without ASCII white space. A bit is set if it is set
    in over half of the shingles' hashes. Fewer words than `shingle` make a single shingle,
    no word at all gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.dtype(">u8"))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[start : start + HASHES_AT_ONCE]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(df: DataFrame, text: str = "text", to: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """Add `to`, the fingerprint of each whole text, as a long. A column of that name is replaced."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value.as_py(), shingle) for value in texts], pa.int64())

    return df.withColumn(to, simhash(F.col(text)))


class BKTree:
    """Fingerprints under their Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, name: int) -> None:
        if self.root is None:
            self.root = (value, name, {})
            return
        node = self.root
        while child := node[2].get(distance := (value ^ node[0]).bit_count()):
            node = child
        node[2][distance] = (value, name, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """The names of all entries at most `radius` bits away."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            own, name, children = open_nodes.pop()
            distance = (value ^ own).bit_count()
            if distance <= radius:
                yield name
            for edge in range(max(distance - radius, 0), distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])


def shard_links(values: list[int], radius: int) -> list[int]:
    """For each of a shard's fingerprints, the first one of its connected group in the shard."""
    tree, group = BKTree(), list(range(len(values)))
    groups = 0

    def top(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    for k, value in enumerate(values):
        groups += 1
        for other in tree.within(value, radius):
            a, b = top(other), top(k)
            if a != b:
                group[max(a, b)] = min(a, b)
                groups -= 1
            if groups == 1:  # nothing is left to connect
                break
        tree.add(value, k)
    return [top(k) for k in range(len(values))]


def _shards(blocks: int, agreeing: int, bits: int = 64) -> Column:
    """A shard for each choice of `agreeing` blocks of a fingerprint, named by the first `bits` bits of each."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << max(low, high - bits)) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    chosen = [sum(some) for some in combinations(masks, agreeing)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*(F.xxhash64(F.lit(blocks), F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)))


def near_links(prints: DataFrame, radius: int = 2, tree_size: int = TREE_SIZE, crowded: int = CROWDED) -> DataFrame:
    """Links `a`, `b` that connect all nodes whose fingerprints differ in at most `radius` bits.

    `prints` has `node` and `fingerprint`, each fingerprint once. Links join each connected
    group within a shard to its first member instead of listing all pairs.
    """
    bits = max(prints.count() // tree_size, 1).bit_length() - 1
    coarse = prints.select("node", "fingerprint", F.explode(_shards(radius + 1, 1, bits)).alias("shard"))
    # Written as it is made, a row per crowded shard: Spark then knows its size.
    full = stored(coarse.groupBy("shard").count().where(F.col("count") > crowded).select("shard"), "simhash-crowded")
    again = coarse.join(full, "shard", "left_semi").select("node", "fingerprint").distinct()
    fine = again.select("node", "fingerprint", F.explode(_shards(FINE_BLOCKS, FINE_BLOCKS - radius)).alias("shard"))
    dealt = coarse.join(full, "shard", "left_anti").unionByName(fine).repartition("shard").sortWithinPartitions("shard")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "shard"):
            shard, value, node = (frame[c].to_numpy() for c in ("shard", "fingerprint", "node"))
            starts = np.concatenate([[0], np.flatnonzero(shard[1:] != shard[:-1]) + 1])
            sizes = np.diff(np.append(starts, len(shard)))
            a, b = [], []
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
                values = [v & 0xFFFFFFFFFFFFFFFF for v in value[start : start + size].tolist()]
                for k, first in enumerate(shard_links(values, radius)):
                    if k != first:
                        a.append(node[start + k])
                        b.append(node[start + first])
            yield pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return dealt.mapInPandas(search, "a long, b long")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """`key`, `fingerprint` (long) and `component_id` for every row of `df`.

    A component is the smallest key that links lead to, the row's own included. NULL and empty
    texts have fingerprint 0 and link like any other; rows that repeat a key link as copies
    do. A row without a key gets the component of its fingerprint, which is NULL when no row
    with a key shares it.
    """
    prints = stored(fingerprints(df.select(key, text), text, "fingerprint", shingle).select(key, "fingerprint"), "simhash")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "simhash-classes")
    found = connected_components(near_links(classes.where("node is not null"), radius))
    component = classes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(component, "fingerprint").select(key, "fingerprint", "component_id")
