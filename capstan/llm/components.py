"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.llm.tables import stored


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end; links of a node to itself go."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`node`, `component` for every node that a link names; a component is its smallest node.

    Alternating stars: first every node hands its larger neighbours to its smallest one, then
    its smaller neighbours, until each component is a star around its smallest node. That
    takes a number of rounds that grows with the logarithm of the nodes, each a few joins and
    partial aggregates over the links, and never gathers a component in one place. Every
    round is written to the shared folder, so lineage stays short. Links with a NULL end are
    left out.
    """
    edges = stored(_down(links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()), "components")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _down(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_down(small.unionByName(low.select("a", F.col("low").alias("b")))), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
