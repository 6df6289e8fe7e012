"""A Merkle manifest of a dataset: one root digest, and for every row the proof that leads to it.

Rows are leaves. Each group's leaves form a tree in which up to three neighbours have one
parent; the groups' roots form one more tree, whose root stands for the dataset. Who knows that
root can check any row with its proof alone, without the other rows.

Proofs come from pointer jumping. At first every node knows the siblings that it needs to reach
its parent. Then the table is joined with itself: a node appends what the ancestor that it has
reached knows, which doubles the distance. After as many joins as the depth has binary digits
every leaf has reached the root. Only nodes that later joins ask for are kept, so all but the
leaves soon vanish from the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.llm.places import numbered
from capstan.llm.tables import stored

#: Neighbours that share a parent.
FAN = 3

#: Levels that a join key spans at most: an ancestor of more leaves is copied once for every 3 ** 8 of them.
KEY_LEVELS = 8

_PATH = "array<struct<left:binary,right:binary>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """A digest of the columns: each is `-` if NULL, else its length in bytes, a colon and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    text = lambda side: F.lower(F.hex(side))
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: digest(text(step["left"]), node, text(step["right"])))


def siblings_digest(proof: str) -> Column:
    """A digest of all siblings in a proof, from the leaf up and from left to right."""
    level = F.transform(proof, lambda step: F.lower(F.hex(F.concat(step["left"], step["right"]))))
    return F.sha2(F.array_join(level, ""), 256)


def _block(levels: int) -> Column:
    """Part of a join key: the ancestor `levels` above, or the block of leaves in it where it has very many."""
    return F.floor(F.col("at") / FAN ** min(levels, KEY_LEVELS)).cast("long")


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roots (`tree`, `digest`, `leaves`) and leaves (`tree`, `at`, `digest`, `row`, `path`) of all trees.

    `leaves` has `tree`, `at`, `size`, `digest` and `row`, whatever else belongs to a leaf.
    """
    nodes = leaves.withColumn("leaves", F.col("size"))
    most = leaves.agg(F.max("size")).first()[0] or 0
    roots, steps, level = [nodes.where("size = 1")], [], 0
    while most > 1:
        kids = F.sort_array(F.collect_list(F.struct("at", "digest", "row")))
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("at") / FAN).cast("long").alias("up"), "size", "leaves").agg(kids.alias("kids"))
        runs = stored(runs.withColumn("digest", F.sha2(F.array_join("kids.digest", ""), 256)), "merkle")
        beside = lambda low, count: F.unhex(F.array_join(F.slice("kids.digest", low, count), ""))
        each = runs.select("tree", "kids", F.posexplode("kids").alias("_k", "kid"))
        path = F.struct(beside(F.lit(1), F.col("_k")).alias("left"), beside(F.col("_k") + 2, F.lit(FAN)).alias("right"))
        steps.append(each.select("tree", F.lit(level).alias("level"), "kid.*", F.array(path).cast(_PATH).alias("path")))
        nodes = runs.select(
            "tree", F.col("up").alias("at"), F.ceil(F.col("size") / FAN).cast("long").alias("size"), "digest", F.lit(None).cast(leaves.schema["row"].dataType).alias("row"), "leaves"
        )
        roots.append(nodes.where("size = 1"))
        most, level = -(-most // FAN), level + 1
    lone = roots[0].select("tree", F.lit(0).alias("level"), "at", "digest", "row", F.array().cast(_PATH).alias("path"))
    paths, reach = reduce(DataFrame.unionByName, steps, lone), 1
    while reach < level:
        far = max(reach - KEY_LEVELS, 0)
        blocks = F.explode(F.sequence(F.col("at") * FAN**far, F.col("at") * FAN**far + (FAN**far - 1)))
        above = paths.where(F.col("level") % (2 * reach) == reach)
        above = above.select("tree", (F.col("level") - reach).alias("level"), blocks.alias("_block"), F.col("path").alias("_more"))
        asking = paths.where(F.col("level") % (2 * reach) == 0).withColumn("_block", _block(reach))
        joined = asking.join(above, ["tree", "level", "_block"], "left")
        paths = stored(joined.withColumn("path", F.concat("path", F.coalesce("_more", F.array().cast(_PATH)))).drop("_block", "_more"), "merkle")
        reach *= 2
    return reduce(DataFrame.unionByName, roots).select("tree", "digest", "leaves"), paths.drop("level")


def manifest(df: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """`key`, `keep`, `leaf`, `subroot`, `root` and `proof` for every row of `df`.

    A leaf is the digest of `columns`. The leaves of a group, NULL being one, stand by ascending
    key, a NULL key first; rows that repeat a key stand by their digests, so equal rows are
    leaves of their own. Groups stand in code point order, NULL first. While several nodes
    remain, every three neighbours (the last ones may be fewer) get a parent, the digest of
    their digests; what remains is the group's `subroot`, and of the subroots in the same way
    the `root`. `proof` lists the siblings left and right of the way from leaf to root, level by
    level, for `fold`. An empty table gives an empty manifest.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = df.select(name.alias("tree"), F.col(key).alias("_key"), row_digest(columns).alias("digest"), F.struct(key, *keep).alias("row"))
    placed = numbered(stored(leaves, "merkle"), "tree", ["_key", "digest"]).drop("_key")
    groups, paths = _trees(placed)
    groups = stored(groups, "merkle")
    tops = groups.select(F.lit("").alias("_all"), F.col("tree").alias("_tree"), "digest", F.struct("tree", "leaves").alias("row"))
    top, group_paths = _trees(numbered(tops, "_all", ["_tree"]).withColumnRenamed("_all", "tree").drop("_tree"))
    above = group_paths.select(
        F.col("row.tree").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("_more"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("row.leaves") - 1) / FAN**KEY_LEVELS))).alias("_block"),
    )
    root = top.first()
    above = stored(above.withColumn("root", F.lit(root and root["digest"]).cast("string")), "merkle")
    whole = paths.withColumn("_block", _block(KEY_LEVELS)).join(above, ["tree", "_block"])
    return whole.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "_more").alias("proof"))
