"""Exact top-k search by inner product, with MaxScore pruning.

A vector's components are the weights of terms. Within a shard each term has a posting list
and a bound on what it can add to a query's score. Terms are taken by falling bound: those
whose joint bound alone could reach the best k so far are essential, and only vectors on
their lists are looked at; the other terms are probed for a vector only while it can still
compete. Every shard gives its k best, and the best of those are the answer.

All vectors are dealt to shards of bounded size; the queries, a stated part of the rows, visit
every shard.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.tables import search_shards
from capstan.llm.vectors import as_matrix, is_finite

SHARD_ROWS = 20_000

#: Terms added between two looks at which vectors still compete.
TERMS_AT_ONCE = 8


class Shard:
    """Posting lists of one shard, a row of weights per term, and the range of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.lists = ids[order], np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.lists.min(1), self.lists.max(1)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best, ties to the smaller id; the query's own row is left out."""
        query = np.pad(query, (0, max(len(self.lists) - len(query), 0)))[: len(self.lists)]
        bound = np.maximum(np.maximum(query * self.low, query * self.high), 0)
        terms = np.argsort(-bound, kind="stable")
        left = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)  # what the terms from here on can add
        rows, reach, scores = np.flatnonzero(self.ids != query_id), -np.inf, None
        for start in range(0, len(terms), TERMS_AT_ONCE):
            now = terms[start : start + TERMS_AT_ONCE]
            some = self.lists[now] if len(rows) == len(self.ids) else self.lists[np.ix_(now, rows)]
            scores = query[now] @ some + (0 if scores is None else scores)
            if start == 0 and len(rows) > k:
                likely = rows[np.argpartition(-scores, k - 1)[:k]]
                reach = (query @ self.lists[:, likely]).min()
                essential = terms[: max(int(np.searchsorted(-left, -reach, side="right")), 1)]
                on_lists = (self.lists[essential][:, rows] != 0).any(0) | (reach <= 0)
                rows, scores = rows[on_lists], scores[on_lists]
            competes = scores + left[min(start + TERMS_AT_ONCE, len(terms))] >= reach
            rows, scores = rows[competes], scores[competes]
        if scores is None:  # vectors without components
            scores = np.zeros(len(rows))
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[first]], scores[first]


def top_k(df: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """`query_id`, `rank` (from 1), `key`, `score`: the k rows of `df` with the highest inner product
    for each row of `queries`, ties to the smaller key; all rows if there are fewer.

    Vectors hold whole numbers; scores are exact below 2^53. Rows whose key or vector is NULL,
    or whose vector holds a NULL or non-finite component, take no part; a query is not its own
    answer. Shorter vectors count as ending in zeros.
    """
    usable = lambda rows: rows.where(F.col(key).isNotNull() & is_finite(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows, asked = usable(df), usable(queries)
    shards = max(-(-df.count() // shard_rows), 1)
    members = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    visits = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def index(frame: pd.DataFrame) -> Callable[[pd.DataFrame], pd.DataFrame]:
        shard = Shard(frame["id"].to_numpy(), as_matrix(frame["vector"]))

        def ask(asking: pd.DataFrame) -> pd.DataFrame:
            found = [(name, *shard.best(name, query, k)) for name, query in zip(asking["id"], asking["vector"], strict=True)]
            return pd.DataFrame(
                {
                    "query_id": np.repeat([name for name, _, _ in found], [len(ids) for _, ids, _ in found]).astype(np.int64),
                    "id": np.concatenate([ids for _, ids, _ in found]),
                    "score": np.concatenate([scores for _, _, scores in found]).astype(np.int64),
                }
            )

        return ask

    best = search_shards(members, visits, index, "query_id long, id long, score long", by="id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
