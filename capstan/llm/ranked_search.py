"""Ranked lexical search for many queries at once, which share their common work.

Queries overlap: most hold the same frequent words. So the terms that the same queries use are
taken together, and pairs of such sets that several queries add up are mined and become sets of
their own, again and again. This gives a graph from terms to queries in which every partial sum
is worked out once per document, whatever number of queries ends up using it.

Documents are read twice: once for their terms, of which only those in some query are kept, and
for the statistics of all documents; then these small rows are scored where they lie. A task
keeps the best documents of each query so far and passes on no others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.llm.tables import stored

#: Letters A-Z in lower case, digits and all bytes of other characters make up terms; the rest parts them.
TERM_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

#: Queries of about this many characters are searched for in one go.
BLOCK_CHARS = 1_000_000

#: Pairs of sets are sought among this many of a query's most shared sets.
MINED = 24

#: Partial sums that a task holds at once.
CELLS = 4_000_000


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class SharedSums:
    """How to add up the weights of terms for many queries, each partial sum once.

    Node k below `len(self.sets)` is the sum over the terms of a set; `self.merged` lists for every
    further node the two before it that it adds up. A query is the sum of the nodes in
    `self.queries`, each as often as stated there.
    """

    def __init__(self, queries: list[Counter]):
        users: dict[bytes, list[tuple[int, int]]] = {}
        for k, query in enumerate(queries):
            for term, times in query.items():
                users.setdefault(term, []).append((k, times))
        sets: dict[tuple, list[bytes]] = {}
        for term, used in sorted(users.items()):
            sets.setdefault(tuple(used), []).append(term)
        self.sets, self.merged = list(sets.values()), []
        self.queries: list[dict[int, int]] = [{} for _ in queries]
        holders = [{k for k, _ in used} for used in sets]
        for node, used in enumerate(sets):
            for k, times in used:
                self.queries[k][node] = times
        while self._merge(holders):
            pass
        self.set_of = {term: node for node, members in enumerate(self.sets) for term in members}

    def _merge(self, holders: list[set[int]]) -> bool:
        """Give pairs of nodes that several queries add up a node of their own; False if there are none."""
        pairs: Counter = Counter()
        for query in self.queries:
            most = sorted(query, key=lambda node: (-len(holders[node]), node))[:MINED]
            pairs.update((a, b) for a, b in combinations(sorted(most), 2) if query[a] == query[b])
        before = len(self.merged)
        for (a, b), count in sorted(pairs.items(), key=lambda pair: (-pair[1], pair[0])):
            if count < 2:
                break
            both = {k for k in holders[a] & holders[b] if self.queries[k][a] == self.queries[k][b]}
            if len(both) < 2:  # a better pair took one of the two
                continue
            node = len(holders)
            self.merged.append((a, b))
            holders.append(both)
            holders[a], holders[b] = holders[a] - both, holders[b] - both
            for k in both:
                self.queries[k][node] = self.queries[k].pop(a)
                del self.queries[k][b]
        return len(self.merged) > before

    def scores(self, sums: np.ndarray) -> Iterator[np.ndarray]:
        """Each query's scores; `sums` has a row per set and a column per document."""
        nodes = np.empty((len(self.sets) + len(self.merged), sums.shape[1]), np.int64)
        nodes[: len(sums)] = sums
        for node, (a, b) in enumerate(self.merged, start=len(sums)):
            np.add(nodes[a], nodes[b], out=nodes[node])
        for query in self.queries:
            total = np.zeros(sums.shape[1], np.int64)
            for node, times in query.items():
                total += nodes[node] if times == 1 else times * nodes[node]
            yield total


def _found_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """`key`, its number of terms `n`, and which of the vocabulary's it holds, how often."""
    schema = T.StructType([documents.schema["key"], *T.StructType.fromDDL("n long, terms array<int>, times array<int>").fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                known = {vocabulary[word]: n for word, n in Counter(words).items() if word in vocabulary}
                sizes.append(len(words))
                found.append(list(known))
                times.append(list(known.values()))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes, pa.int64()), *lists], names=schema.names)

    return documents.mapInArrow(find, schema)


def _best(documents: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    """`query` (its place in the list), `key`, `score` of at least the k best documents of each query."""
    shared = SharedSums(queries)
    vocabulary = {term: n for n, term in enumerate(shared.set_of)}
    found = stored(_found_terms(documents, vocabulary), "search")
    count, total = found.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row per term of the queries at most.
    for term, holding in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * holding + 1)))
    set_of = np.array(list(shared.set_of.values()), np.int64)
    at_once = max(CELLS // max(len(shared.sets) + len(shared.merged), 1), 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, scores = ([np.empty(0, np.int64)] * len(queries) for _ in range(2))
        for batch in (part.slice(start, at_once) for part in batches for start in range(0, len(part), at_once)):
            n, lists = batch.column("n").to_numpy(), batch.column("terms")
            doc = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
            term, tf = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            length = 100 - 25 + 25 * n * count // max(total, 1)
            gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))
            sums = np.zeros((len(shared.sets), len(n)), np.int64)
            np.add.at(sums, (set_of[term], doc), gain)
            key = batch.column("key").to_numpy()
            for q, reached in enumerate(shared.scores(sums)):
                least = scores[q].min() if len(scores[q]) >= k else 1
                good = np.flatnonzero(reached >= max(least, 1))
                if len(good):
                    all_keys, all_scores = np.append(keys[q], key[good]), np.append(scores[q], reached[good])
                    first = np.lexsort((all_keys, -all_scores))[:k]
                    keys[q], scores[q] = all_keys[first], all_scores[first]
        query = np.repeat(np.arange(len(queries)), [len(x) for x in keys])
        columns = [np.concatenate([x, *many]) for x, many in ((np.empty(0, np.int64), keys), (np.empty(0, np.int64), scores))]
        yield pa.RecordBatch.from_arrays([pa.array(query), *map(pa.array, columns)], names=["query", "key", "score"])

    return found.where("key is not null").mapInArrow(score, "query long, key long, score long")


def search(
    df: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """`item`, `rank` (from 1), `key`, `score`: the k documents that match each item's text best.

    Terms are runs of ASCII letters and digits and of all other characters, A-Z in lower case. A
    document scores for each term of the item, repeats included: more for rare terms, for terms
    that it holds often, and in short documents. Scores are whole numbers, computed without
    rounding errors; documents with score 0 are no answers, and equal scores go by ascending key.

    Keys are whole numbers. A document without a key counts in the statistics but is no answer;
    rows that repeat a key are documents of their own. Items are told apart by id and text, so
    repeated rows count once; an item without any term has no answers. Items are taken in
    blocks of bounded size, each of which reads the documents anew.
    """
    documents = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    chars = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-chars // BLOCK_CHARS) or 1
    answers = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        names = df.sparkSession.createDataFrame([(n, row["item"]) for n, row in enumerate(rows)], T.StructType([T.StructField("query", T.LongType()), asked.schema["item"]]))
        best = _best(documents, [Counter(terms(row["text"])) for row in rows], k)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "query")
        best = best.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
        answers = best if answers is None else answers.unionByName(best)
    return answers
