"""Proofs, packed windows and ranked matches against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capstan.llm import merkle, packing, places, ranked_search

DOCS = "doc_id long, text string, source string, leaf string, size long"
WORDS = "the house and garden with old trees 42 bäumen 日本 x".split()


@pytest.fixture(scope="module")
def rows():
    """Documents of three sources, one of which holds most, with odd rows among them; extra columns have clashing names."""
    rng = random.Random(5)
    text = lambda: " ".join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=rng.randint(1, 80)))
    found = [(k, text() + "\n" * (k % 3), "b" if k % 7 else rng.choice(["a", "é"]), "x", 1) for k in range(150)]
    return [*found, (None, "no id", "b", "x", 1), (3, "again", "b", "x", 1), (3, "again", "b", "x", 1), (200, None, None, None, None), (201, "", "z", "x", 1)]


def H(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root above `nodes` and the siblings of each."""
    beside, below = [""] * len(nodes), [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, under = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for k, leaves in enumerate(below[start : start + 3]):
                for leaf in leaves:
                    beside[leaf] += "".join(run[:k] + run[k + 1 :])
            above.append(H("".join(run)))
            under.append(sum(below[start : start + 3], []))
        nodes, below = above, under
    return nodes[0], beside


@pytest.mark.parametrize("levels", [merkle.KEY_LEVELS, 1])
def test_proofs_equal_those_of_a_plain_tree(spark, rows, levels, monkeypatch):
    """With few key levels, ancestors of many leaves are copied and found by blocks."""
    monkeypatch.setattr(merkle, "KEY_LEVELS", levels)
    leaf = lambda row: H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([found for *_, found in sorted(groups[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    want = [(k if known else None, found, trees[s][0], root, H(own + top)) for s, top in zip(order, above, strict=True) for (known, k, found), own in zip(sorted(groups[s]), trees[s][1], strict=True)]

    docs = spark.createDataFrame(rows, DOCS).withColumn("other", merkle.row_digest([F.lit("other")]))
    proofs = merkle.manifest(docs, ["doc_id", "text", "source"], keep=["other"])
    got = proofs.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest("proof"), merkle.fold("leaf", "proof"), merkle.fold("other", "proof")).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(want)
    assert {r[5] for r in got} == {root} and root not in {r[6] for r in got}


def test_no_rows_need_no_proof(spark, rows):
    assert merkle.manifest(spark.createDataFrame(rows, DOCS).limit(0), ["doc_id", "text"]).count() == 0


def test_places_and_totals_within_groups(spark):
    rng = random.Random(6)
    rows = [("hot" if k % 3 else f"g{k % 11}", rng.randint(0, 50), k) for k in range(500)]
    table = spark.createDataFrame(rows, "g string, n long, k long").repartition(7)
    at, before = {}, {}
    for g in {r[0] for r in rows}:
        total = 0
        for place, (_, n, k) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: r[1:])):
            at[k], before[k], total = place, total, total + n
    assert {r.k: r.at for r in places.numbered(table, "g", ["n", "k"]).collect()} == at
    assert {r.k: r.before for r in places.running_total(table, "g", ["n", "k"], "n").collect()} == before


def library_ids(text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


@pytest.mark.parametrize("window", [2048, 100])
def test_every_token_lies_in_one_window(spark, rows, window):
    """With one length for most rests and with many; one text fills several windows, one fills two exactly."""
    rows = [*rows[:60], (300, " the" * 5000, "b", "x", 1), (301, " the" * 4095, "b", "x", 1), (302, "<|endoftext|>", "b", "x", 1), *((400 + k, "the house " * 30, "b", "x", 1) for k in range(50)), (500, None, None, None, None)]
    documents, windows = defaultdict(list), defaultdict(list)
    for piece in packing.pack(spark.createDataFrame(rows, DOCS), window=window).collect():
        documents[piece.doc_id].append(piece)
        windows[piece.sequence_id].append(piece)
    assert len(documents) == len(rows)
    for key, text, *_ in rows:
        ids, at = library_ids(text), 0
        for piece in sorted(documents[key], key=lambda piece: piece.start):
            assert piece.start == at and piece.length > 0 and piece.doc_tokens == len(ids)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : at].tobytes())
        assert at == len(ids)
    for pieces in windows.values():
        lengths = {piece.offset: piece.length for piece in pieces}
        assert len(lengths) == len(pieces)
        assert sorted(lengths) == [0, *np.cumsum([n for _, n in sorted(lengths.items())])[:-1]]
    assert sum(sum(piece.length for piece in pieces) != window for pieces in windows.values()) <= 1


def test_nothing_to_pack(spark, rows):
    assert packing.pack(spark.createDataFrame(rows, DOCS).limit(0)).count() == 0


def test_least_squares_find_the_repeats_behind_a_histogram():
    rng = np.random.default_rng(7)
    a = rng.integers(0, 3, (20, 60)).astype(float)
    x = np.where(rng.random(60) < 0.1, rng.integers(1, 50, 60), 0)
    found = packing.non_negative_least_squares(a, a @ x)
    assert found.min() >= 0 and np.allclose(a @ found, a @ x)
    counts = {size: 3000 for size in range(1, 128)}
    chosen = packing.repeats(counts, 3000 * 16 * sum(range(1, 128)))
    used = Counter()
    for times, way in chosen:
        assert sum(size * n for size, n in way.items()) == packing.STEPS
        used.update({size: times * n for size, n in way.items()})
    assert all(used[size] <= n for size, n in counts.items()) and used.total() > 0.95 * sum(counts.values())


def plain_ranking(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    held = [(row[0], Counter(terms(row[1]))) for row in rows]
    count, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holding = Counter(term for _, c in held for term in c)
    weight = {term: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for term, n in holding.items()}
    answers = []
    for item, text in set(items):
        found = []
        for key, c in held:
            length = 75 + 25 * c.total() * count // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * length)) for t in terms(text) if c[t])
            if score > 0 and key is not None:
                found.append((-score, key))
        answers += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:k], 1)]
    return answers


@pytest.mark.parametrize("block", [ranked_search.BLOCK_CHARS, 150])
def test_matches_equal_a_plain_ranking(spark, rows, block, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(ranked_search, "CELLS", 300)
    items = [(1, "The old house, the OLD garden!"), (2, "old house with trees"), (2, "old house with trees"), (3, "x 42 日本 house old"), (None, "Bäumen trees old"), (4, None), (5, "nowhere"), (6, "")]
    got = ranked_search.search(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert Counter(map(tuple, got.collect())) == Counter(plain_ranking(rows, items, 7))
    assert ranked_search.search(spark.createDataFrame(rows, DOCS).limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_shared_sums_add_up_to_each_query():
    rng = random.Random(8)
    queries = [Counter(rng.choices([str(k).encode() for k in range(30)], range(30, 0, -1), k=25)) for _ in range(40)]
    shared = ranked_search.SharedSums(queries)
    gain = {str(k).encode(): rng.randint(1, 10**6) for k in range(30)}
    sums = np.array([[sum(gain[term] for term in members)] for members in shared.sets])
    assert [int(score[0]) for score in shared.scores(sums)] == [sum(gain[term] * n for term, n in query.items()) for query in queries]
    additions = len(shared.merged) + sum(map(len, shared.queries))
    assert shared.merged and additions < 0.8 * sum(map(len, queries))
