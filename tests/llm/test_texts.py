"""Text operators against brute force, library results and held-out rows. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from capstan.llm import bpe, crf, language, mixing, quality, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

ODD = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "\n\n", "en", "a", 2), (4, "word", None, "b", 4), (4, "word", None, "b", 4), (None, "no id", "en", None, 5)]


def prose(rng, words, count):
    return "\n".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(count))


ENGLISH = "the house and garden with old trees were quiet that morning while rain fell over fields".split()
GERMAN = "das haus und der garten mit alten bäumen waren ruhig am morgen während regen fiel über felder".split()


def test_tokens_equal_the_library_and_decode_exactly(spark):
    texts = [None, "", "a b", "it's 3 o'clock – déjà vu 日本語 🙂", " " * 7000 + "x" + "\n" * 6000, ("word, 12 " * 60_000), "<|endoftext|>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(rows)).collect()}
    tokenizer = bpe.encoding(bpe.read_ranks())
    for key, text in enumerate(texts):
        assert found[key].token_ids == tokenizer.encode_ordinary(text or "")
        assert bytes(found[key].decoded) == (text or "").encode()


def test_white_space_beyond_the_library_still_round_trips(spark):
    text = "a" + " " * 1_500_000 + "b"
    row = bpe.decode(bpe.encode(spark.createDataFrame([(text,)], "text string"))).first()
    assert bytes(row.decoded).decode() == text


def test_quality_tells_prose_from_junk(spark):
    rng = random.Random(1)
    junk = lambda: " ".join(rng.choice(ENGLISH).upper() + "!!" for _ in range(60)) if rng.random() < 0.5 else " ".join([rng.choice(ENGLISH)] * 80)
    rows = [(k, prose(rng, ENGLISH, 5) if k % 2 else junk()) for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)], "doc_id long, quality int")
    model = quality.train(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    held_out = spark.createDataFrame(rows[120:], "doc_id long, text string")
    assert all((r.score >= 0.3) == bool(r.doc_id % 2) for r in quality.score(held_out, model).collect())
    odd = quality.score(spark.createDataFrame(ODD, DOCS), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_quality_without_labels_is_undecided(spark):
    rows = spark.createDataFrame(ODD, DOCS)
    model = quality.train(rows, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score(rows, model).collect()} == {0.5}


def plain_share(model, text):
    """Probability-weighted characters of good lines, line by line with plain probabilities."""
    lines = text.split("\n")
    signs = [quality._line_signs([line])[0] for line in lines]
    none = np.zeros_like(signs[0])
    rows = [
        np.concatenate([[1, k == 0, k == len(lines) - 1], signs[k], signs[k - 1] if k else none, signs[k + 1] if k + 1 < len(lines) else none])
        for k in range(len(lines))
    ]
    emit, move = [np.exp(row @ model.weights) for row in rows], np.exp(model.transitions)
    forward, backward = [emit[0]], [np.ones(2)]
    for e in emit[1:]:
        forward.append(forward[-1] @ move * e)
    for e in emit[:0:-1]:
        backward.insert(0, move @ (e * backward[0]))
    chars = [max(len(line), 1) for line in lines]
    good = [(f * b)[1] / (f @ b) for f, b in zip(forward, backward, strict=True)]
    return sum(g * c for g, c in zip(good, chars, strict=True)) / sum(chars)


def test_quality_of_lines_equals_a_plain_pass_however_texts_are_cut(monkeypatch):
    rng = np.random.default_rng(8)
    width = next(quality.Lines.of([""]).features()).shape[1]
    model = crf.LinearChainCRF(rng.normal(size=(width, 2)) / 4, rng.normal(size=(2, 2)))
    texts = ["", "one line", "A b.\n\nC d!!\n" * 5, "x\ny y 1\n" * 9, "\n\n", "last – ü"]
    expected = [plain_share(model, text) for text in texts]
    for block, at_once in ((1000, 50_000), (4, 3), (1, 1), (5, 16)):
        monkeypatch.setattr(crf, "BLOCK", block)
        monkeypatch.setattr(quality, "LINES_AT_ONCE", at_once)
        assert np.allclose(quality._good_share(model, texts), expected, atol=1e-12)


def test_quality_of_a_million_short_lines_and_beside_a_column_of_its_name(spark):
    width = next(quality.Lines.of([""]).features()).shape[1]
    weights = np.random.default_rng(9).normal(size=(width, 2)) / 4
    model = quality.QualityModel(crf.LinearChainCRF(weights, np.eye(2)), crf.LinearChainCRF(np.eye(2), np.eye(2)))
    rows = spark.createDataFrame([(1, "ab\n" * 1_000_000, "old"), (2, "ab\n" * 10_000, "old")], "doc_id long, text string, score string")
    long, short = (r.score for r in quality.score(rows, model).select("doc_id", "score").orderBy("doc_id").collect())
    assert long == pytest.approx(short, abs=1e-3)


def test_language_of_held_out_and_odd_texts(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, GERMAN if k % 2 else ENGLISH, 2), "de" if k % 2 else "en") for k in range(60)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "Gartenhaus"), (2, "gardens"), (3, None), (4, "12 – 34"), (5, prose(rng, GERMAN, 900))]
    found = {r.doc_id: r for r in language.predict(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[k].lang_pred for k in range(1, 6)] == ["de", "en", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_without_training_rows(spark):
    model = language.train(spark.createDataFrame([], DOCS))
    assert {r.lang_pred for r in language.predict(spark.createDataFrame(ODD, DOCS), model).collect()} == {"und"}


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [prose(rng, ENGLISH, 6) for _ in range(30)]
    texts += [t.replace("garden", "park", 1) for t in texts[:15]] + texts[:5] + [None, "", "Ärger ÄÖ", "one two"]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            group[a] = min(group[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(rows).collect()}
    assert [found[k].fingerprint & (2**64 - 1) for k in range(len(texts))] == prints
    assert [found[k].component_id for k in range(len(texts))] == group


def grouped(size, links):
    """The smallest member that links lead to, for each of `size` members."""
    group = list(range(size))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        group[high] = low
    return [top(k) for k in range(size)]


@pytest.mark.parametrize(("tree_size", "crowded"), [(256, 2048), (8, 60), (8, 0)])
def test_simhash_links_inside_and_outside_crowded_shards(spark, tree_size, crowded):
    rng = random.Random(6)
    centre = rng.getrandbits(64)
    near = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(300)}
    far = [rng.getrandbits(64) for _ in range(300)]
    prints = sorted(near | {*far, *(p ^ 1 << rng.randrange(64) for p in far[:50])})
    rows = spark.createDataFrame([(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)], "node long, fingerprint long")
    links = simhash.near_links(rows, 2, tree_size, crowded).collect()
    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert grouped(len(prints), links) == grouped(len(prints), pairs)


def test_simhash_shard_tree_finds_all_neighbours():
    rng = random.Random(4)
    values = [rng.getrandbits(8) for _ in range(120)]
    tree = simhash.BKTree()
    for name, value in enumerate(values):
        tree.add(value, name)
    for value in range(0, 256, 7):
        assert sorted(tree.within(value, 2)) == [k for k, v in enumerate(values) if (v ^ value).bit_count() <= 2]


def test_simhash_with_odd_and_without_rows(spark):
    found = simhash.near_duplicates(spark.createDataFrame(ODD, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def filled_targets(sizes, most=3, weights=(5, 2, 1)):
    """Share by weight again and again, stopping sources that are full."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    left, open_sources, target = float(sum(sizes.values())), set(names), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total >= most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_sources}
        for s in full:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in full)
        open_sources -= full
    return target


def test_mix_meets_each_budget_to_the_word(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a", "a", "a", "b", "c", "d", None])) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", mixing.n_words("text"))
    shares = mixing.with_shares(docs, mixing.budgets(docs)).collect()
    sizes = {s: sum(r.size for r in shares if r.source == s) for s in {r.source for r in shares}}
    for source, target in filled_targets(sizes).items():
        own = [r for r in shares if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 0.5
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    taken = mixing.take(mixing.with_shares(docs, mixing.budgets(docs)))
    words = sum(len(r.text.split()) for r in taken.collect())
    assert words == sum(r.taken for r in shares)


def test_mix_of_odd_and_no_rows(spark):
    docs = spark.createDataFrame(ODD, DOCS).withColumn("size", mixing.n_words("text")).withColumnRenamed("n_chars", "target")
    found = mixing.with_shares(docs, mixing.budgets(docs)).collect()
    assert len(found) == len(ODD)
    assert mixing.with_shares(docs.limit(0), mixing.budgets(docs.limit(0))).count() == 0
