"""Page and vector operators against brute force and exact round trips. All rows are made up."""

from __future__ import annotations

import gzip
import hashlib
import math
import random
from base64 import b32encode
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from capstan.llm import archives, main_text, near_vectors, tables, top_k, url_filter
from capstan.llm.components import connected_components
from capstan.llm.crf import LinearChainCRF
from capstan.llm.labelled_pages import labelled_pages

PAGES = "page_id long, url string, html string"
VECTORS = "vec_id long, embedding array<float>, label int"


def sha(text):
    return b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archives_keep_every_page(spark, tmp_path):
    rows = [(5, "http://a.example/x y", "<p>é</p>"), (2, "http://b.example/", "<p>é</p>"), (3, None, None), (4, "http://c.example/", ""), (9, "http://d.example/", "\r\n\r\nWARC/1.0\r\n" * 3)]
    for version in ("1", "2"):
        arc, warc = f"{tmp_path}/arc{version}", f"{tmp_path}/warc{version}"
        archives.write_arc(spark.createDataFrame(rows, PAGES), arc, version=version)
        archives.write_warc(archives.read_arc(spark, arc), warc)
        found = {r.key: r for r in archives.read_warc(spark, warc).collect()}
        assert {k: (r.payload_digest, r.payload_bytes) for k, r in found.items()} == {k: (sha(h), len((h or "").encode())) for k, _, h in rows}
        assert {k: r.record_type for k, r in found.items()} == {2: "response", 3: "response", 4: "revisit", 5: "revisit", 9: "response"}
        assert found[5].refers_to_id == found[2].record_id and found[4].refers_to_id == found[3].record_id
        assert bytes(found[9].payload).decode() == rows[4][2]


def test_archives_of_small_payloads_and_no_pages(spark, tmp_path):
    archives.write_arc(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGES), f"{tmp_path}/arc")
    archives.write_warc(archives.read_arc(spark, f"{tmp_path}/arc"), f"{tmp_path}/warc", least=3)
    assert {r.key: r.record_type for r in archives.read_warc(spark, f"{tmp_path}/warc").collect()} == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    archives.write_arc(spark.createDataFrame([], PAGES), f"{tmp_path}/none")
    assert archives.read_arc(spark, f"{tmp_path}/none").count() == 0


def test_plain_arc_file_with_a_record_that_is_not_http():
    body = b"2 0 x\nfields\n"
    file = b"filedesc://x 0.0.0.0 19990101000000 text/plain 200 - - 0 - %d\n" % len(body) + body
    file += b"\ndns:a.example 1.2.3.4 199902 text/dns 0 - - 0 x.arc 5\nhello\n"
    for content in (file, gzip.compress(file)):
        (record,) = archives.arc_records(content)
        assert (record["url"], record["payload"], record["http"], record["date"]) == ("dns:a.example", b"hello", b"", "19990201000000")


def test_url_parts_rules_and_verdicts(spark):
    urls = ["HTTP://Www.Example.NET/en/a?b#c", "http://example.net/de/1", "http://notexample.net?x://y", "https://a.example.com/de/2", "x://b.example.org/fr/3#/q", "no host", None, "http://other.example/é/4"]
    rules = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
    found = url_filter.judge(spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, host string"), rules)
    rows = [r[1:] for r in sorted((r.page_id, r.host, r.path, r.rule) for r in found.collect() if r.rule) ]
    assert rows == [("www.example.net", "/en/a", "example.net/en/"), ("example.net", "/de/1", "net/"), ("a.example.com", "/de/2", "example.com/de/"), ("b.example.org", "/fr/3", "org/fr/")]
    others = {r.page_id: (r.host, r.path) for r in found.collect() if not r.rule}
    assert others == {2: ("notexample.net", ""), 5: ("", ""), 6: ("", ""), 7: ("other.example", "/é/4")}
    assert {r.verdict for r in found.collect()} <= {"allow", "block"}


def test_urls_like_rejected_ones_are_rejected(spark):
    urls = [f"http://s{k}.good.org/news/{k}" for k in range(40)] + [f"http://s{k}.bad.net/casino/{k}" for k in range(40)] + ["http://q.example/news/7", "http://q.example/casino/7"]
    rules = (("allow", "good.org", "/"), ("block", "bad.net", "/"))
    found = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    assert {r.path: r.verdict for r in found.where("rule is null").collect()} == {"/news/7": "allow", "/casino/7": "block"}
    assert url_filter.judge(spark.createDataFrame([], "url string"), rules).count() == 0


def test_every_url_counts_not_every_kind(spark):
    urls = [f"http://a.good.org/tea/{k}" for k in range(100, 400)] + ["http://a.good.org/gin/100"]
    urls += [f"http://a.bad.net/gin/{k}" for k in range(100, 400)] + ["http://a.bad.net/tea/100", "http://q.example/tea/700", "http://q.example/gin/700"]
    found = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), (("allow", "good.org", "/"), ("block", "bad.net", "/")))
    assert {r.path: r.verdict for r in found.where("rule is null").collect()} == {"/tea/700": "allow", "/gin/700": "block"}


def test_the_query_of_a_url_is_scored(spark):
    urls = [f"http://a.good.org/?s=news{k}#x" for k in range(40)] + [f"http://a.bad.net/?s=casino{k}" for k in range(40)]
    urls += ["http://q.example/?s=news7", "http://q.example/?s=casino7#news"]
    found = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), (("allow", "good.org", "/"), ("block", "bad.net", "/")))
    assert {r.url: r.verdict for r in found.where("rule is null").collect()} == {urls[-2]: "allow", urls[-1]: "block"}


def plain_url_scores(accepted, rejected, others):
    """Scores of folded texts, by counting every gram in dictionaries."""
    counts, totals = Counter(), Counter()
    for name, texts in (("good", accepted), ("bad", rejected)):
        for text in texts:
            for end in range(4, len(text) + 1):
                for size in range(1, 5):
                    counts[name, text[end - size : end]] += 1
                    totals[name, text[end - size : end - 1], size] += 1

    def likely(name, gram):
        less = likely(name, gram[1:]) if len(gram) > 1 else 1 / len(url_filter.ALPHABET)
        return (counts[name, gram] + 2 * less) / (totals[name, gram[:-1], len(gram)] + 2)

    def ratio(gram):
        while gram and not counts["good", gram] + counts["bad", gram]:
            gram = gram[1:]
        return math.log(likely("good", gram) / likely("bad", gram)) if gram else 0.0

    return [sum(ratio(t[end - 4 : end]) for end in range(4, len(t) + 1)) / (len(t) - 3) for t in [*accepted, *rejected, *others]]


def test_url_scores_equal_plain_counts_at_any_length(spark):
    rng = random.Random(12)
    word = lambda size: "".join(rng.choices("abcde/", k=size))
    # Around the length of one piece, 256 characters, and far beyond.
    good = [f"good.org/{word(size)}" for size in (3, 242, 243, 244, 245, 246, 247, 248, 900)]
    bad = [f"bad.net/{word(size)}" for size in (5, 40, 500, 2000)]
    others = [f"q.example/{word(size)}" for size in (0, 9, 256, 5000)]
    rules = (("allow", "good.org", "/"), ("block", "bad.net", "/"))
    rows = spark.createDataFrame([(k, f"x://{u}") for k, u in enumerate([*good, *bad, *others])], "page_id long, url string")
    found = [r.score for r in url_filter.judge(rows, rules).orderBy("page_id").collect()]
    folded = [[f"^^^{u}$" for u in urls] for urls in (good, bad, others)]
    assert np.allclose(found, plain_url_scores(*folded), atol=1e-9)


def test_a_url_of_a_million_characters(spark):
    urls = ["x://good.org/tea", "x://bad.net/gin", "x://q.example/" + "tea/" * 250_000, "x://bad.net/" + "gin/" * 250_000]
    found = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), (("allow", "good.org", "/"), ("block", "bad.net", "/")))
    assert {r.host: r.verdict for r in found.collect()} == {"good.org": "allow", "bad.net": "block", "q.example": "allow"}


def test_main_text_of_unseen_pages():
    model, pages = main_text.train(), labelled_pages(200, seed=11)
    wrong = total = 0
    for (html, main), text in zip(pages, model.main_texts([html for html, _ in pages]), strict=True):
        found = [block.text for block in main_text.blocks(html)]
        total += len(found)
        wrong += len({b for b in found if b in main} ^ set(filter(None, text.split("\n\n"))))
    assert wrong <= 0.02 * total


def test_main_text_of_odd_pages(spark):
    page = (
        "<html><head><title>x</title><script>a='</p>'</script></head><body><nav><a href='/'>Home</a></nav><article><h1>Title &amp; more</h1>"
        "<p>First  line\n goes on for a while, with <b>bold</b> words.<br>And more of it.<p>Second &lt;paragraph&gt; is here, long enough to read.</article><footer>&copy; me</footer"
    )
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, "<p")], "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.extract(rows).collect()}
    assert found[1] == "Title & more\n\nFirst line goes on for a while, with bold words. And more of it.\n\nSecond <paragraph> is here, long enough to read."
    assert found[2] == found[3] == found[5] == ""


def test_main_text_of_pages_that_leave_out_what_html_allows():
    """Unclosed heads, quotes within unquoted values, and comments with unusual ends hide nothing."""
    paragraphs = [f"Paragraph {k} goes on for a while, as most paragraphs of an article do." for k in ("one", "two", "three")]
    one, two, three = (f"<p>{text}</p>" for text in paragraphs)
    pages = [
        f"<html><head><title>x</title><meta charset=utf-8><article>{one}{two}{three}</article>",
        f"<head>\n<link rel=x href=y>\n{one}{two}{three}",
        f"<html><body><article>{one}<p title=it's>{paragraphs[1]}</p>{three}</article></body></html>",
        f'<html><body><article>{one}<p title=a="b c>{paragraphs[1]}</p><p title = "a > b">{paragraphs[2]}</p></article></body></html>',
        f"<html><body><article>{one}<!-->{two}<!--->{three}</article></body></html>",
        f"<html><body><article>{one}<!-- x --!>{two}<!-- a > b -- c -->{three}</article></body></html>",
        f"<html><head><noscript><style>p</style></noscript></head><body><article>{one}<noscript>Please enable JavaScript to read on.</noscript>{two}{three}</article></body></html>",
    ]
    assert main_text.train().main_texts(pages) == ["\n\n".join(paragraphs)] * len(pages)


def test_labels_and_marginals_equal_those_of_all_paths():
    rng = np.random.default_rng(3)
    model = LinearChainCRF(rng.normal(size=(4, 2)), rng.normal(size=(2, 2)))
    lengths = [3, 1, 6, 2]
    features = rng.normal(size=(sum(lengths), 4))
    labels, marginals, start = [], [], 0
    for length in lengths:
        emissions = features[start : start + length] @ model.weights
        start += length
        paths = np.array(list(product((0, 1), repeat=length)))
        scores = emissions[np.arange(length), paths].sum(1) + model.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        weights = np.exp(scores - scores.max())
        labels += paths[scores.argmax()].tolist()
        marginals += (weights @ paths / weights.sum()).tolist()
    assert model.decode(features, lengths).tolist() == labels
    assert np.allclose(model.marginals(features, lengths)[:, 1], marginals)


def test_main_text_with_formulas_objects_and_drawings():
    first, last = "The first paragraph goes on for a while, as most of them do.", "The last paragraph is long enough to be read as well."
    inner = {
        "<p>We know that <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds for all of these.</p>": "We know that x=2 holds for all of these.",
        "<p>An empty formula <math/> changes nothing in this sentence.</p>": "An empty formula changes nothing in this sentence.",
        "<object data='a.pdf'><p>The report says that sales have grown in every year.</p></object>": "The report says that sales have grown in every year.",
        "<svg><title/><path d='M0 0'/><text>Sales have grown in every year since the start.</text></svg>": "Sales have grown in every year since the start.",
        "<p>An empty drawing <svg class='icon' /> changes nothing in this sentence.</p>": "An empty drawing changes nothing in this sentence.",
    }
    pages = [f"<html><body><article><h1>Title</h1><p>{first}</p>{html}<p>{last}</p></article></body></html>" for html in inner]
    assert main_text.train().main_texts(pages) == ["\n\n".join(["Title", first, text, last]) for text in inner.values()]


def some_vectors(count, seed=6):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(count, 16))
    near = base[: count // 2] + 0.05 * rng.normal(size=(count // 2, 16))
    return np.concatenate([base, near, base[:10]]).astype(np.float32)


BROKEN = [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [float("nan")] + [1.0] * 15, 0), (9004, [None] + [1.0] * 15, 0), (9005, [float("inf")] * 16, 0)]


def test_near_vectors_against_all_pairs(spark):
    vectors = some_vectors(400)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    found = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows + BROKEN, VECTORS)).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    counts, links = linked.sum(1) - 1, np.array([found[k].n_links for k in range(len(vectors))])
    assert (links <= counts).all() and links.sum() >= 0.9 * counts.sum()
    assert all(linked[k, found[k].component_id] for k in range(len(vectors)) if counts[k] == links[k] == 1)
    assert all((found[k].n_links, found[k].component_id) == (0, k) for k, _, _ in BROKEN)
    assert near_vectors.near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("at_once", [tables.QUERIES_AT_ONCE, 100])
def test_near_vectors_within_a_large_group(spark, at_once, monkeypatch):
    """A third of the rows are distinct near copies, and so are hundreds of the vectors that pivots are taken from."""
    monkeypatch.setattr(tables, "QUERIES_AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2400, 64))
    vectors[::3] = vectors[0] + 0.14 * rng.normal(size=(800, 64))
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    classes = spark.createDataFrame(rows, "node long, vector array<double>, copies long")
    pairs = near_vectors.near_pairs(classes, near_vectors.choose_pivots(classes, 1200), 0.95)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links, wanted = sum(r.links for r in pairs.collect()), (unit @ unit.T >= 0.95).sum() - len(vectors)
    assert 0.9 * wanted <= links <= wanted


@pytest.mark.parametrize("at_once", [tables.QUERIES_AT_ONCE, 4])
def test_top_k_against_all_scores(spark, at_once, monkeypatch):
    monkeypatch.setattr(tables, "QUERIES_AT_ONCE", at_once)
    vectors = np.floor(some_vectors(300) * 4).astype(int)
    vectors[::3, :8] = 0
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<long>")
    found = top_k.top_k(rows, rows.where("vec_id % 20 = 0"), k=5, shard_rows=90).collect()
    scores = vectors @ vectors.T
    wanted = []
    for q in range(0, len(vectors), 20):
        others = [k for k in sorted(range(len(vectors)), key=lambda k: (-scores[q, k], k)) if k != q][:5]
        wanted += [(q, rank + 1, k, scores[q, k]) for rank, k in enumerate(others)]
    assert sorted(tuple(r) for r in found) == wanted


def test_many_queries_of_one_shard_keep_several_tasks_busy(spark, monkeypatch):
    monkeypatch.setattr(tables, "QUERIES_AT_ONCE", 10)
    rows = spark.range(60).select("id", F.lit(0).alias("shard"))
    index = lambda members: lambda asking: pd.DataFrame({"id": asking["id"], "seen": len(members)})
    found = tables.search_shards(rows.where("id < 20"), rows, index, "id long, seen long", by="id").withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.id for r in found) == list(range(60)) and {r.seen for r in found} == {20}
    assert len({r.task for r in found}) > 1


def test_top_k_with_few_or_broken_rows(spark):
    rows = spark.createDataFrame([*BROKEN, (50, [1.0, 2.0], 0), (7, [3.0], 0)], VECTORS).where("vec_id <> 9002")
    assert [tuple(r) for r in top_k.top_k(rows, rows, k=5).orderBy("query_id").collect()] == [(7, 1, 50, 3), (50, 1, 7, 3)]
    assert top_k.top_k(rows.limit(0), rows.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 540)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 500 for k in range(500, 540)}
