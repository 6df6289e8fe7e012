"""The pipeline's stages on small tables that the test writes. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the house and garden with old trees were quiet that morning while rain fell over fields near hills".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    prose = lambda: "\n".join(" ".join(rng.choices(WORDS, k=14)).capitalize() + "." for _ in range(6))
    rows = [(k, prose() if k % 4 else "BUY!! NOW!! " * 40, "en", f"s{k % 3}", 0) for k in range(160)]
    rows += [(900, rows[1][1], "en", "s1", 0), (901, None, None, None, None), (902, "", "en", "s0", 0)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(160)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert {r.doc_id for r in good.collect()} - {901, 902} == {k for k in range(160) if k % 4} | {900}
    named = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert {r.doc_id for r in named.collect()} == {*range(160), 900}
    single = corpus_pipeline.drop_near_duplicates(spark, good, folder)
    assert {r.doc_id for r in single.collect()} - {901, 902} == {k for k in range(160) if k % 4}
    assert all(frame.columns == docs.columns for frame in (good, named, single, corpus_pipeline.mix_sources(spark, single, folder)))


def test_run_gives_tokens(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r.n_tokens == len(r.token_ids) > 0 for r in rows)


def test_stages_accept_empty_tables(spark, folder):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
