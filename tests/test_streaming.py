"""Streams fed in several batches, with late rows, end where the batch jobs end."""

from __future__ import annotations

import glob
import json
import os
import random
from datetime import datetime

import pytest
from conftest import duck, same_bag
from pyspark.sql import functions as F

from capstan.operators.dedup import latest_capture_per_posting
from capstan.operators.merge import insert_new
from capstan.plans import ingest_sql as isql
from capstan.plans import models_sql as msql
from capstan.plans import streams as jobs_of
from capstan.schemas import LANDED_PAGES_SCHEMA, RAW_SCHEMA
from capstan.sources.pages import flatten_postings, raw_rows
from capstan.sources.layers import LayeredTable
from capstan.sources.tables import TableStore, read_input, workspace
from capstan.streaming import captures as streams
from capstan.streaming.ingest import IncrementalIngest


@pytest.fixture
def landing(spark, sf001):
    """The sf0.01 capture log as five files; the last holds rows of the earliest runs (late rows)."""
    root = workspace(spark, "tests-stream")
    raw = read_input(spark, sf001, "raw_postings")
    runs = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    cut = runs[len(runs) // 4]
    late = raw.where(F.col("loaded_at") < cut).where(F.length("description") % 3 == 0)
    on_time = raw.exceptAll(late)
    for i, bounds in enumerate(zip([runs[0]] + runs[20::20], runs[20::20] + [None], strict=False)):
        lo, hi = bounds
        part = on_time.where(F.col("loaded_at") >= lo)
        if hi is not None:
            part = part.where(F.col("loaded_at") < hi)
        part.coalesce(1).write.parquet(f"{root}/raw/part-{i:02d}")
    late.coalesce(1).write.parquet(f"{root}/raw/part-99")
    return root


def test_latest_postings_stream_matches_batch(spark, sf001, landing):
    store = TableStore(spark, f"{landing}/latest")
    got = streams.keep_latest_postings(
        spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/raw/*"),
        store,
        f"{landing}/latest/_checkpoint",
    )
    same_bag(got.collect(), duck(sf001, msql.LATEST_CAPTURE_PER_POSTING))


def size(folder: str) -> int:
    return sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True))


def test_a_day_writes_about_its_own_size_and_compaction_loses_nothing(spark, sf001):
    """All days but one arrive first, then that day; a stop before the new base is published leaves the table as it was."""
    root = workspace(spark, "tests-layers")
    raw = read_input(spark, sf001, "raw_postings")
    day = raw.select(F.max("loaded_at")).first()[0]
    source = lambda: spark.readStream.schema(RAW_SCHEMA).parquet(f"{root}/raw")
    for part in (raw.where(F.col("loaded_at") < day), raw.where(F.col("loaded_at") == day)):
        part.coalesce(2).write.mode("append").parquet(f"{root}/raw")
        for keep, name in ((streams.keep_latest_postings, "latest_postings"), (streams.keep_history, "posting_history")):
            keep(source(), TableStore(spark, f"{root}/{name}"), f"{root}/{name}/_checkpoint")
    for name in ("latest_postings", "posting_history"):
        first, second = (size(f"{root}/{name}/{name}/layers/batch={k}") for k in (0, 1))
        assert 0 < second < first / 2

    table = LayeredTable(TableStore(spark, f"{root}/latest_postings"), "latest_postings", streams._MODEL_SCHEMA, latest_capture_per_posting)
    want = duck(sf001, msql.LATEST_CAPTURE_PER_POSTING)
    stopped = TableStore(spark, table.store.root)
    stopped.mark_published = lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        LayeredTable(stopped, table.name, table.schema, table.merge).compact()
    same_bag(table.read().collect(), want)
    assert table.compact() and not table.compact() and table.waiting() == []
    same_bag(table.read().collect(), want)


def test_history_and_run_counts_streams_match_batch(spark, sf001, landing):
    source = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/raw/*")
    store = TableStore(spark, f"{landing}/history")
    hist = streams.keep_history(source, store, f"{landing}/history/_checkpoint")
    same_bag(hist.collect(), duck(sf001, msql.SCD2_HISTORY_FROM_CAPTURES))
    # a restart from the same checkpoint finds nothing new and changes nothing
    again = streams.keep_history(source, store, f"{landing}/history/_checkpoint")
    same_bag(again.collect(), duck(sf001, msql.SCD2_HISTORY_FROM_CAPTURES))
    counts_store = TableStore(spark, f"{landing}/counts")
    counts = streams.keep_captures_per_run(source, counts_store, f"{landing}/counts/_checkpoint")
    same_bag(counts.collect(), duck(sf001, msql.CAPTURES_PER_RUN))


def test_incremental_ingest_over_several_deliveries(spark, sf001):
    root = workspace(spark, "tests-ingest")
    pages = read_input(spark, sf001, "landed_pages")
    runs = sorted(r[0] for r in pages.select("loaded_at").distinct().collect())
    for i, run in enumerate(runs):
        pages.where(F.col("loaded_at") == run).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    loader = IncrementalIngest(spark, f"{root}/loader", read_input(spark, sf001, "raw_postings"))
    got = loader.run(f"{root}/landing", max_files_per_trigger=2)
    same_bag(got.collect(), duck(sf001, isql.INGEST_PAGES_INSERT_NEW))
    audit = loader.audit().groupBy("loaded_at", "term").agg(F.max("pages_failed").alias("failed"))
    assert audit.where("failed > 0").count() > 0
    assert loader.run(f"{root}/landing").count() == got.count()


def test_late_pages_load_what_the_whole_load_would(spark, sf001):
    """Pages arrive one file at a time in random order; ids are shared by terms and runs."""
    rng = random.Random(17)
    runs = [datetime(2027, 1, day, 6) for day in (3, 4, 5)]
    pages = []
    for run in runs:
        for term in ("a", "b"):
            for number in (1, 2, 3):
                found = [{"id": str(rng.randint(1, 14))} for _ in range(3)] + [{"title": "no id"}]
                pages.append((run, term, number, "ok", json.dumps({"results": found, "pagecount": 3})))
    raw = spark.createDataFrame([("3",)], "posting_id string").select(
        *(F.col(f.name) if f.name == "posting_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields)
    )
    root = workspace(spark, "tests-late")
    rng.shuffle(pages)
    loader = IncrementalIngest(spark, f"{root}/loader", raw)
    for upto in (7, 12, 18):
        for row in pages[{7: 0, 12: 7, 18: 12}[upto] : upto]:
            spark.createDataFrame([row], LANDED_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        got = loader.run(f"{root}/landing", max_files_per_trigger=3)
        whole = insert_new(raw_rows(flatten_postings(spark.createDataFrame(pages[:upto], LANDED_PAGES_SCHEMA))), raw)
        same_bag(got.collect(), [tuple(r) for r in whole.collect()])


def test_stream_jobs_read_tables_of_several_files_and_go_on_where_they_stopped(spark, sf0001):
    root = workspace(spark, "tests-folders")
    for name in ("raw_postings", "landed_pages"):
        read_input(spark, sf0001, name).repartition(3).write.parquet(f"{root}/data/{name}.parquet")
    jobs = {
        jobs_of.stream_latest_postings: msql.LATEST_CAPTURE_PER_POSTING,
        jobs_of.stream_captures_per_run: msql.CAPTURES_PER_RUN,
        jobs_of.stream_scd2_history: msql.SCD2_HISTORY_FROM_CAPTURES,
        jobs_of.stream_load_audit: isql.LOAD_AUDIT,
        jobs_of.ingest_stream_available_now: isql.INGEST_PAGES_INSERT_NEW,
    }
    for job, sql in jobs.items():
        for _ in range(2):
            same_bag(job(spark, f"{root}/data", f"{root}/lasting").collect(), duck(sf0001, sql))


def test_load_audit_stream_counts_a_page_landed_twice_once(spark, sf001):
    root = workspace(spark, "tests-audit")
    pages = read_input(spark, sf001, "landed_pages")
    pages.write.parquet(f"{root}/pages/a")
    pages.limit(3).write.parquet(f"{root}/pages/b")
    source = spark.readStream.schema(LANDED_PAGES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/pages/*")
    got = streams.keep_load_audit(source, TableStore(spark, f"{root}/out"), f"{root}/out/_checkpoint")
    same_bag(got.collect(), duck(sf001, isql.LOAD_AUDIT))
