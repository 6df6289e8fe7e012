"""Loading laws: stopped loads add nothing twice, staging empties after a merge, ensure is idempotent."""

from __future__ import annotations

import pytest
from conftest import same_bag
from pyspark.sql import functions as F

from capstan.operators.merge import insert_new, insert_new_single_batch
from capstan.plans import models
from capstan.plans.ingest import RawLog, RepeatableLoads, merge_staging
from capstan.schemas import RAW_SCHEMA
from capstan.sources.pages import flatten_postings, raw_rows
from capstan.sources.tables import TableStore, read_input, workspace


def _store(spark, name):
    return TableStore(spark, workspace(spark, f"tests-{name}"))


class Stopped(RuntimeError):
    """Raised in place of a load that was stopped."""


@pytest.mark.parametrize("mode", ["append", "insert_new"])
def test_loads_stopped_at_any_write_add_every_capture_once(spark, sf0001, mode):
    landed, raw, staged = (read_input(spark, sf0001, name) for name in ("landed_pages", "raw_postings", "staged_postings"))
    runs = sorted(r[0] for r in landed.select("loaded_at").distinct().collect())[:3]
    root, want, known = workspace(spark, "tests-loads"), [], raw
    for run in runs:
        pages = landed.where(F.col("loaded_at") == run)
        rows = raw_rows(flatten_postings(pages))
        if not want and not rows.isEmpty():  # the first load with postings takes what was staged before
            rows = staged.unionByName(rows)
        added = insert_new(rows, known) if mode == "insert_new" else rows
        want += [tuple(r) for r in added.collect()]
        known = known.unionByName(added)
        for stop in ("staging", "raw_postings", None, None):
            def after(table, stop=stop):
                if table == stop:
                    raise Stopped

            try:
                loads = RepeatableLoads(spark, root, raw, staged, mode)
                if loads.load(pages, after):
                    assert loads.staging().isEmpty()
            except Stopped:
                pass
    same_bag(RepeatableLoads(spark, root, raw, staged, mode).added().collect(), want)


def test_a_load_audits_what_it_adds(spark, sf001):
    landed = read_input(spark, sf001, "landed_pages")
    loads = RepeatableLoads(spark, workspace(spark, "tests-append"), read_input(spark, sf001, "raw_postings"))
    assert loads.load(landed) and not loads.load(landed)
    audit = spark.read.parquet(loads.store.path("load_audit"))
    assert loads.added().count() == audit.agg(F.sum("postings")).first()[0]


def test_merge_empties_staging_and_reports_raw_size(spark, sf001):
    raw = RawLog(read_input(spark, sf001, "raw_postings"), _store(spark, "merge"))
    raw.store.ensure("staging", RAW_SCHEMA)
    staged = read_input(spark, sf001, "staged_postings")
    raw.store.append("staging", staged)
    report = merge_staging(raw.store, raw, "insert_new")
    assert raw.store.read("staging", RAW_SCHEMA).count() == 0
    assert report.raw_rows_after == read_input(spark, sf001, "raw_postings").count() + report.inserted.count()


def test_ensure_leaves_existing_rows_alone(spark, sf001):
    store = _store(spark, "ensure")
    store.ensure("raw", RAW_SCHEMA)
    assert store.read("raw", RAW_SCHEMA).count() == 0
    store.append("raw", read_input(spark, sf001, "staged_postings"))
    store.ensure("raw", RAW_SCHEMA)
    assert store.read("raw", RAW_SCHEMA).count() == read_input(spark, sf001, "staged_postings").count()


def test_failing_rows_of_not_null_checks_match_their_counts(spark, odd):
    from capstan.operators import quality
    from capstan.plans.models import not_null_checks

    checks = not_null_checks(spark, odd)
    counts = {(r.relation, r.column_name): r.failing_rows for r in quality.check_not_null(checks).collect()}
    rows = quality.failing_rows(checks).groupBy("relation", "column_name").count().collect()
    written = {(r.relation, r.column_name): r["count"] for r in rows}
    assert written == {k: v for k, v in counts.items() if v > 0}


def test_rows_without_an_id_are_spread_over_tasks(spark):
    rows = spark.range(2000).select(F.lit(None).cast("string").alias("posting_id"), F.col("id").alias("n"), F.current_date().alias("loaded_at"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for merge in (insert_new, insert_new_single_batch):
            got = merge(rows, rows.where("n < 0"))
            assert got.count() == 2000
            assert got.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old[0])
        spark.conf.set("spark.sql.adaptive.enabled", old[1])


def test_a_second_publication_replaces_the_first_and_feeds_the_chart(spark, sf0001):
    root = workspace(spark, "tests-lasting")
    first = models.fct_postings(spark, sf0001, root).count()
    assert models.fct_postings(spark, sf0001, root).count() == first
    store = TableStore(spark, f"{root}/published")
    assert store.read_published("fct_postings", models.enriched(spark, sf0001).schema).count() == first
    models.agg_postings_by_category(spark, sf0001, root)
    chart = models.category_chart_series(spark, sf0001, root).collect()
    assert chart == models.category_chart_series(spark, sf0001).collect()
