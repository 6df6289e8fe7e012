"""Daily runs end as if each had been worked out from the whole log, wherever they were stopped."""

from __future__ import annotations

import glob
import json
from datetime import datetime

import pytest
from conftest import same_bag
from pyspark.sql import functions as F

from capstan.operators import history, marts
from capstan.operators.staging import typed_captures
from capstan.plans import daily as daily_plans
from capstan.plans.daily import MART, DailyRuns
from capstan.plans.history import snapshot_source
from capstan.schemas import LANDED_PAGES_SCHEMA, RAW_SCHEMA, STORED_HISTORY_SCHEMA
from capstan.sources.pages import flatten_postings, raw_rows
from capstan.sources.tables import TableStore, read_input, workspace


def tables(spark, folder):
    return [read_input(spark, folder, name) for name in ("raw_postings", "staged_postings", "posting_history")]


def test_runs_stopped_midway_report_what_the_whole_log_gives(spark, sf0001):
    raw, staged, stored = tables(spark, sf0001)
    landed = read_input(spark, sf0001, "landed_pages")
    runs = sorted(r[0] for r in landed.select("loaded_at").distinct().collect())[:4]
    landed = landed.where(F.col("loaded_at").isin(runs))

    kept = TableStore(spark, workspace(spark, "tests-daily-whole"))
    want, log, versions = [], raw.unionByName(staged), history.typed_history(stored)
    for run in runs:
        found = raw_rows(flatten_postings(landed.where(F.col("loaded_at") == run)))
        if found.isEmpty():
            continue
        log = log.unionByName(found)
        versions = kept.publish_and_read("history", history.scd2_snapshot_step(versions, snapshot_source(log), run))
        mart = marts.agg_postings_by_category(marts.enrich_postings(marts.current_postings(versions)))
        want += [(run, *row) for row in mart.collect()]

    root = workspace(spark, "tests-daily")
    assert DailyRuns(spark, root, raw, staged, stored).run(landed, most=1).select("loaded_at").distinct().count() == 1
    stopped = DailyRuns(spark, root, raw, staged, stored)
    stopped.history.record = lambda *_: 1 / 0  # stops just before the run would count as loaded
    try:
        stopped.run(landed)
    except ZeroDivisionError:
        pass
    for _ in range(2):
        daily = DailyRuns(spark, root, raw, staged, stored)
        same_bag(daily.run(landed).collect(), want)
    same_bag(daily.raw().collect(), [tuple(r) for r in log.collect()])
    same_bag(daily.history.history(daily.history.last_step()).collect(), [tuple(r) for r in versions.collect()])


def test_late_and_empty_runs(spark):
    """Made-up pages: the second run holds nothing, and the first lands last."""
    page = lambda day, *ids: (
        datetime(2027, 1, day, 6), "a", 1, "ok", json.dumps({"results": [{"id": i, "salary_min": 1, "salary_max": 3} for i in ids], "pagecount": 1}),
    )
    land = lambda *found: spark.createDataFrame(found, LANDED_PAGES_SCHEMA)
    none = [spark.createDataFrame([], s) for s in (RAW_SCHEMA, RAW_SCHEMA, STORED_HISTORY_SCHEMA)]
    daily = DailyRuns(spark, workspace(spark, "tests-daily-late"), *none)
    assert daily.run(land(page(2))).count() == 0
    pages = [page(2), page(3, "x")]
    assert [r.posting_count for r in daily.run(land(*pages)).collect()] == [1]
    pages.append(page(1, "y"))
    assert daily.run(land(*pages)).count() == 1
    pages.append(page(4, "x", "z"))
    counts = {r.loaded_at.day: r.posting_count for r in daily.run(land(*pages)).collect()}
    assert counts == {3: 1, 4: 3}
    assert typed_captures(daily.raw()).count() == 4


def test_runs_without_postings_are_audited(spark):
    """Made-up pages: all pages of the first and the last run failed."""
    page = lambda day, status, body: (datetime(2027, 1, day, 6), "a", 1, status, body)
    landed = [page(1, "error", None), page(2, "ok", json.dumps({"results": [{"id": "x", "salary_min": 1, "salary_max": 3}], "pagecount": 1})), page(3, "error", None)]
    none = [spark.createDataFrame([], s) for s in (RAW_SCHEMA, RAW_SCHEMA, STORED_HISTORY_SCHEMA)]
    daily = DailyRuns(spark, workspace(spark, "tests-daily-audit"), *none)
    for _ in range(2):
        reports = daily.run(spark.createDataFrame(landed, LANDED_PAGES_SCHEMA))
        assert [r.loaded_at.day for r in reports.collect()] == [2]
        audits = daily.audits().collect()
        assert sorted((r.loaded_at, r.term, r.pages_failed, r.postings) for r in audits) == [
            (datetime(2027, 1, 1, 6), "a", 1, 0), (datetime(2027, 1, 2, 6), "a", 0, 1), (datetime(2027, 1, 3, 6), "a", 1, 0),
        ]


def test_only_the_last_versions_stay(spark):
    """Made-up pages of four runs; the third is stopped after it was published, and repeated."""
    page = lambda day: (datetime(2027, 1, day, 6), "a", 1, "ok", json.dumps({"results": [{"id": str(k), "salary_min": k, "salary_max": k} for k in range(day)], "pagecount": 1}))
    landed = spark.createDataFrame([page(day) for day in range(1, 5)], LANDED_PAGES_SCHEMA)
    none = [spark.createDataFrame([], s) for s in (RAW_SCHEMA, RAW_SCHEMA, STORED_HISTORY_SCHEMA)]
    daily = DailyRuns(spark, workspace(spark, "tests-daily-keep"), *none, keep=2)
    daily.run(landed, most=2)
    reader = daily.store.read_version(MART, daily.store.all_versions()[MART][0], daily.reports().drop("loaded_at").schema)
    record = daily.history.record
    daily.history.record = lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        daily.run(landed)
    daily.history.record = record
    daily.run(landed, most=1)
    assert [r.posting_count for r in reader.collect()] == [2]  # a version that is still kept reads on
    daily.run(landed)
    assert {r.loaded_at.day: r.posting_count for r in daily.kept_reports().collect()} == {3: 3, 4: 4}
    assert {r.loaded_at.day: r.posting_count for r in daily.reports().collect()} == {1: 1, 2: 2, 3: 3, 4: 4}
    for name, versions in daily.store.all_versions().items():
        assert len(versions) == 2 == len(glob.glob(f"{daily.store.path(name)}/v-*")), name
    assert daily.raw().count() == 10 and daily.history.history(4).count() == 4
    assert not glob.glob(f"{daily.store.root}/parsed_pages/seq=*")
    assert not glob.glob(f"{daily.store.root}/recaptured/seq=*") and not glob.glob(f"{daily.store.root}/landed_postings")


def test_a_run_works_out_only_the_postings_it_captured(spark, monkeypatch):
    """Made-up pages: of 50 postings, two of them without an id, the second run captures one of each kind."""
    page = lambda day, found: (datetime(2027, 1, day, 6), "a", 1, "ok", json.dumps({"results": [{"id": i, "title": f"{i} {day}", "salary_min": pay, "salary_max": pay} for i, pay in found], "pagecount": 1}))
    first = [*((str(k), 10) for k in range(48)), (None, 1), (None, 2)]
    landed = spark.createDataFrame([page(1, first), page(2, [("7", 59), (None, 3)]), page(3, [("7", 59)])], LANDED_PAGES_SCHEMA)
    none = [spark.createDataFrame([], s) for s in (RAW_SCHEMA, RAW_SCHEMA, STORED_HISTORY_SCHEMA)]
    compared, pick = [], daily_plans.latest_capture_per_posting
    monkeypatch.setattr(daily_plans, "latest_capture_per_posting", lambda df: compared.append(df.count()) or pick(df))
    daily = DailyRuns(spark, workspace(spark, "tests-daily-few"), *none)
    reports = daily.run(landed).collect()
    assert compared == [50, 4, 2]
    assert sorted((r.loaded_at.day, r.posting_count, r.avg_salary) for r in reports) == [(1, 48, 10.0), (2, 48, 11.0), (3, 48, 11.0)]
    latest = daily.store.read_published(daily_plans.LATEST, typed_captures(daily.raw()).schema)
    titles = {r.posting_id: r.title for r in latest.collect()}
    assert latest.count() == len(titles) == 49
    assert (titles["7"], titles["8"], titles[None]) == ("7 3", "8 1", "None 2")
