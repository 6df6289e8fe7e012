"""Type 2 history: a hand-checkable fixture, snapshot laws, the replay and its resume.

The captures below are made up for the tests; each row exercises one rule.
"""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from capstan.operators import history, marts, metrics
from capstan.operators.dedup import latest_capture_per_posting
from capstan.operators.merge import insert_new
from capstan.operators.staging import typed_captures
from capstan.plans.history import HistoryReplay, StoredHistory
from capstan.schemas import RAW_SCHEMA
from capstan.sources.tables import workspace

R1, R2, R3 = datetime(2026, 1, 1), datetime(2026, 1, 2), datetime(2026, 1, 3)
DESC = "Same description"


def capture(pid, run, title, company, category, lo, hi, created="2026-01-01T00:00:00Z"):
    return (pid, title, company, "Boston, MA", lo, hi, DESC, created, category, f"https://example.com/{pid}", run)


EDGE = [
    capture("a", R1, "T1", "Acme", "IT", 90000.0, 110001.0),
    capture("b", R1, "T2", "Acme", "IT", 100000.0, 119999.0),
    capture("b", R2, "T2", "Acme", "IT", 100000.0, 120000.0),
    capture("c", R1, "T3", "Beta", None, 130000.0, 150000.0),
    capture("c", R2, "T3x", "Beta", None, 130000.0, 150000.0),
    capture("d", R1, "T4", None, "IT", None, 80000.0),
    capture("d", R1, "T4", None, "IT", None, 80000.0),
    capture("e", R1, "T5", "Beta", "Ops", 50000.0, 60000.0),
    capture("e", R2, "T5", "Beta", "Ops", None, 60000.0),
    capture("e", R3, "T5", "Beta", "Ops", 50000.0, 60000.0),
]


@pytest.fixture
def edge(spark):
    return spark.createDataFrame(EDGE, RAW_SCHEMA)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_edge_fixture_history_marts_and_metrics(spark, edge):
    typed = typed_captures(edge)
    hist = history.scd2_history(typed)
    assert hist.count() == 8
    fact = marts.enrich_postings(marts.current_postings(hist))
    assert rows(fact, "posting_id", "salary_midpoint", "title") == [
        ("a", 100001.0, "T1"),
        ("b", 110000.0, "T2"),
        ("c", 140000.0, "T3"),
        ("e", 55000.0, "T5"),
    ]
    latest = latest_capture_per_posting(typed)
    assert rows(marts.dim_companies(latest), "*") == [
        ("Acme", 2, 1, 115001.0, 95000.0),
        ("Beta", 2, 1, 105000.0, 90000.0),
    ]
    assert rows(marts.dim_categories(latest), "*") == [
        ("IT", 3, 1, 103334.0, 95000.0),
        ("Ops", 1, 1, 60000.0, 50000.0),
    ]
    agg = {r.category: tuple(r)[1:] for r in marts.agg_postings_by_category(fact).collect()}
    assert agg == {
        "IT": (2, 1, 105001.0, 90000.0, 120000.0, 20001.0),
        "Ops": (1, 1, 55000.0, 50000.0, 60000.0, 10000.0),
        None: (1, 1, 140000.0, 130000.0, 150000.0, 20000.0),
    }
    m = metrics.query_metrics(fact).first()
    assert (m.active_postings, m.avg_salary) == (4, 101250.125)
    by_cat = {r.category: r.avg_salary for r in metrics.query_metrics(fact, group_by=["category"]).collect()}
    assert by_cat["IT"] == 105000.25


def test_history_is_well_formed(spark, edge):
    hist = history.scd2_history(typed_captures(edge))
    assert history.integrity_issues(hist).count() == 0


def test_snapshot_of_an_unchanged_source_is_a_no_op(spark, edge):
    typed = typed_captures(edge)
    hist = history.scd2_history(typed)
    source = latest_capture_per_posting(typed).where(F.col("posting_id").isNotNull())
    stepped = history.scd2_snapshot_step(hist, source, datetime(2026, 1, 4))
    assert rows(stepped, "*") == rows(hist, "*")


def test_snapshot_closes_changed_and_opens_new_keys(spark, edge):
    typed = typed_captures(edge)
    hist = history.scd2_history(typed)
    t = datetime(2026, 1, 5)
    changed = capture("a", t, "T1", "Acme", "IT", 91000.0, 110001.0)
    new = capture("f", t, "T6", "Gamma", "IT", 1.0, 2.0)
    untracked = capture("b", t, "Other title", "Acme", "IT", 100000.0, 120000.0)
    source = latest_capture_per_posting(typed_captures(spark.createDataFrame([changed, new, untracked], RAW_SCHEMA)))
    stepped = history.scd2_snapshot_step(hist, source, t)
    assert stepped.count() == hist.count() + 2
    a = rows(stepped.where("posting_id = 'a'"), "valid_from", "valid_to", "salary_min")
    assert a == [(R1, t, 90000.0), (t, None, 91000.0)]
    b_open = stepped.where("posting_id = 'b' AND valid_to IS NULL").first()
    assert b_open.title == "T2"
    assert history.integrity_issues(stepped).count() == 0


def test_snapshots_never_rewrite_closed_versions(spark, edge):
    """Three snapshots into a lasting history: earlier files stay as they are, and the rows are right."""
    root = workspace(spark, "tests-snapshots")
    base = history.scd2_history(typed_captures(edge.where(F.col("loaded_at") == R1)))
    stored = StoredHistory(spark, root, base)
    want, files = base, {}
    for t, salary in ((datetime(2026, 1, 5), 1.0), (datetime(2026, 1, 6), 2.0), (datetime(2026, 1, 7), 2.0)):
        source = typed_captures(spark.createDataFrame([capture("a", t, "T1", "Acme", "IT", salary, 9.0)], RAW_SCHEMA))
        got = StoredHistory(spark, root, base).snapshot(source, t)
        want = history.scd2_snapshot_step(want, source, t)
        assert rows(got, "*") == rows(want, "*")
        now = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/steps/*/open=false/*.parquet")}
        assert files.items() <= now.items()
        files = now
    assert files
    assert stored.last_step() == 2  # the third source changed nothing


def test_snapshots_write_only_what_changes(spark, edge):
    """Of 50 open postings each snapshot changes one; every third snapshot writes them all."""
    salaries = [1.0] * 50
    log = lambda t: typed_captures(spark.createDataFrame([capture(str(k), t, "T", "Acme", "IT", s, 9.0) for k, s in enumerate(salaries)], RAW_SCHEMA))
    want = history.scd2_history(log(R1))
    stored = StoredHistory(spark, workspace(spark, "tests-changes"), want)
    stored.WHOLE_EVERY = 3
    written = []
    for seq in range(1, 6):
        t = datetime(2026, 2, seq)
        salaries[seq // 2] += 1
        want = history.scd2_snapshot_step(want, log(t), t)
        assert rows(stored.snapshot(log(t), t), "*") == rows(want, "*")
        written.append(spark.read.parquet(f"{stored.root}/steps/seq={seq}").count())
    assert written == [2, 2, 51, 2, 2]


def test_replay_equals_one_pass_and_resumes_after_a_stop(spark, edge):
    one_pass = rows(history.scd2_history(typed_captures(edge)), "*")
    root = workspace(spark, "tests-replay")
    first = HistoryReplay(spark, root)
    first.run(edge, stop_after=1)
    assert first.last_step() == 1
    resumed = HistoryReplay(spark, root)
    assert rows(resumed.run(edge), "*") == one_pass
    assert resumed.last_step() == 3


def test_insert_only_merge_is_idempotent_for_known_ids(spark, edge):
    target = spark.createDataFrame([capture("a", R1, "T1", "Acme", "IT", 1.0, 2.0)], RAW_SCHEMA)
    batch = edge.unionByName(spark.createDataFrame([capture(None, R2, "x", None, None, None, None)], RAW_SCHEMA))
    inserted = insert_new(batch, target)
    ids = sorted((r.posting_id or "", r.loaded_at) for r in inserted.collect())
    # a is known; every other id goes in for its first run only, with all its copies
    assert ids == [("", R2), ("b", R1), ("c", R1), ("d", R1), ("d", R1), ("e", R1)]
    again = insert_new(batch, target.unionByName(inserted))
    assert [r.posting_id for r in again.collect()] == [None]
