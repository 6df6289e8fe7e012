"""Histories and dimensions kept run by run, against working everything out again. All captures are made up."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from conftest import same_bag
from pyspark.sql import functions as F

from capstan.operators import history, marts, spans
from capstan.operators.dedup import latest_capture_per_posting
from capstan.operators.market import live_postings_by_run
from capstan.plans.dimensions import KeptCategoryMart, KeptDimensions
from capstan.plans.history import CorrectedHistory
from capstan.schemas import HISTORY_SCHEMA, MODEL_COLUMNS
from capstan.sources.tables import TableStore, workspace

RUNS = [datetime(2027, 1, day, 6) for day in range(1, 8)]


@pytest.fixture(scope="module")
def typed(spark):
    """Typed captures of a few postings over seven runs; some runs hold a posting twice, some ids are NULL."""
    rng = random.Random(11)
    rows = []
    for run in RUNS:
        for posting in [*rng.sample(range(12), 8), *rng.sample(range(12), 2), None]:
            company, category = rng.choice(["a", "A", "b", None]), rng.choice(["x", "y", None])
            salary = rng.choice([None, 10.0, 20.5, 30.0])
            rows.append((None if posting is None else str(posting), f"t{rng.randint(0, 2)}", company, None, salary, 10.0, rng.choice("pq"), None, category, None, run))
    return spark.createDataFrame(rows, HISTORY_SCHEMA[: len(MODEL_COLUMNS)])


@pytest.mark.parametrize("seed", range(3))
def test_runs_in_any_order_give_the_history_of_time_order(spark, typed, seed):
    order = random.Random(seed).sample(RUNS, len(RUNS))
    kept = CorrectedHistory(TableStore(spark, workspace(spark, "tests-late")))
    rows = lambda df: {r.scd_id: tuple(r) for r in df.collect()}
    before = {}
    for number, run in enumerate([*order, order[0]]):
        arrived = typed.where(F.col("loaded_at").isin(order[: number + 1]))
        kept.correct(number, typed.where(F.col("loaded_at") == run), arrived)
        if number not in (2, len(order) - 1, len(order)):
            continue
        after = rows(kept.read())
        assert after == rows(history.scd2_history(arrived))
        if number == len(order):  # the first run once more
            assert after == before and kept.corrections().where(F.col("batch") == number).isEmpty()
        before = after
    added = kept.corrections().groupBy("scd_id").agg(F.sum(F.when(F.col("change") == "added", 1).when(F.col("change") == "removed", -1).otherwise(0)).alias("n"))
    assert {r.scd_id for r in added.where("n = 1").collect()} == set(before)


def test_dimensions_after_every_run_equal_those_of_the_whole_log(spark, typed):
    root = workspace(spark, "tests-dimensions")
    for upto in (2, 3, len(RUNS)):
        KeptDimensions(spark, root).update(typed.where(F.col("loaded_at") <= RUNS[upto - 1]))
    kept = KeptDimensions(spark, root)
    latest = latest_capture_per_posting(typed)
    for dimension, whole in (("company", marts.dim_companies(latest)), ("category", marts.dim_categories(latest))):
        same_bag(kept.read(dimension).drop("loaded_at", "dimension").collect(), [tuple(r) for r in whole.collect()])

    changes = {(r.loaded_at, r.dimension, r.name): tuple(r)[3:] for r in kept.changes().collect()}
    held = lambda rows, side, other: {name: sorted(((r.posting_id, r[other], r.salary_min, r.salary_max) for r in rows if r[side] == name), key=repr) for name in {r[side] for r in rows} - {None}}
    before, want = [], set()
    for run in RUNS:
        now = latest_capture_per_posting(typed.where(F.col("loaded_at") <= run)).collect()
        for side, other in (("company", "category"), ("category", "company")):
            old, new = held(before, side, other), held(now, side, other)
            for name in old.keys() | new.keys():
                if old.get(name) != new.get(name):
                    want.add((run, side, name))
                    under = new.get(name, [])
                    assert changes[run, side, name][:2] == (len(under), len({row[1] for row in under} - {None}))
        before = now
    assert set(changes) == want
    kept.update(typed)
    assert kept.changes().count() == len(want)


def test_category_mart_after_every_run_equals_that_of_the_whole_log(spark, typed):
    root = workspace(spark, "tests-category-mart")
    for upto in (1, 4, len(RUNS)):
        KeptCategoryMart(spark, root).update(typed.where(F.col("loaded_at") <= RUNS[upto - 1]))
    kept = KeptCategoryMart(spark, root)
    shown, rows = {}, {(r.loaded_at, r.category): tuple(r)[1:] for r in kept.changes().collect()}
    held, want = {}, set()
    for run in RUNS:
        paid = marts.enrich_postings(marts.current_postings(history.scd2_history(typed.where(F.col("loaded_at") <= run))))
        shown |= {category: row for (at, category), row in rows.items() if at == run}
        same_bag([row for row in shown.values() if row[1]], [tuple(r) for r in marts.agg_postings_by_category(paid).collect()])
        now = {}
        for r in paid.collect():
            now.setdefault(r.category, set()).add((r.posting_id, r.company, r.salary_min, r.salary_max))
        want |= {(run, category) for category in now.keys() | held.keys() if now.get(category) != held.get(category)}
        held = now
    assert set(rows) == want and None in held
    same_bag(kept.read().collect(), [row for row in shown.values() if row[1]])
    kept.update(typed)
    assert kept.changes().count() == len(want)


def test_groups_of_runs_make_up_every_span(spark):
    for runs in (1, 2, 7, 8, 9):
        top = spans.levels(runs)
        pairs = spark.range(runs).select(F.col("id").cast("int").alias("a")).select("a", F.explode(F.sequence(F.col("a") + 1, F.lit(2**top))).alias("b"))
        found = pairs.select("a", "b", F.inline(spans.groups_of_span(F.col("a"), F.col("b"), top))).collect()
        covered = {}
        for r in found:
            covered.setdefault((r.a, r.b), []).extend(range(r.group * 2**r.level, (r.group + 1) * 2**r.level))
        assert all(sorted(runs) == list(range(a, b)) for (a, b), runs in covered.items()) and len(covered) == pairs.count()


def test_huge_and_tiny_salaries_leave_other_averages_alone(spark, typed):
    paid = lambda posting, run, salary: (posting, "t", "a", None, salary, salary, "p", None, "x", None, run)
    rows = [paid("1", RUNS[0], 1e25), paid("2", RUNS[0], 10.0), paid("2", RUNS[3], 10.0), paid("3", RUNS[4], 1e-9), paid("4", RUNS[5], float("inf"))]
    found = live_postings_by_run(spark.createDataFrame(rows, typed.schema)).collect()
    assert {r.loaded_at: (r.live_postings, r.avg_salary) for r in found} == {RUNS[0]: (2, (1e25 + 10) / 2), RUNS[3]: (1, 10.0), RUNS[4]: (1, 1e-9), RUNS[5]: (1, float("inf"))}
    assert live_postings_by_run(typed.limit(0)).count() == 0
