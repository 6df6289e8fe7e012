"""History and insert-only loading against plain Python loops on random capture logs.

The captures are made up: a few hundred postings over six runs, with random salary and
description changes, NULLs, NaN salaries, repeated rows and NULL ids.
"""

from __future__ import annotations

import hashlib
import math
import random
from datetime import datetime, timedelta

from capstan.operators.history import scd2_history
from capstan.operators.merge import insert_new
from capstan.operators.staging import typed_captures
from capstan.schemas import RAW_SCHEMA

RUNS = [datetime(2026, 3, 1, 6, 0, 0) + timedelta(days=d, seconds=17 * d) for d in range(6)]


def random_log(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        pid = None if i % 97 == 0 else f"{4100000000 + i}"
        lo, hi, desc = 50000.0 + i, 90000.0 + i, f"desc {i}"
        for run in RUNS:
            if rng.random() < 0.3:
                continue
            r = rng.random()
            if r < 0.1:
                lo = None
            elif r < 0.15:
                lo = float("nan")
            elif r < 0.3:
                lo = 50000.0 + i + rng.choice([0, 1000])
            if rng.random() < 0.1:
                desc = rng.choice([f"desc {i}", f"desc {i} updated", None])
            title = rng.choice(["Data Engineer", "data engineer ", None])
            row = (pid, title, "Acme", "Boston, MA", lo, hi, desc, "2026-01-01", "IT", "u", run)
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
    return rows


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def expected_history(rows: list[tuple]) -> set[tuple]:
    """Snapshot after every run: per id the tie-break winner, versions on tracked changes."""

    def key(r):
        # NaN counts as NULL once typed; ties broken by the other columns, NULL last
        lo = None if isinstance(r[4], float) and math.isnan(r[4]) else r[4]
        cols = (r[1], r[2], r[3], r[5], lo, r[6], r[7], r[8], r[9])
        return tuple((v is None, v if v is not None else 0) for v in cols)

    by_id: dict[str, dict[datetime, tuple]] = {}
    for r in rows:
        if r[0] is None:
            continue
        runs = by_id.setdefault(r[0], {})
        if r[10] not in runs or key(r) < key(runs[r[10]]):
            runs[r[10]] = r
    out = set()
    for pid, runs in by_id.items():
        versions = []
        for run in sorted(runs):
            r = runs[run]
            lo = None if isinstance(r[4], float) and math.isnan(r[4]) else r[4]
            tracked = (lo, r[5], r[6])
            if not versions or versions[-1][1] != tracked:
                versions.append((run, tracked))
        for n, (start, tracked) in enumerate(versions):
            end = versions[n + 1][0] if n + 1 < len(versions) else None
            sid = hashlib.md5(f"{pid}|{start:%Y-%m-%d %H:%M:%S.%f}".encode()).hexdigest()
            out.add((pid, start, end, tracked, sid))
    return out


def test_one_pass_history_equals_snapshot_loop(spark):
    rows = random_log(7)
    hist = scd2_history(typed_captures(spark.createDataFrame(rows, RAW_SCHEMA))).collect()
    got = {(r.posting_id, r.valid_from, r.valid_to, (r.salary_min, r.salary_max, r.description), r.scd_id) for r in hist}
    assert got == expected_history(rows)


def test_insert_only_load_equals_run_by_run_merge(spark):
    rows = random_log(11)
    target_rows = [r for r in rows if r[10] == RUNS[0]]
    batch_rows = [r for r in rows if r[10] != RUNS[0]]
    known = {r[0] for r in target_rows if r[0] is not None}
    want = []
    for run in RUNS[1:]:
        this_run = [r for r in batch_rows if r[10] == run]
        inserted = [r for r in this_run if r[0] is None or r[0] not in known]
        want += inserted
        known |= {r[0] for r in inserted if r[0] is not None}
    got = insert_new(spark.createDataFrame(batch_rows, RAW_SCHEMA), spark.createDataFrame(target_rows, RAW_SCHEMA))

    def canon(rs):
        return sorted(repr(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)) for r in rs)

    assert canon(tuple(r) for r in got.collect()) == canon(want)


def test_results_do_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F

    from capstan.operators.dedup import latest_capture_per_posting

    rows = random_log(23)
    base = spark.createDataFrame(rows, RAW_SCHEMA)
    shuffled = base.repartition(13, F.rand(5)).sortWithinPartitions(F.rand(9))

    def canon(df):
        return sorted(repr(tuple(r)) for r in df.collect())

    typed, typed_shuffled = typed_captures(base), typed_captures(shuffled)
    assert canon(latest_capture_per_posting(typed)) == canon(latest_capture_per_posting(typed_shuffled))
    assert canon(scd2_history(typed)) == canon(scd2_history(typed_shuffled))
