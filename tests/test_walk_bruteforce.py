"""The set-based page walk against the loader's sequential walk on many random page sets.

Each (run, term) below is a made-up landing: random page numbers (with gaps and copies),
random failures and random page counts, including absent and zero counts.
"""

from __future__ import annotations

import json
import random
from datetime import datetime

from capstan.schemas import LANDED_PAGES_SCHEMA
from capstan.sources.pages import decode_pages, page_walk

RUN = datetime(2026, 6, 1, 6, 0, 0)


def sequential_walk(pages: dict[int, tuple[str, int | None]]) -> tuple[list[int], dict[int, str]]:
    """Request pages 1, 2, ... as the loader does; return pages read and why the others were not."""
    read, reasons = [], {}
    n, stop = 1, None
    while stop is None:
        if n not in pages:
            stop = "after_gap"
        elif pages[n][0] != "ok":
            stop = "after_failure"
        else:
            read.append(n)
            count = pages[n][1]
            if n >= (1 if count is None else count):
                stop = "after_last_page"
        n += 1
    for p, (status, _) in pages.items():
        if p in read:
            continue
        reasons[p] = status if status != "ok" else stop
    return read, reasons


def test_page_walk_equals_sequential_walk(spark):
    rng = random.Random(20260601)
    rows, expected = [], {}
    for case in range(400):
        term = f"term-{case}"
        numbers = sorted(rng.sample(range(1, 8), rng.randint(0, 6)))
        pages = {}
        for n in numbers:
            status = rng.choices(["ok", "timeout", "http_error"], [8, 1, 1])[0]
            count = rng.choice([None, 0, 1, 2, 3, 4, 5, 6, 7, 8])
            pages[n] = (status, count)
            doc = {"results": [{"id": f"{case}-{n}"}]}
            if count is not None:
                doc["pagecount"] = count
            body = json.dumps(doc) if status == "ok" else None
            rows.append((RUN, term, n, status, body))
            if rng.random() < 0.1:
                rows.append((RUN, term, n, status, body))
        read, reasons = sequential_walk(pages)
        expected[term] = (read, reasons)
    walked = page_walk(decode_pages(spark.createDataFrame(rows, LANDED_PAGES_SCHEMA))).collect()
    got: dict[str, tuple[list[int], dict[int, str]]] = {}
    for r in walked:
        read, reasons = got.setdefault(r.term, ([], {}))
        if r.kept:
            read.append(r.page)
        else:
            reasons[r.page] = r.reason
    for term, (read, reasons) in expected.items():
        got_read, got_reasons = got.get(term, ([], {}))
        assert sorted(got_read) == read, term
        # a failed page reports its own failure; timeouts and HTTP errors keep their status
        want = {p: ("invalid_json" if why == "ok" else why) for p, why in reasons.items()}
        assert got_reasons == want, term
