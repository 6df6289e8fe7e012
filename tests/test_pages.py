"""Landed pages: decoding, the page walk, flattening and the loader's own test cases.

The page bodies below are made up for the tests in the shape the search API returns.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from capstan.operators.fields import posting_fields
from capstan.schemas import LANDED_PAGES_SCHEMA
from capstan.sources.pages import decode_pages, flatten_postings, page_walk, quarantined_pages, walk_pages
from capstan.sources.tables import read_input

RUN = datetime(2026, 8, 7, 12, 0, 0)

FULL_DOC = {
    "id": "880417",
    "title": "Night shift baker",
    "company": {"display_name": "Kornblume Ovens"},
    "location": {"display_name": "Alder Bay, CA"},
    "salary_min": 41500,
    "salary_max": 47250.5,
    "description": "Sourdough, rye and an early end to the day.",
    "created": "2026-07-19T22:41:05Z",
    "category": {"label": "Food & Catering"},
    "redirect_url": "https://jobs.example/880417",
    "latitude": 38.1,
}


def body(results, pagecount=1, **extra):
    doc = {"results": results, **extra}
    if pagecount is not ...:
        doc["pagecount"] = pagecount
    return json.dumps(doc)


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_PAGES_SCHEMA)


def page(term, n, text, status="ok", run=RUN):
    return (run, term, n, status, text)


def test_full_document_maps_every_kept_field(spark):
    flat = flatten_postings(landed(spark, [page("t", 1, body([FULL_DOC]))])).collect()
    assert len(flat) == 1
    r = flat[0]
    assert (r.posting_id, r.company, r.location, r.category) == ("880417", "Kornblume Ovens", "Alder Bay, CA", "Food & Catering")
    assert (r.salary_min, r.salary_max, r.loaded_at) == (41500.0, 47250.5, RUN)
    assert r.created == "2026-07-19T22:41:05Z"


def test_missing_or_null_nested_objects_give_null(spark):
    docs = [{"id": "71", "title": "Cook"}, {"id": "72", "company": None, "location": None, "category": None}]
    flat = flatten_postings(landed(spark, [page("t", 1, body(docs))])).collect()
    assert [(r.posting_id, r.company, r.location, r.category) for r in flat] == [
        ("71", None, None, None),
        ("72", None, None, None),
    ]


def test_quoted_salary_is_null_and_keeps_the_rest(spark):
    docs = [{"id": "1", "salary_min": "90000", "salary_max": 100000, "title": "kept"}]
    r = flatten_postings(landed(spark, [page("t", 1, body(docs))])).first()
    assert (r.salary_min, r.salary_max, r.title) == (None, 100000.0, "kept")


def test_no_pages_give_no_rows(spark):
    assert flatten_postings(landed(spark, [])).count() == 0


def test_one_page_and_two_pages(spark):
    one = landed(spark, [page("a", 1, body([{"id": "1"}, {"id": "2"}], 1))])
    assert sorted(r.posting_id for r in flatten_postings(one).collect()) == ["1", "2"]
    two = landed(spark, [page("a", 1, body([{"id": "1"}], 2)), page("a", 2, body([{"id": "2"}], 2))])
    assert sorted(r.posting_id for r in flatten_postings(two).collect()) == ["1", "2"]


def test_timeout_and_invalid_json_on_first_page_give_no_rows(spark):
    timeout = landed(spark, [page("a", 1, None, "timeout"), page("a", 2, body([{"id": "2"}], 2))])
    assert flatten_postings(timeout).count() == 0
    broken = landed(spark, [page("a", 1, '{"results": [{"id": "1"}'), page("a", 2, body([{"id": "2"}], 2))])
    assert flatten_postings(broken).count() == 0


def test_decode_handles_absent_and_null_counts_and_results(spark):
    pages = landed(
        spark,
        [
            page("a", 1, json.dumps({"results": None, "pagecount": None})),
            page("b", 1, json.dumps({"other": 1})),
            page("c", 1, "<html>502</html>", "http_error"),
            page("d", 1, ""),
            page("e", 1, json.dumps([1, 2])),
        ],
    )
    got = {r.term: (r.failed, r.pagecount, r.n_results) for r in decode_pages(pages).collect()}
    assert got == {
        "a": (False, 1, 0),
        "b": (False, 1, 0),
        "c": (True, None, None),
        "d": (True, None, None),
        "e": (True, None, None),
    }


def test_walk_stops_at_gaps_failures_and_last_page(spark):
    pages = landed(
        spark,
        [
            # term g: page 2 never landed, so 3 is not read
            page("g", 1, body([{"id": "g1"}], 3)),
            page("g", 3, body([{"id": "g3"}], 3)),
            # term f: page 2 failed, 1 read, 3 not
            page("f", 1, body([{"id": "f1"}], 3)),
            page("f", 2, None, "timeout"),
            page("f", 3, body([{"id": "f3"}], 3)),
            # term l: page 1 says it is the last, an empty page 2 is not read
            page("l", 1, body([{"id": "l1"}], 1)),
            page("l", 2, body([], 2)),
            # term e: an empty results list does not stop the walk; pagecount 0 stops after 1
            page("e", 1, body([], 2)),
            page("e", 2, body([{"id": "e2"}], 2)),
            page("z", 1, body([{"id": "z1"}], 0)),
            page("z", 2, body([{"id": "z2"}], 0)),
            # a page delivered twice counts once
            page("e", 2, body([{"id": "e2"}], 2)),
        ],
    )
    kept = sorted((r.term, r.page) for r in walk_pages(decode_pages(pages)).collect())
    assert kept == [("e", 1), ("e", 2), ("f", 1), ("g", 1), ("l", 1), ("z", 1)]
    reasons = {(r.term, r.page): r.reason for r in quarantined_pages(pages).collect()}
    assert reasons == {
        ("g", 3): "after_gap",
        ("f", 2): "timeout",
        ("f", 3): "after_failure",
        ("l", 2): "after_last_page",
        ("z", 2): "after_last_page",
    }
    flat_ids = sorted(r.posting_id for r in flatten_postings(pages).collect())
    assert flat_ids == ["e2", "f1", "g1", "l1", "z1"]


def test_walk_keeps_numbers_one_to_k(spark):
    pages = landed(spark, [page("a", n, body([{"id": str(n)}], 9)) for n in (1, 2, 3, 5, 6)])
    walked = page_walk(decode_pages(pages)).collect()
    kept = sorted(r.page for r in walked if r.kept)
    assert kept == list(range(1, len(kept) + 1)) == [1, 2, 3]


def test_stamping_and_term_union_keep_every_copy(spark):
    from capstan.sources.pages import stamp_batch, union_terms

    a = spark.createDataFrame([("1",), ("2",)], "posting_id string")
    b = spark.createDataFrame([("1",)], "posting_id string")
    both = stamp_batch(union_terms(a, b), RUN)
    assert sorted((r.posting_id, r.loaded_at) for r in both.collect()) == [("1", RUN), ("1", RUN), ("2", RUN)]


def test_only_one_whole_json_object_is_a_good_page(spark):
    bodies = ['{"results":[]} trailing', '{"results":[]}{"results":[]}', '{"results":[]},{"results":[]}', "[1]", "", None, '{"results":[', '{"pagecount":2,"pagecount":3}\n', '{"pagecount":3.0,"results":["x",{"id":"2"},null]}']
    rows = {r.page: r for r in decode_pages(landed(spark, [page("t", k, text) for k, text in enumerate(bodies, 1)])).collect()}
    assert [rows[k].failed for k in range(1, 10)] == [True] * 7 + [False] * 2
    assert (rows[9].pagecount, rows[9].n_results) == (3, 3)


def test_odd_bodies_fail_alone_and_odd_page_counts_stop_nothing(spark):
    """Each odd page stands beside a good one whose posting still loads."""
    good = '{"results":[{"id":"1"}],"pagecount":1}'
    cases = [
        ('{"results":[]}] trailing', None), ("{'results':[]}", None), ('{"pagecount":NaN}', None), ('{"results":[]},"x"', None), ('{"results":[],}', None),
        ('{"pagecount":1e30}', 2**62), ('{"pagecount":-1e30}', -(2**62)), ('{"pagecount":"3"}', 1), ('{"a":"\\"]","pagecount":2}', 2),
    ]
    rows = [page(str(k), n, text) for k, (body_text, _) in enumerate(cases) for n, text in ((1, good), (2, body_text))]
    decoded = {int(r.term): r for r in decode_pages(landed(spark, rows)).where("page = 2").collect()}
    assert [(decoded[k].failed, decoded[k].pagecount) for k in range(len(cases))] == [(count is None, count) for _, count in cases]
    assert flatten_postings(landed(spark, rows)).where("posting_id = '1'").count() == len(cases)


def test_a_text_of_any_length_keeps_its_page(spark):
    long = spark.range(1).select(F.lit(RUN).cast("timestamp_ntz").alias("loaded_at"), F.lit("t").alias("term"), F.lit(1).alias("page"), F.lit("ok").alias("status"), F.concat(F.lit('{"results":[{"id":"1","description":"'), F.repeat(F.lit("x"), F.lit(21_000_000)), F.lit('"}]}')).alias("body"))
    assert [r.n for r in flatten_postings(long).select(F.length("description").alias("n")).collect()] == [21_000_000]


def test_fields_are_counted_by_run_and_type(spark):
    """Made-up postings: nested, null and mistyped fields, a page delivered twice, one that failed."""
    documents = [{"id": "1", "company": {"display_name": "a", "deep": {"x": 1}}, "tags": [{"no": 1}]}, {"id": 2, "company": None, "ok": True}, "text", '{"no": 1}', None]
    pages = [page("t", 1, body(documents)), page("t", 1, body(documents)), page("t", 9, body([{"id": "3"}])), page("u", 1, '{"results":[{"id":1}]'), page("v", 1, '{"results":{"id":1}}')]
    got = {(r.field, r.json_type): (r.postings, r.run_postings) for r in posting_fields(landed(spark, pages)).collect()}
    assert got == {
        ("id", "string"): (2, 3), ("id", "number"): (1, 3), ("company", "object"): (1, 3), ("company", "null"): (1, 3), ("company.display_name", "string"): (1, 3),
        ("company.deep", "object"): (1, 3), ("company.deep.x", "number"): (1, 3), ("tags", "array"): (1, 3), ("ok", "boolean"): (1, 3),
    }


def test_every_element_of_results_gives_a_row(spark):
    text = '{"results":["x",{"id":"2","salary_min":"NaN","salary_max":"Infinity"},null]}'
    rows = flatten_postings(landed(spark, [page("t", 1, text), page("t", 1, text)])).collect()
    assert sorted((r.posting_id or "", r.salary_min, r.salary_max) for r in rows) == [("", None, None), ("", None, None), ("2", None, None)]


def test_pages_below_one_are_quarantined(spark):
    rows = quarantined_pages(landed(spark, [page("t", 0, body([])), page("t", 1, body([{"id": "1"}]))])).collect()
    assert [(r.page, r.reason) for r in rows] == [(0, "before_first_page")]


def test_page_bodies_are_not_sorted(spark, sf001):
    plan = flatten_postings(read_input(spark, sf001, "landed_pages"))._jdf.queryExecution().toString()
    assert "SortAggregate" not in plan
