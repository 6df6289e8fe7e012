"""Approximate dashboards stay within their error bounds of the exact answers."""

from __future__ import annotations

from conftest import duck
from pyspark.sql import functions as F

from capstan.plans import models, models_sql


def test_distinct_postings_per_day_within_two_percent(spark, sf001):
    got = {r.capture_date: (r.captures, r.postings_approx) for r in models.approx_postings_per_day(spark, sf001).collect()}
    exact = {d: (c, n) for d, c, n in duck(sf001, models_sql.DISTINCT_POSTINGS_PER_DAY)}
    assert got.keys() == exact.keys()
    for day, (captures, approx) in got.items():
        assert captures == exact[day][0]
        assert abs(approx - exact[day][1]) <= 0.02 * exact[day][1]


def test_company_count_per_category_within_five_percent(spark, sf001):
    exact = {r.category: (r.posting_count, r.company_count) for r in models.agg_postings_by_category(spark, sf001).collect()}
    for r in models.approx_company_count_by_category(spark, sf001).collect():
        count, companies = exact[r.category]
        assert r.posting_count == count
        assert abs(r.company_count_approx - companies) <= 0.05 * companies


def test_midpoint_quantiles_have_rank_error_below_one_percent(spark, sf001):
    fact = models.enriched(spark, sf001).withColumn("mid", (F.col("salary_min") + F.col("salary_max")) / 2)
    values = {}
    for r in fact.select("category", "mid").collect():
        values.setdefault(r.category, []).append(r.mid)
    for r in models.approx_midpoint_quantiles(spark, sf001).collect():
        group = values[r.category]
        assert r.postings == len(group)
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            assert q in group
            share = sum(v <= q for v in group) / len(group)
            assert abs(share - p) <= 0.01 + 1 / len(group), (r.category, p, share)
