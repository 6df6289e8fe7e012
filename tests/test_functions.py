"""Scalar rules: typing of created, salary rules, previews and version ids."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from capstan.functions import (
    clean_salary,
    description_preview,
    experience_level,
    parse_created,
    row_changed,
    salary_midpoint,
    scd_id,
    time_grain,
)
from capstan.operators.quality import check_freshness


def test_parse_created_accepts_iso_shapes_and_rejects_the_rest(spark):
    cases = [
        ("2026-01-16T08:48:13Z", datetime(2026, 1, 16, 8, 48, 13)),
        ("2026-01-16T03:11:36+02:00", datetime(2026, 1, 16, 3, 11, 36)),
        ("2026-01-16T03:11:36-05:30", datetime(2026, 1, 16, 3, 11, 36)),
        ("2026-01-21 14:44:21", datetime(2026, 1, 21, 14, 44, 21)),
        ("2026-01-29T16:14:48.250Z", datetime(2026, 1, 29, 16, 14, 48, 250000)),
        ("2026-02-08", datetime(2026, 2, 8)),
        ("31/03/2026", None),
        ("2026-02-30", None),
        ("2026-02-28T25:00:00", None),
        ("", None),
        ("2026-1-01", None),
        (" 2026-01-01", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "created string")
    got = [r[0] for r in df.select(parse_created("created")).collect()]
    assert got == [want for _, want in cases]


def test_clean_salary_turns_nan_into_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.5,)], "x double")
    assert [r[0] for r in df.select(clean_salary("x")).collect()] == [None, None, 1.5]


def test_midpoint_rounds_half_away_from_zero_and_levels_band_on_upper_bound(spark):
    df = spark.createDataFrame(
        [(90000.0, 110001.0), (100000.0, 119999.0), (100000.0, 120000.0), (130000.0, 150000.0), (-3.0, 0.0)],
        "salary_min double, salary_max double",
    )
    rows = df.select(salary_midpoint(), experience_level()).collect()
    assert [tuple(r) for r in rows] == [
        (100001.0, "Junior"),
        (110000.0, "Junior"),
        (110000.0, "Mid-Level"),
        (140000.0, "Senior"),
        (-2.0, "Junior"),
    ]


def test_preview_counts_code_points_and_keeps_null(spark):
    text = "é" * 99 + "😀" + "tail"
    df = spark.createDataFrame([(text,), (None,), ("  short \n",)], "description string")
    got = [r[0] for r in df.select(description_preview()).collect()]
    assert got == ["é" * 99 + "😀", None, "  short \n"]


def test_scd_id_is_md5_of_key_bar_and_microsecond_time(spark):
    t = datetime(2026, 3, 1, 7, 10, 25, 40196)
    df = spark.createDataFrame([("4108831816", t)], "posting_id string, valid_from timestamp_ntz")
    want = hashlib.md5(b"4108831816|2026-03-01 07:10:25.040196").hexdigest()
    assert df.select(scd_id()).first()[0] == want


def test_row_changed_treats_null_as_equal_only_to_null(spark):
    df = spark.createDataFrame(
        [(None, None), (None, 1.0), (1.0, 1.0), (1.0, 2.0)], "a double, b double"
    )
    got = [r[0] for r in df.select(row_changed([F.col("a")], [F.col("b")])).collect()]
    assert got == [False, True, False, True]


def test_time_grains_start_weeks_on_monday(spark):
    df = spark.createDataFrame([(datetime(2026, 5, 14, 23, 59),)], "created timestamp_ntz")
    row = df.select(*[time_grain("created", g).alias(g) for g in ("day", "week", "month", "quarter", "year")]).first()
    assert [str(v) for v in row] == ["2026-05-14", "2026-05-11", "2026-05-01", "2026-04-01", "2026-01-01"]


def test_metric_requests_take_the_grain_from_the_group_by(spark):
    from capstan.operators.metrics import query_metrics

    fact = spark.createDataFrame(
        [("1", "IT", 10.0, 20.0, datetime(2026, 5, 14)), ("2", "IT", 20.0, 30.0, datetime(2026, 6, 2))],
        "posting_id string, category string, salary_min double, salary_max double, created timestamp_ntz",
    )
    got = query_metrics(fact, ["active_postings"], ["category", "metric_time__month"])
    assert got.columns == ["category", "metric_time__month", "active_postings"]
    assert got.count() == 2



def test_metric_requests_can_be_ordered(spark):
    from capstan.operators.metrics import query_metrics

    fact = spark.createDataFrame(
        [("1", "IT", 10.0, 20.0, None), ("2", "Ops", 20.0, 30.0, None), ("3", "Ops", 40.0, 60.0, None)],
        "posting_id string, category string, salary_min double, salary_max double, created timestamp_ntz",
    )
    got = query_metrics(fact, ["active_postings", "avg_salary"], ["category"], order_by=["-avg_salary"]).collect()
    assert [r.category for r in got] == ["Ops", "IT"]


def test_column_case_and_count_ordering(spark):
    from capstan.operators.marts import order_by_count
    from capstan.operators.staging import normalize_columns

    mart = spark.createDataFrame([("b", 2), (None, 5), ("a", 2)], "category string, posting_count bigint")
    assert [r.category for r in order_by_count(mart, "category").collect()] == [None, "a", "b"]
    assert normalize_columns(mart).columns == ["CATEGORY", "POSTING_COUNT"]
    assert normalize_columns(normalize_columns(mart), "lower").columns == mart.columns


def test_created_followed_by_a_line_feed_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2026-01-01\n",), ("2026-01-01",)], "created string")
    assert [r[0] is None for r in rows.select(parse_created("created")).collect()] == [True, False]


def test_freshness_uses_the_exact_age_and_fails_an_empty_table(spark):
    now, limits = datetime(2026, 6, 3, 12), (timedelta(hours=24), timedelta(hours=48))
    loads = spark.createDataFrame([(now - timedelta(hours=48, milliseconds=500),)], "loaded_at timestamp_ntz")
    assert [check_freshness(rows, now, *limits).first().status for rows in (loads, loads.limit(0))] == ["error", "error"]
