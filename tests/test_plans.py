"""Physical plans: partial group limits, one shuffle for history, pushdown, pruning, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from capstan.operators import history
from capstan.plans import ingest, models


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def operators(text: str, name: str) -> int:
    """How many physical operators of this kind the formatted plan lists."""
    return len(re.findall(rf"^\(\d+\) {name}\b", text, re.M))


def test_latest_capture_limits_each_key_before_the_shuffle(spark, sf001):
    text = plan(models.latest(spark, sf001))
    assert operators(text, "WindowGroupLimit") == 2
    assert operators(text, "Exchange") == 1


def test_history_rebuild_shuffles_the_log_once(spark, sf001):
    text = plan(history.scd2_history(models.typed(spark, sf001)))
    assert operators(text, "Exchange") == 1
    assert operators(text, "Window") == 3
    assert "PushedFilters: [IsNotNull(posting_id)]" in text


def test_point_in_time_and_current_filters_reach_the_scan(spark, sf001):
    assert "LessThanOrEqual(valid_from" in plan(models.history_as_of(spark, sf001))
    assert "IsNull(valid_to)" in plan(models.current_postings(spark, sf001))


def test_metrics_read_only_the_columns_they_need(spark, sf001):
    text = plan(models.metric_avg_salary(spark, sf001))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "description" not in read_schema and "title" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        models.category_report_from_captures,
        models.agg_postings_by_category,
        models.metrics_by_category_and_month,
        models.captures_per_run,
        models.salary_change_log,
        models.companies_ranked,
        ingest.flatten_postings,
        ingest.load_audit_job,
    ],
)
def test_no_python_udf_in_the_hot_path(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_page_walk_gathers_no_term_into_one_window(spark, sf001):
    text = plan(ingest.walk_pages(spark, sf001))
    assert operators(text, "Window") == 0


@pytest.mark.parametrize("job", [ingest.flatten_postings, ingest.load_audit_job, ingest.walk_pages])
def test_page_bodies_are_parsed_once_for_all_branches(spark, sf001, job):
    assert "landed_pages" not in plan(job(spark, sf001))
