"""The command line lists every job and answers metric requests."""

from __future__ import annotations

from capstan.__main__ import main
from capstan.plans.catalogue import JOBS


def test_jobs_are_listed(capsys):
    assert main(["jobs"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS)
    assert {"nightly_transform_run", "ingest_stream_available_now", "metrics_on_spine"} <= set(listed)


def test_metric_request_prints_a_table(spark, sf001, capsys):
    assert main(["metrics", sf001, "--metrics", "active_postings", "--group-by", "metric_time__year"]) == 0
    out = capsys.readouterr().out
    assert "metric_time__year" in out and "active_postings" in out
