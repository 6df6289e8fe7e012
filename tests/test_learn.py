"""Learned fill-ins: held-out quality against simple baselines, and the shape of predictions."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from capstan.operators import learn
from capstan.plans import models
from capstan.sources.tables import read_input


def test_salary_model_beats_category_means_on_held_out_postings(spark, sf001):
    import os

    from conftest import data_root

    for folder in ("sf0.01", "sf0.1"):
        latest = models.latest(spark, os.path.join(data_root(), folder))
        score = learn.salary_holdout_mae(latest, holdout=0.2, seed=11)
        assert score.rows > 0
        assert score.model < score.baseline, (folder, score)


def test_salary_predictions_cover_postings_without_a_range(spark, sf001):
    latest = models.latest(spark, sf001)
    got = models.salary_estimate_model(spark, sf001).collect()
    missing = latest.where(
        F.col("posting_id").isNotNull() & (F.col("salary_min").isNull() | F.col("salary_max").isNull())
    ).count()
    assert len(got) == missing
    assert all(math.isfinite(r.predicted_midpoint) and r.predicted_midpoint > 0 for r in got)


def test_categories_of_held_out_labels_and_unfiled_postings(spark, sf001):
    labelled = read_input(spark, sf001, "labelled_postings")
    early = F.col("labelled_at") < F.lit(models.LABELS_UNTIL).cast("timestamp_ntz")
    held_out = {r.label_id: r.category for r in labelled.where(~early).collect()}
    unfiled = models.latest(spark, sf001).where("posting_id IS NOT NULL AND category IS NULL").count()
    got = models.category_classifier(spark, sf001).collect()
    known = {r.category for r in labelled.where(early & F.col("category").isNotNull()).select("category").distinct().collect()}
    assert {r.predicted_category for r in got} <= known
    assert {r.label_id for r in got if r.label_id is not None} == set(held_out)
    assert sum(r.posting_id is not None for r in got) == unfiled
    truth = {k: c for k, c in held_out.items() if c is not None}
    right = sum(r.predicted_category == truth[r.label_id] for r in got if r.label_id in truth)
    assert right / len(truth) > 1.2 * max(Counter(truth.values()).values()) / len(truth)
