"""Learned fill-ins for postings with missing fields: salary midpoint and category.

Both models are Spark ML pipelines over hashed word features, so training and scoring run
distributed: tokens are built with JVM-side string functions, HashingTF needs no
vocabulary pass, and the estimators (linear and logistic regression) aggregate their
statistics across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer, UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.functions import ntz_literal

KEY = "posting_id"
NUM_FEATURES = 1 << 18


def field_tokens(fields: Sequence[str]) -> Column:
    """Lower-cased word tokens of each text field, prefixed by the field so words stay apart."""
    parts = []
    for f in fields:
        words = F.split(F.lower(F.coalesce(F.col(f), F.lit(""))), r"[^\p{L}\p{N}]+")
        words = F.filter(words, lambda w: F.length(w) > 0)
        parts.append(F.transform(words, lambda w, f=f: F.concat(F.lit(f"{f}:"), w)))
        # The whole value as one token too, so a company or location is a feature of its own.
        parts.append(F.array(F.concat(F.lit(f"{f}="), F.coalesce(F.lower(F.trim(F.col(f))), F.lit("<null>")))))
    return F.concat(*parts)


# Salary -----------------------------------------------------------------------------------

SALARY_FIELDS = ("title", "company", "location", "category", "description")


def _salary_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
            LinearRegression(
                featuresCol="features", labelCol="label", regParam=1.0, elasticNetParam=0.0, maxIter=100, solver="l-bfgs"
            ),
        ]
    )


def salary_examples(latest: DataFrame) -> DataFrame:
    """Postings with an id, their tokens, and the midpoint label when both bounds are known."""
    has_both = F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
    return latest.where(F.col(KEY).isNotNull()).select(
        KEY,
        "category",
        field_tokens(SALARY_FIELDS).alias("tokens"),
        F.when(has_both, (F.col("salary_min") + F.col("salary_max")) / 2).alias("label"),
    )


def fit_salary_model(labelled: DataFrame) -> PipelineModel:
    return _salary_pipeline().fit(labelled)


def _positive(prediction: Column, floor: float = 1.0) -> Column:
    return F.greatest(F.coalesce(prediction, F.lit(floor)), F.lit(floor))


def estimate_salaries(latest: DataFrame) -> DataFrame:
    """Predicted midpoint for every posting that does not publish both bounds."""
    examples = salary_examples(latest)
    model = fit_salary_model(examples.where(F.col("label").isNotNull()))
    scored = model.transform(examples.where(F.col("label").isNull()))
    return scored.select(KEY, _positive(F.col("prediction")).alias("predicted_midpoint"))


@dataclass
class HoldoutScore:
    model: float
    baseline: float
    rows: int


def salary_holdout_mae(latest: DataFrame, holdout: float = 0.2, seed: int = 7) -> HoldoutScore:
    """MAE on a random held-out share of labelled postings, against per-category training means."""
    labelled = salary_examples(latest).where(F.col("label").isNotNull())
    train, test = labelled.randomSplit([1 - holdout, holdout], seed)
    model = fit_salary_model(train)
    means = train.groupBy("category").agg(F.avg("label").alias("_mean"))
    overall = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).join(means, test["category"].eqNullSafe(means["category"]), "left")
    row = scored.agg(
        F.avg(F.abs(_positive(F.col("prediction")) - F.col("label"))).alias("model"),
        F.avg(F.abs(F.coalesce(F.col("_mean"), F.lit(overall)) - F.col("label"))).alias("baseline"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    return HoldoutScore(row["model"], row["baseline"], row["rows"])


# Category ---------------------------------------------------------------------------------

CATEGORY_FIELDS = ("title", "company", "description")
LABEL_KEY = "label_id"


#: Buckets for words and for pairs of words, and how many of them a category may depend on.
CATEGORY_BUCKETS = 1 << 14
TELLING_BUCKETS = 200


def _category_pipeline() -> Pipeline:
    """Logistic regression over the words and phrases that a chi-squared test finds telling."""
    words = HashingTF(inputCol="tokens", outputCol="words", numFeatures=CATEGORY_BUCKETS, binary=True)
    phrases = HashingTF(inputCol="pairs", outputCol="phrases", numFeatures=CATEGORY_BUCKETS, binary=True)
    telling = UnivariateFeatureSelector(featuresCol="all", outputCol="features", labelCol="label", selectionMode="numTopFeatures")
    telling.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(TELLING_BUCKETS)
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", handleInvalid="error"),
            NGram(n=2, inputCol="tokens", outputCol="pairs"),
            words,
            phrases,
            VectorAssembler(inputCols=["words", "phrases"], outputCol="all"),
            telling,
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )


def classify_categories(labelled: DataFrame, postings: DataFrame, until: datetime) -> DataFrame:
    """`label_id`, `posting_id`, `predicted_category`: a category learned from labelled postings.

    Labels given before `until` are learned from. Predicted are all labelled postings from then
    on, to measure on, and every posting with an id that has no category. Words and pairs of
    words count, as telling phrases are longer than one word.
    """
    tokens = field_tokens(CATEGORY_FIELDS).alias("tokens")
    early = F.col("labelled_at") < ntz_literal(until)
    model = _category_pipeline().fit(labelled.where(early & F.col("category").isNotNull()).select("category", tokens))
    held_out = labelled.where(~early).select(LABEL_KEY, F.lit(None).cast("string").alias(KEY), tokens)
    without = postings.where(F.col(KEY).isNotNull() & F.col("category").isNull())
    asked = held_out.unionByName(without.select(F.lit(None).cast("long").alias(LABEL_KEY), KEY, tokens))
    scored = PipelineModel(stages=model.stages[1:]).transform(asked)
    names = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=model.stages[0].labels)
    return names.transform(scored).select(LABEL_KEY, KEY, "predicted_category")
