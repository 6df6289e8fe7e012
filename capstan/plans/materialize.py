"""Publish every model in its layer, as a view or as a table, and list what is published.

Views are temporary views named `<layer>__<model>` that recompute when read; tables are
published versions in the store, read back and registered under the same view name so
that readers use one name either way. The spine and the history are always tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.operators import history, marts
from capstan.operators.dedup import latest_capture_per_posting
from capstan.operators.metrics import time_spine
from capstan.operators.staging import typed_captures
from capstan.sources.tables import TableStore, read_input, workspace

# Layer of each model and how it is materialized unless configured otherwise.
DEFAULT_MATERIALIZATION = {
    "typed_captures": ("staging", "view"),
    "latest_capture_per_posting": ("intermediate", "view"),
    "posting_history": ("snapshots", "table"),
    "current_postings": ("intermediate", "view"),
    "enriched_postings": ("intermediate", "view"),
    "fct_postings": ("marts", "view"),
    "dim_companies": ("marts", "view"),
    "dim_categories": ("marts", "view"),
    "agg_postings_by_category": ("marts", "view"),
    "time_spine": ("marts", "table"),
}
ALWAYS_TABLES = ("posting_history", "time_spine")


def build_models(spark: SparkSession, raw: DataFrame, stored_history: DataFrame) -> dict[str, DataFrame]:
    typed = typed_captures(raw)
    latest = latest_capture_per_posting(typed)
    snapshots = history.typed_history(stored_history)
    current = marts.current_postings(snapshots)
    enriched = marts.enrich_postings(current)
    return {
        "typed_captures": typed,
        "latest_capture_per_posting": latest,
        "posting_history": snapshots,
        "current_postings": current,
        "enriched_postings": enriched,
        "fct_postings": enriched,
        "dim_companies": marts.dim_companies(latest),
        "dim_categories": marts.dim_categories(latest),
        "agg_postings_by_category": marts.agg_postings_by_category(enriched),
        "time_spine": time_spine(spark),
    }


def materialize(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    store: TableStore,
    kinds: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize each model; returns one row per model with its layer, kind and view name."""
    chosen = {name: kind for name, (_, kind) in DEFAULT_MATERIALIZATION.items()}
    chosen.update(kinds or {})
    rows = []
    for name, df in models.items():
        layer = DEFAULT_MATERIALIZATION[name][0]
        kind = "table" if name in ALWAYS_TABLES else chosen[name]
        view = f"{layer}__{name}"
        if kind == "table":
            df = store.publish_and_read(f"{layer}/{name}", df)
        elif kind != "view":
            raise ValueError(f"unknown materialization {kind!r} for {name}")
        df.createOrReplaceTempView(view)
        rows.append((layer, name, kind, view))
    return spark.createDataFrame(rows, "layer string, model string, kind string, view_name string")


def materialize_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every model; the listing also counts each model's rows as read through its name."""
    store = TableStore(spark, workspace(spark, "models"))
    models = build_models(
        spark, read_input(spark, data_dir, "raw_postings"), read_input(spark, data_dir, "posting_history")
    )
    listing = materialize(spark, models, store)
    counts = [(r["model"], spark.table(r["view_name"]).count()) for r in listing.collect()]
    sizes = spark.createDataFrame(counts, "model string, row_count bigint")
    return listing.join(sizes, "model").select("layer", "model", "kind", "view_name", "row_count")


# Lasting models ---------------------------------------------------------------------------


def at_once(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run jobs that need nothing of each other, so that they share the cluster instead of waiting in line."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]:
            job.result()


def write_dimensions(write: Callable[[str, DataFrame], DataFrame], latest: DataFrame) -> None:
    """Write the models that follow from the latest captures, and the time spine."""
    at_once(
        latest.sparkSession,
        lambda: write("marts/dim_companies", marts.dim_companies(latest)),
        lambda: write("marts/dim_categories", marts.dim_categories(latest)),
        lambda: write("marts/time_spine", time_spine(latest.sparkSession)),
    )


def write_facts(write: Callable[[str, DataFrame], DataFrame], current: DataFrame) -> None:
    """Write the current postings and the models that follow from them.

    `write` stores a model under its name and reads it back, so none is computed twice.
    """
    current = write("intermediate/current_postings", current)
    enriched = write("intermediate/enriched_postings", marts.enrich_postings(current))
    at_once(
        current.sparkSession,
        lambda: write("marts/fct_postings", enriched),
        lambda: write("marts/agg_postings_by_category", marts.agg_postings_by_category(enriched)),
    )


def publish_models(spark: SparkSession, data_dir: str, store: TableStore) -> None:
    """Publish every model as a table in its layer, all at once, in place of those before.

    The capture log and the stored history are tables already, and are published where they lie.
    """
    versions = {
        "raw/raw_postings": f"{data_dir.rstrip('/')}/raw_postings.parquet",
        "snapshots/posting_history": f"{data_dir.rstrip('/')}/posting_history.parquet",
    }

    def write(name: str, df: DataFrame) -> DataFrame:
        versions[name] = store.write_version(name, df)
        return store.read_version(name, versions[name], df.schema)

    typed = write("staging/typed_captures", typed_captures(read_input(spark, data_dir, "raw_postings")))
    latest = write("intermediate/latest_capture_per_posting", latest_capture_per_posting(typed))
    stored = history.typed_history(read_input(spark, data_dir, "posting_history"))
    at_once(spark, lambda: write_dimensions(write, latest), lambda: write_facts(write, marts.current_postings(stored)))
    store.mark_published_many(versions)


def catalog(store: TableStore) -> DataFrame:
    """One row per column of every published table: its place, type, and how many rows are NULL.

    Only the store is asked, so this is what any later session finds. Each table is read once.
    """
    parts = []
    for name, version in sorted(store.current_versions().items()):
        layer, model = name.split("/")
        table = store.spark.read.parquet(store.version_path(name, version))
        fields = list(enumerate(table.schema.fields, start=1))
        counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f.name)).alias(f"c{k}") for k, f in fields])
        columns = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(k).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("rows").alias("row_count"),
                (F.col("rows") - F.col(f"c{k}")).alias("null_count"),
            )
            for k, f in fields
        ]
        parts.append(counts.select(F.lit(layer).alias("layer"), F.lit(model).alias("model"), F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, parts)


def published_model_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish every model in its layer, then document what a later session finds there.

    With `root`, the models last there, and publishing again replaces them.
    """
    store = TableStore(spark, workspace(spark, "models", root))
    publish_models(spark, data_dir, store)
    return catalog(TableStore(spark, store.root))
