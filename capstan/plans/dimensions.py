"""Dimensions and the category mart in lasting tables, which each run of the capture log updates."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.operators.dedup import latest_capture_per_posting
from capstan.operators.dimensions import CHANGES_SCHEMA, KEY, NAME, category_mart_changes, dimension_changes
from capstan.operators.history import scd2_history
from capstan.operators.staging import typed_captures
from capstan.schemas import CATEGORY_REPORT_SCHEMA, HISTORY_SCHEMA, MODEL_COLUMNS
from capstan.sources.layers import LayeredTable
from capstan.sources.tables import TableStore, read_input, workspace

_RUNS = T.StructType([T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("batch", T.LongType())])
_MODEL = T.StructType(HISTORY_SCHEMA.fields[: len(MODEL_COLUMNS)])


def _newest(*names: str) -> Callable[[DataFrame], DataFrame]:
    """Of all layers, the rows of each name that the newest layer with any has; of several runs the last."""
    last = Window.partitionBy(*names).orderBy(F.desc("batch"), F.desc("loaded_at"))
    return lambda layers: layers.withColumn("_k", F.row_number().over(last)).where("_k = 1")


class KeptByRun:
    """Tables below `root` that follow the capture log run by run.

    Runs are taken in time order. All that wait are worked out in one pass, and count as taken once
    they are listed, as the last act; so a stopped update is repeated. A run older than one that was
    taken is left out; to take it in, start again below a new `root`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def update(self, typed: DataFrame) -> None:
        """Take in every run of the typed capture log that is newer than those taken before."""
        done = self.store.read_if_any("runs", _RUNS).agg(F.max("loaded_at"), F.coalesce(F.max("batch"), F.lit(-1))).first()
        new = typed if done[0] is None else typed.where(F.col("loaded_at") > F.lit(done[0]).cast("timestamp_ntz"))
        runs = sorted(r[0] for r in new.select("loaded_at").distinct().collect())
        if not runs:
            return
        batch = done[1] + 1
        self.take(batch, new, runs)
        self.store.overwrite(f"runs/batch={batch}", self.store.spark.createDataFrame([(run,) for run in runs], "loaded_at timestamp_ntz"))

    def take(self, batch: int, new: DataFrame, runs: list[datetime]) -> None:
        """Work out what the captures `new`, of `runs`, change; a batch may be repeated."""
        raise NotImplementedError


class KeptDimensions(KeptByRun):
    """Both dimensions, and the latest capture of each posting."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.latest = LayeredTable(self.store, "latest_postings", _MODEL, latest_capture_per_posting)
        self.rows = LayeredTable(self.store, "dimensions", CHANGES_SCHEMA, _newest(*NAME))

    def take(self, batch: int, new: DataFrame, runs: list[datetime]) -> None:
        self.rows.add(batch, dimension_changes(self.latest.read(before=batch), new, runs))
        self.latest.add(batch, latest_capture_per_posting(new))

    def changes(self) -> DataFrame:
        """Every row that a run changed, for copies kept elsewhere."""
        return self.store.read_if_any("dimensions/layers", CHANGES_SCHEMA).select(*CHANGES_SCHEMA.names)

    def read(self, dimension: str) -> DataFrame:
        """The current rows of 'company' or 'category'."""
        return self.rows.read().where((F.col("dimension") == dimension) & (F.col("posting_count") > 0))


class KeptCategoryMart(KeptByRun):
    """The category mart, and the open version of each posting in the history of the log.

    Only postings that a batch captures meet their descriptions, which tell whether a new version
    starts; of all others no more is read than the mart needs.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.open = LayeredTable(self.store, "open_versions", _MODEL, _newest(KEY))
        self.rows = LayeredTable(self.store, "category_mart", CATEGORY_REPORT_SCHEMA, _newest("category"))

    def take(self, batch: int, new: DataFrame, runs: list[datetime]) -> None:
        before = self.open.read(before=batch)
        captured, touched = f"captured/batch={batch}", f"touched/batch={batch}"
        self.store.overwrite(captured, new.where(F.col(KEY).isNotNull()).select(KEY).distinct())
        keys = self.store.read(captured, T.StructType([HISTORY_SCHEMA[KEY]]))
        theirs = before.join(keys, KEY, "left_semi").unionByName(new.select(*_MODEL.names))
        self.store.overwrite(touched, scd2_history(theirs))
        versions = self.store.read(touched, HISTORY_SCHEMA)
        self.rows.add(batch, category_mart_changes(before.join(keys, KEY, "left_anti"), versions, runs))
        started = F.col("valid_from") >= F.lit(runs[0]).cast("timestamp_ntz")
        self.open.add(batch, versions.where(F.col("valid_to").isNull() & started))
        self.store.remove(captured)
        self.store.remove(touched)

    def changes(self) -> DataFrame:
        """Every row that a run changed, for copies kept elsewhere."""
        return self.store.read_if_any("category_mart/layers", CATEGORY_REPORT_SCHEMA).select(*CATEGORY_REPORT_SCHEMA.names)

    def read(self) -> DataFrame:
        """The mart as it is now."""
        return self.rows.read().where("posting_count > 0").drop("loaded_at")


def dimension_changes_by_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep both dimensions current run by run; the rows that each run touched.

    With `root`, the dimensions last there, and a later call takes only newer runs.
    """
    kept = KeptDimensions(spark, workspace(spark, "dimensions", root))
    kept.update(typed_captures(read_input(spark, data_dir, "raw_postings")))
    return kept.changes()


def category_mart_changes_by_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the category mart current run by run; the rows that each run touched.

    With `root`, the mart lasts there, and a later call takes only newer runs.
    """
    kept = KeptCategoryMart(spark, workspace(spark, "category_mart", root))
    kept.update(typed_captures(read_input(spark, data_dir, "raw_postings")))
    return kept.changes()
