"""The daily load over a data folder: landed pages -> walk -> flat captures -> staging -> raw log.

The input tables of a data folder are read-only here, so the raw table a job writes to is
layered: the folder's raw_postings plus the rows this job appends in its own workspace.
Staging is a working table of the job, seeded with the folder's staged_postings.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.operators.captures import term_overlap
from capstan.operators.fields import posting_fields
from capstan.operators.loading import load_audit
from capstan.operators.merge import insert_new, insert_new_single_batch
from capstan.schemas import RAW_COLUMNS, RAW_SCHEMA
from capstan.sources import pages
from capstan.sources.tables import TableStore, read_input, workspace


@dataclass
class RawLog:
    """The raw capture log: an existing table (read-only to this job) plus this job's appends."""

    base: DataFrame
    store: TableStore
    name: str = "raw_postings"

    def ensure(self) -> None:
        self.store.ensure(self.name, RAW_SCHEMA)

    def appended(self) -> DataFrame:
        return self.store.read(self.name, RAW_SCHEMA)

    def read(self) -> DataFrame:
        return self.base.select(*RAW_COLUMNS).unionByName(self.appended())

    def append(self, rows: DataFrame) -> None:
        self.store.append(self.name, rows.select(*RAW_COLUMNS))


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landed_pages")


def _raw_log(spark: SparkSession, data_dir: str, purpose: str) -> RawLog:
    return RawLog(read_input(spark, data_dir, "raw_postings"), TableStore(spark, workspace(spark, purpose)))


# Pages ------------------------------------------------------------------------------------


def _written(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Write an intermediate table of its own and read it back, so that branches share the work."""
    name = f"{name}/{uuid.uuid4().hex}"
    store.overwrite(name, rows)
    return store.read(name, rows.schema)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts of every landed page, parsed once."""
    return _written(TableStore(spark, workspace(spark, "pages")), "facts", pages.decode_pages(_landed(spark, data_dir)))


def _flat(spark: SparkSession, landed: DataFrame) -> DataFrame:
    """The flat captures of landed pages, whose bodies are parsed once."""
    return pages.flatten_parsed(_written(TableStore(spark, workspace(spark, "pages")), "parsed", pages.parse_bodies(landed)))


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.decode_pages(_landed(spark, data_dir))


def walk_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.walk_pages(_facts(spark, data_dir))


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flat(spark, _landed(spark, data_dir))


def failed_pages_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages the walk did not read, with the reason, written to their own table for refetching."""
    store = TableStore(spark, workspace(spark, "quarantine"))
    return store.publish_and_read("quarantined_pages", pages.quarantined_pages(_landed(spark, data_dir), _facts(spark, data_dir)))


def load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_audit(pages.page_walk(_facts(spark, data_dir)))


def term_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_overlap(_flat(spark, _landed(spark, data_dir)))


def posting_fields_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the job board sends in each run, of which type and how often."""
    return posting_fields(_landed(spark, data_dir))


# Tables and staging -----------------------------------------------------------------------


def ensure_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw and staging tables when absent; existing tables keep every row.

    Run against the data folder itself: both tables exist there, so nothing is written,
    and the raw table is returned as it stands.
    """
    store = TableStore(spark, data_dir)
    for name in ("raw_postings.parquet", "staged_postings.parquet"):
        store.ensure(name, RAW_SCHEMA)
    return store.read("raw_postings.parquet", RAW_SCHEMA)


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newest landed run's postings to staging, on top of what staging holds."""
    store = TableStore(spark, workspace(spark, "staging"))
    store.ensure("staging", RAW_SCHEMA)
    store.append("staging", read_input(spark, data_dir, "staged_postings"))
    landed = _landed(spark, data_dir)
    newest = landed.select(F.max("loaded_at")).scalar()
    batch = pages.raw_rows(_flat(spark, landed.where(F.col("loaded_at") == newest)))
    if not batch.isEmpty():
        store.append("staging", batch)
    return store.read("staging", RAW_SCHEMA)


@dataclass
class MergeReport:
    inserted: DataFrame
    raw_rows_after: int


def merge_staging(staging_store: TableStore, raw: RawLog, mode: str = "insert_new") -> MergeReport:
    """Merge the whole staging table into the raw log, then empty staging.

    insert_new: rows whose id is NULL or unknown to raw (all copies of a new id).
    append: every staged row. Staging is emptied only after the append has committed.
    """
    staged = staging_store.read("staging", RAW_SCHEMA)
    raw.ensure()
    if mode == "insert_new":
        rows = insert_new_single_batch(staged, raw.read())
    elif mode == "append":
        rows = staged
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    # Materialize the increment before it is appended: re-reading raw afterwards would
    # change the anti-join's answer.
    increment = staging_store.path("_increment")
    rows.write.mode("overwrite").parquet(increment)
    inserted = staging_store.spark.read.schema(RAW_SCHEMA).parquet(increment)
    raw.append(inserted)
    staging_store.truncate("staging", RAW_SCHEMA)
    return MergeReport(inserted, raw.read().count())


def _seeded_staging(spark: SparkSession, data_dir: str, store: TableStore) -> None:
    store.ensure("staging", RAW_SCHEMA)
    store.append("staging", read_input(spark, data_dir, "staged_postings"))


def merge_staged_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only merge of staging into raw; returns the inserted rows."""
    raw = _raw_log(spark, data_dir, "merge")
    _seeded_staging(spark, data_dir, raw.store)
    report = merge_staging(raw.store, raw, "insert_new")
    return report.inserted


def merge_staged_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented load mode: append all of staging; returns the raw table after the job."""
    raw = _raw_log(spark, data_dir, "merge")
    _seeded_staging(spark, data_dir, raw.store)
    merge_staging(raw.store, raw, "append")
    return raw.read()


# Whole loads ------------------------------------------------------------------------------


_LOADS = T.StructType([T.StructField("load", T.IntegerType()), T.StructField("run_at", T.TimestampNTZType())])


class RepeatableLoads:
    """Loads of landed pages into a raw log; one that was stopped anywhere is simply started again.

    `raw` and `staged` are the tables as they were before the first load. Below `root`, each load
    has folders of its own for what it stages and adds, and counts only once it was listed, as its
    last act. So an attempt replaces what the one before it left, readers never see half a load,
    and a run that was loaded is not loaded again. Staged rows belong to the load that follows.
    """

    def __init__(self, spark: SparkSession, root: str, raw: DataFrame, staged: DataFrame | None = None, mode: str = "append"):
        if mode not in ("append", "insert_new"):
            raise ValueError(f"unknown load mode {mode!r}")
        self.store, self.mode = TableStore(spark, root), mode
        self.raw_before = raw.select(*RAW_COLUMNS)
        self.staged_before = spark.createDataFrame([], RAW_SCHEMA) if staged is None else staged.select(*RAW_COLUMNS)

    def finished(self) -> DataFrame:
        """The runs loaded so far, with the number of their load."""
        return self.store.read_if_any("loads", _LOADS)

    def _last(self) -> int:
        return self.finished().agg(F.coalesce(F.max("load"), F.lit(0))).first()[0]

    def _rows(self, table: str, which: Column) -> DataFrame:
        return self.store.read_if_any(table, T.StructType([*RAW_SCHEMA.fields, _LOADS["load"]])).where(which).select(*RAW_COLUMNS)

    def staging(self, last: int | None = None) -> DataFrame:
        """What waits to be loaded; empty after every finished load."""
        last = self._last() if last is None else last
        waiting = self._rows("staging", F.col("load") > last)
        return waiting if last else self.staged_before.unionByName(waiting)

    def added(self, last: int | None = None) -> DataFrame:
        """The rows that all finished loads have added."""
        return self._rows("raw_postings", F.col("load") <= (self._last() if last is None else last))

    def raw(self) -> DataFrame:
        return self.raw_before.unionByName(self.added())

    def load(self, landed: DataFrame, after_write: Callable[[str], None] = lambda table: None) -> bool:
        """Load the runs in `landed` that were not loaded before; False if they hold no posting.

        `after_write` is called with the name of each table once it was written.
        """
        finished = {r.run_at: r.load for r in self.finished().collect()}
        last = max(finished.values(), default=0)
        runs = sorted({r[0] for r in landed.select("loaded_at").distinct().collect()} - finished.keys())
        if not runs:
            return False
        part = f"load={last + 1}"
        parsed = _written(self.store, "parsed_pages", pages.parse_bodies(landed.where(F.col("loaded_at").isin(runs))))
        walked = _written(self.store, "walked_pages", pages.page_walk(pages.page_facts(parsed)))
        self.store.overwrite(f"load_audit/{part}", load_audit(walked))
        self.store.overwrite(f"staging/{part}", pages.raw_rows(pages.flatten_parsed(parsed, walked)))
        if self.store.read(f"staging/{part}", RAW_SCHEMA).isEmpty():
            return False
        after_write("staging")
        staged = self.staging(last)
        if self.mode == "insert_new":
            staged = insert_new(staged, self.raw_before.unionByName(self.added(last)))
        self.store.overwrite(f"raw_postings/{part}", staged)
        after_write("raw_postings")
        self.store.overwrite(f"loads/{part}", self.store.spark.createDataFrame([(run,) for run in runs], "run_at timestamp_ntz").coalesce(1))
        self.store.remove(f"staging/{part}")
        return True


def _load_all(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    loads = RepeatableLoads(spark, workspace(spark, "ingest"), read_input(spark, data_dir, "raw_postings"), mode=mode)
    loads.load(_landed(spark, data_dir))
    return loads.added()


def ingest_pages_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed run, insert-only; the rows added."""
    return _load_all(spark, data_dir, "insert_new")


def ingest_pages_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every posting of every landed run; the rows added."""
    return _load_all(spark, data_dir, "append")
