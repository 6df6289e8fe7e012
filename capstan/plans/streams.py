"""Streaming jobs over a data folder: each reads one input table of the folder as a stream.

Every job runs with trigger(availableNow=True): it processes all data not yet processed, then
stops. State, checkpoints and outputs lie below `root`; a later run on the same root takes only
what arrived since. Without a root, a fresh workspace below spark.checkpoint.dir is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capstan.schemas import LANDED_PAGES_SCHEMA, RAW_SCHEMA
from capstan.sources.tables import TableStore, read_input, table_source, workspace
from capstan.streaming import captures as streams
from capstan.streaming.ingest import IncrementalIngest


def _store(spark: SparkSession, purpose: str, root: str | None) -> TableStore:
    return TableStore(spark, workspace(spark, purpose, root))


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_table(spark, table_source(data_dir, "raw_postings"), RAW_SCHEMA)


def stream_latest_postings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    store = _store(spark, "stream_latest", root)
    return streams.keep_latest_postings(_raw_stream(spark, data_dir), store, store.path("_checkpoint"))


def stream_captures_per_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    store = _store(spark, "stream_captures", root)
    return streams.keep_captures_per_run(_raw_stream(spark, data_dir), store, store.path("_checkpoint"))


def stream_scd2_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    store = _store(spark, "stream_history", root)
    return streams.keep_history(_raw_stream(spark, data_dir), store, store.path("_checkpoint"))


def stream_load_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    store = _store(spark, "stream_audit", root)
    pages = streams.stream_table(spark, table_source(data_dir, "landed_pages"), LANDED_PAGES_SCHEMA)
    return streams.keep_load_audit(pages, store, store.path("_checkpoint"))


def ingest_stream_available_now(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every landed page not yet loaded into the raw log, insert-only; all rows added so far."""
    loader = IncrementalIngest(spark, workspace(spark, "ingest_stream", root), read_input(spark, data_dir, "raw_postings"))
    return loader.run(table_source(data_dir, "landed_pages"))
