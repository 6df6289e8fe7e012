"""Incremental load: landed page files are read as a stream and merged into the raw log.

Pages may land late, twice, in any order and over any number of increments, and nothing says
that a run is complete. So the loader keeps, by run date, the pages landed so far and the
postings readable on them. An increment replaces both for the dates it touches and leaves the
others alone. The rows added to the raw log follow from the readable postings: an id that the
log did not hold before belongs to its earliest run, whichever run landed first. They are worked
out once after new pages came, and published as a table that readers simply scan.

Every step replaces whole date partitions, so one that was stopped midway is simply repeated
from the stream's checkpoint and adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.operators.loading import load_audit
from capstan.operators.merge import insert_new, known_keys
from capstan.schemas import LANDED_PAGES_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from capstan.sources.pages import flatten_parsed, page_facts, page_walk, parse_bodies
from capstan.sources.tables import TableStore

_DATE = T.StructField("run_date", T.DateType())
_EPOCH = T.StructField("epoch", T.LongType())


class IncrementalIngest:
    """Insert-only loading of landed pages into a raw log.

    `root` holds the loader's state and outlives the session; a later loader on the same root
    goes on where this one stopped. `existing_raw` is the raw log as it stood before the first
    increment.
    """

    def __init__(self, spark: SparkSession, root: str, existing_raw: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.existing_raw = existing_raw.select(*RAW_COLUMNS)
        self.checkpoint = f"{self.root}/_checkpoint"
        self.store = TableStore(spark, self.root)

    def _read(self, folder: str, *fields: T.StructField) -> DataFrame:
        return self.store.read_if_any(folder, T.StructType([*fields]))

    def _replace(self, folder: str, rows: DataFrame, *partitions: str) -> None:
        """Write `rows`, replacing the partitions that they fall into."""
        dated = rows.withColumn("run_date", F.to_date("loaded_at"))
        writer = dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("run_date", *partitions).parquet(f"{self.root}/{folder}")

    def appended(self) -> DataFrame:
        """The rows that all increments so far have added to the raw log."""
        rows = self.store.read_published("added", RAW_SCHEMA)
        return self.spark.createDataFrame([], RAW_SCHEMA) if rows is None else rows

    def _publish(self) -> None:
        """Publish the added rows anew if increments came since the last time, and retire older versions but one."""
        last = self._read("pages", _EPOCH).agg(F.max("epoch")).first()[0]
        version = self.store.current_version("added")
        if last is None or (version is not None and int(version.rsplit("-", 1)[1]) == last):
            return
        readable = self._read("readable", *RAW_SCHEMA.fields, _DATE).select(*RAW_COLUMNS)
        rows = insert_new(readable, self._read("known_ids", T.StructField("posting_id", T.StringType())))
        self.store.mark_published("added", self.store.write_version("added", rows, last))
        self.store.keep_versions(2)

    def raw(self) -> DataFrame:
        return self.existing_raw.unionByName(self.appended())

    def audit(self) -> DataFrame:
        """Pages landed, failed and read, and postings obtained, per run and term."""
        return self._read("audit", *_AUDIT_FIELDS, _DATE).drop("run_date")

    def step(self, batch: DataFrame, epoch: int, after_write: Callable[[int], None] | None = None) -> None:
        landed = batch.select(*LANDED_PAGES_SCHEMA.names).withColumn("epoch", F.lit(epoch).cast("long"))
        self._replace("pages", landed, "epoch")
        dates = [r[0] for r in batch.select(F.to_date("loaded_at")).distinct().collect()]
        if dates:
            pages = self._read("pages", *LANDED_PAGES_SCHEMA.fields, _DATE, _EPOCH).where(F.col("run_date").isin(dates))
            parsed = parse_bodies(pages)
            self.store.overwrite(f"parsed/epoch={epoch}", parsed)
            parsed = self.store.read(f"parsed/epoch={epoch}", parsed.schema)
            self._replace("audit", load_audit(page_walk(page_facts(parsed))))
            self._replace("readable", flatten_parsed(parsed).select(*RAW_COLUMNS))
            self.store.remove(f"parsed/epoch={epoch}")
        if after_write is not None:
            after_write(epoch)

    def run(
        self,
        landing: str,
        after_write: Callable[[int], None] | None = None,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        """Process every landed file not yet processed, then stop; returns all added rows.

        The ids of the existing log are folded to one row each once, before the first increment.
        """
        known_keys(self.existing_raw).write.mode("ignore").parquet(f"{self.root}/known_ids")
        reader = self.spark.readStream.schema(LANDED_PAGES_SCHEMA)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(landing)
            .writeStream.foreachBatch(lambda df, epoch: self.step(df, epoch, after_write))
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self._publish()
        return self.appended()


_AUDIT_FIELDS = [
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("term", T.StringType()),
    T.StructField("pages_landed", T.LongType()),
    T.StructField("pages_failed", T.LongType()),
    T.StructField("pages_read", T.LongType()),
    T.StructField("postings", T.LongType()),
]
