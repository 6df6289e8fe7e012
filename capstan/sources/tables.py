"""Inputs by name, and a Parquet table store with append, truncate and versioned publish.

Tables are folders of Parquet files under one root. Appends and overwrites go through
Spark's file commit protocol, so a failed job leaves no visible part files. Versioned
tables are written to a fresh folder first and only then recorded in the store's small
publish log, so readers never see a half-written version; several tables can be
published by one log append. The store assumes a single writer.

Old versions can be retired: they are first listed as such, so that nobody starts to read them,
and then removed. A store object removes only what it wrote itself; what earlier ones left is
theirs who own the folder, and `retired` lists it.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.schemas import TABLE_SCHEMAS

_PUBLISH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table `<data_dir>/<name>.parquet` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_source(data_dir: str, name: str) -> str:
    """Where a stream reads the table `name`, be it a single file or a folder of part files.

    As a pattern, the path is taken for whatever it names; a plain path must be a folder.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def workspace(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """Where a job keeps its tables: the lasting folder `root`/`purpose`, or a fresh one.

    Without `root` the folder lies under the shared folder named by spark.checkpoint.dir.
    Executors and the driver must all reach it, so on a cluster the setting is required. In
    local mode everything runs on one machine, where a folder of the session's own will do.
    """
    if root:
        return f"{root.rstrip('/')}/{purpose}"
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and re.match(r"local(\[|$)", spark.sparkContext.master):
        base = tempfile.mkdtemp(prefix="capstan-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return f"{base.rstrip('/')}/capstan/{purpose}/{uuid.uuid4().hex}"


class TableStore:
    """Parquet tables below `root`, one folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create an empty table with `schema` unless the folder already exists."""
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def read_if_any(self, name: str, schema: T.StructType) -> DataFrame:
        """A table that may not exist yet, empty in that case."""
        try:
            return self.read(name, schema)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame, *parts: str) -> None:
        """Replace a plain table, split into folders by `parts`; only safe when `df` does not read the same table."""
        df.write.mode("overwrite").partitionBy(*parts).parquet(self.path(name))
        self._written.add(self.path(name))

    def remove(self, name: str) -> bool:
        """Remove the folder of a table, a version or a part if this object wrote it; whether it did."""
        path = self.path(name)
        if not self._written & {path, path.rsplit("/", 1)[0]}:
            return False
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._written.discard(path)
        return True

    def truncate(self, name: str, schema: T.StructType) -> None:
        self.overwrite(name, self.spark.createDataFrame([], schema))

    # Versioned tables: history, fact table, marts.

    def write_version(self, name: str, df: DataFrame, number: int | None = None) -> str:
        """Write `df` as a new, not yet published version of `name`; returns the version.

        `number`, such as that of the run behind it, becomes the last part of the version's name.
        """
        # Names sort by write time, so the publish log can break timestamp ties by name.
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + ("" if number is None else f"-{number}")
        df.write.mode("errorifexists").parquet(self.version_path(name, version))
        self._written.add(self.version_path(name, version))
        return version

    def mark_published(self, name: str, version: str) -> None:
        """Publish a written version: readers of `name` see it from now on."""
        self.mark_published_many({name: version})

    def mark_published_many(self, versions: dict[str, str]) -> None:
        """Publish written versions of several tables with one append to the store's publish log.

        The append commits as one job, so readers see all of the new versions or none.
        """
        rows = sorted(versions.items())
        log = self.spark.createDataFrame(rows, "table string, version string").select(
            "table", "version", F.localtimestamp().alias("published_at")
        )
        log.write.mode("append").parquet(f"{self.root}/_published")

    def publish(self, name: str, df: DataFrame) -> str:
        """Write `df` as a new version of `name` and publish it once the write has committed."""
        version = self.write_version(name, df)
        self.mark_published(name, version)
        return version

    def version_path(self, name: str, version: str) -> str:
        """Where a version lies: in the store, or elsewhere if it is a path of its own."""
        return version if "/" in version else f"{self.path(name)}/{version}"

    def read_version(self, name: str, version: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.version_path(name, version))

    def publish_and_read(self, name: str, df: DataFrame) -> DataFrame:
        """Publish `df` and return the published rows, read back from the written files."""
        return self.read_version(name, self.publish(name, df), df.schema)

    def _log(self, name: str) -> DataFrame:
        return self.read_if_any(name, _PUBLISH_LOG_SCHEMA)

    def current_versions(self) -> dict[str, str]:
        """The most recently published version of every table by name."""
        newest = self._log("_published").groupBy("table").agg(F.max_by("version", F.struct("published_at", "version")).alias("version"))
        return {r["table"]: r["version"] for r in newest.collect()}

    def all_versions(self) -> dict[str, list[str]]:
        """The published versions of every table that were not retired, newest first."""
        there = self._log("_published").join(self._log("_retired"), ["table", "version"], "left_anti")
        found: dict[str, list[str]] = {}
        for row in there.orderBy(F.desc("published_at"), F.desc("version")).collect():
            found.setdefault(row["table"], []).append(row["version"])
        return found

    def numbered_version(self, name: str, number: int) -> str:
        """The newest published version of `name` that was written with `number`."""
        return next(v for v in self.all_versions()[name] if v.endswith(f"-{number}"))

    def keep_versions(self, keep: int, names: Sequence[str] | None = None) -> None:
        """Retire all but the newest `keep` versions of the named tables, or of all, and remove their folders.

        Versions with the same number come from a run that was repeated, and only the newest counts.
        Versions that are published where they lie, as paths of their own, stay there.
        """
        old = []
        for name, versions in self.all_versions().items():
            kept: set[str] = set()
            for version in versions if names is None or name in names else ():
                number = version.rsplit("-", 1)[-1]
                if number not in kept and len(kept) < keep:
                    kept.add(number)
                elif "/" not in version:
                    old.append((name, version))
        if not old:
            return
        log = self.spark.createDataFrame(old, "table string, version string").withColumn("published_at", F.localtimestamp())
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/_retired")
        for name, version in old:
            self.remove(f"{name}/{version}")

    def retired(self) -> DataFrame:
        """Every version retired so far, with the time at which it was; its folder may be removed."""
        return self._log("_retired").withColumnRenamed("published_at", "retired_at")

    def current_version(self, name: str) -> str | None:
        """The most recently published version of `name`, or None if none was published."""
        return self.current_versions().get(name)

    def read_published(self, name: str, schema: T.StructType) -> DataFrame | None:
        version = self.current_version(name)
        return None if version is None else self.read_version(name, version, schema)
