"""History jobs over a data folder: snapshot steps, rebuilds, replays and the nightly transform.

A stored history grows by what changes: a snapshot writes the versions that it closes and the
open versions of the postings that it touched, and nothing else is written again. A snapshot
counts only once its writes have committed and it was recorded, so readers see the history
either before it or after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.functions import ntz_literal
from capstan.operators import history, marts, quality
from capstan.operators.dedup import latest_capture_per_posting
from capstan.operators.merge import keys_to_look_up
from capstan.operators.staging import typed_captures
from capstan.operators.metrics import time_spine
from capstan.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, MODEL_COLUMNS
from capstan.sources.layers import LayeredTable
from capstan.sources.tables import TableStore, read_input, workspace

KEY = "posting_id"
SNAPSHOT_AT = datetime(2026, 6, 1, 7, 0, 0)
NIGHTLY_AT = datetime(2026, 5, 31, 7, 0, 0)


def snapshot_source(captures: DataFrame) -> DataFrame:
    """What one snapshot compares: the latest typed capture per posting, NULL ids dropped."""
    return latest_capture_per_posting(typed_captures(captures)).where(F.col(KEY).isNotNull())


_STEP_SCHEMA = T.StructType(
    HISTORY_SCHEMA.fields + [T.StructField("seq", T.IntegerType()), T.StructField("open", T.BooleanType())]
)
_TOUCHED_SCHEMA = T.StructType([HISTORY_SCHEMA[KEY], T.StructField("seq", T.IntegerType())])
_PROGRESS_SCHEMA = T.StructType(
    [T.StructField("seq", T.IntegerType()), T.StructField("run_at", T.TimestampNTZType())]
)


class StoredHistory:
    """A history that snapshots are taken into, one numbered step after the other.

    `base` is the typed history before the first step; it is read in place and never changed.
    Layout below `root`:
      touched/seq=N            the postings that step N opened a version for
      steps/seq=N/open=false   versions of theirs that it closed
      steps/seq=N/open=true    their open versions after step N
      _progress/               the completed steps; a step counts only once recorded here
    A posting's open versions are those of the last step that touched it, or else the base's. Every
    so many steps all open versions are written, so that a snapshot never reads more steps than
    that. A step is rewritten whole when repeated, so one that was interrupted during its write
    leaves nothing behind.
    """

    WHOLE_EVERY = 16

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = spark.createDataFrame([], HISTORY_SCHEMA) if base is None else base
        self.store = TableStore(spark, self.root)

    def progress(self) -> DataFrame:
        try:
            return self.spark.read.schema(_PROGRESS_SCHEMA).parquet(f"{self.root}/_progress")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], _PROGRESS_SCHEMA)
            raise

    def last_step(self) -> int:
        """The last completed step, 0 for the base alone; -1 when nothing was recorded yet."""
        done = self.progress().agg(F.max("seq")).first()[0]
        return -1 if done is None else int(done)

    def record(self, seq: int, *runs: datetime | None) -> None:
        """Mark step `seq` as completed; `runs` are the capture runs that it took in."""
        rows = self.spark.createDataFrame([(seq, run) for run in runs], _PROGRESS_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_progress")

    def _written(self, table: str, schema: T.StructType, first: int, last: int) -> DataFrame:
        """What the steps from `first` to `last` wrote to `table`; no other folder is looked at."""
        if first > last:
            return self.spark.createDataFrame([], schema)
        folders = [self.store.path(f"{table}/seq={seq}") for seq in range(first, last + 1)]
        return self.spark.read.schema(schema).option("basePath", self.store.path(table)).parquet(*folders)

    def _open_rows(self, upto: int) -> DataFrame:
        """Open versions with the step that wrote them; of each posting, those of its last step count."""
        whole = upto - upto % self.WHOLE_EVERY
        written = self._written("steps", _STEP_SCHEMA, max(whole, 1), upto).where("open").drop("open")
        if whole:
            return written
        return self.base.where(F.col("valid_to").isNull()).withColumn("seq", F.lit(0)).unionByName(written)

    def open_after(self, upto: int, keys: DataFrame | None = None) -> DataFrame:
        """The open versions after step `upto`, of all postings or of those in `keys`."""
        versions = self._open_rows(upto)
        touched = self._written("touched", _TOUCHED_SCHEMA, upto - upto % self.WHOLE_EVERY + 1, upto)
        if keys is not None:
            versions, touched = (df.join(keys, KEY, "left_semi") for df in (versions, touched))
        later = touched.select(F.col(KEY).alias("_key"), F.col("seq").alias("_later"))
        replaced = (F.col(KEY) == F.col("_key")) & (F.col("seq") < F.col("_later"))
        return versions.join(later, replaced, "left_anti").select(*HISTORY_COLUMNS)

    def history(self, upto: int) -> DataFrame:
        """The history after step `upto`: every version closed so far plus the open ones."""
        if upto <= 0:
            return self.base
        closed = self._written("steps", _STEP_SCHEMA, 1, upto).where("not open").select(*HISTORY_COLUMNS)
        return self.base.where(F.col("valid_to").isNotNull()).unionByName(closed).unionByName(self.open_after(upto))

    def changes(self, seq: int) -> tuple[DataFrame, DataFrame]:
        """The postings that step `seq` opened a version for, and the versions of theirs that it wrote."""
        keys = keys_to_look_up(self.store.read(f"touched/seq={seq}", T.StructType([HISTORY_SCHEMA[KEY]])))
        versions = self._written("steps", _STEP_SCHEMA, seq, seq).select(*HISTORY_COLUMNS)
        return keys, versions if seq % self.WHOLE_EVERY else versions.join(keys, KEY, "left_semi")

    def write_step(self, seq: int, source: DataFrame, t: datetime, keys: DataFrame | None = None) -> None:
        """Snapshot `source` into the history left by the step before; the caller records the step.

        With the `keys` of a small source, the open versions of these postings are looked up once
        and only they are compared.
        """
        compared = f"compared/seq={seq}"
        if keys is None:
            versions = self._open_rows(seq - 1)
        else:
            self.store.overwrite(compared, self.open_after(seq - 1, keys))
            known = self.store.read(compared, HISTORY_SCHEMA)
            versions = known.withColumn("seq", F.lit(seq - 1))
        self.store.overwrite(f"touched/seq={seq}", history.touched_keys(versions, source))
        touched = self.store.read(f"touched/seq={seq}", T.StructType([HISTORY_SCHEMA[KEY]]))
        before = self.open_after(seq - 1, touched) if keys is None else known.join(touched, KEY, "left_semi")
        stepped = history.scd2_snapshot_step(before, source.join(touched, KEY, "left_semi"), t)
        if seq % self.WHOLE_EVERY == 0:
            stepped = stepped.unionByName(self.open_after(seq - 1).join(touched, KEY, "left_anti"))
        self.store.overwrite(f"steps/seq={seq}", stepped.withColumn("open", F.col("valid_to").isNull()), "open")
        self.store.remove(compared)

    def snapshot(self, source: DataFrame, t: datetime) -> DataFrame:
        """Take one snapshot and return the history; a source without changes leaves it as it was."""
        last = max(self.last_step(), 0)
        self.write_step(last + 1, source, t)
        after = self.history(last + 1)
        if after.where(F.col("valid_from") == ntz_literal(t)).isEmpty():
            return self.history(last)
        self.record(last + 1, t)
        return after


def scd2_snapshot_step(
    spark: SparkSession, data_dir: str, t: datetime = SNAPSHOT_AT, root: str | None = None
) -> DataFrame:
    """One snapshot of the staged captures into the stored history at t; the whole new history.

    With `root`, the snapshot adds to those taken there before.
    """
    prior = history.typed_history(read_input(spark, data_dir, "posting_history"))
    source = snapshot_source(read_input(spark, data_dir, "staged_postings"))
    return StoredHistory(spark, workspace(spark, "history", root), prior).snapshot(source, t)


def scd2_history_from_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole history from the capture log in one pass and write it as the history table."""
    store = TableStore(spark, workspace(spark, "history"))
    rebuilt = history.scd2_history(typed_captures(read_input(spark, data_dir, "raw_postings")))
    return store.publish_and_read("posting_history", rebuilt)


# Replay, one snapshot per capture run -----------------------------------------------------

_RUN_SOURCE_SCHEMA = T.StructType(HISTORY_SCHEMA.fields[:11])
_RUN_LIST_SCHEMA = T.StructType(
    [T.StructField("seq", T.IntegerType()), T.StructField("loaded_at", T.TimestampNTZType())]
)


class HistoryReplay(StoredHistory):
    """Replays one snapshot per run, from an empty history.

    Beside the stored history, `root` holds
      run_list/     the runs to replay, numbered in run order when the replay started
      runs/seq=N/   the snapshot source of run N (latest capture per posting in that run)
    A stopped replay resumes after the last recorded step.
    """

    def stage_runs(self, captures: DataFrame) -> list[tuple[int, datetime]]:
        """Write each run's snapshot source once, numbered in run order; step 0 records it.

        A resumed replay keeps the run list it staged first, so its numbering never shifts.
        """
        if self.last_step() >= 0:
            staged_runs = self.spark.read.schema(_RUN_LIST_SCHEMA).parquet(f"{self.root}/run_list")
            return sorted((r.seq, r.loaded_at) for r in staged_runs.collect())
        runs = sorted(r[0] for r in captures.select("loaded_at").distinct().collect())
        numbered = self.spark.createDataFrame(list(enumerate(runs, start=1)), _RUN_LIST_SCHEMA)
        numbered.write.mode("overwrite").parquet(f"{self.root}/run_list")
        typed = typed_captures(captures).where(F.col(KEY).isNotNull())
        per_run = history.dedup_per_key_and_run(typed)
        # The run list is one row per capture run, a calendar-sized table.
        staged = per_run.join(F.broadcast(numbered), "loaded_at")
        staged.select(*MODEL_COLUMNS, "seq").write.mode("overwrite").partitionBy("seq").parquet(f"{self.root}/runs")
        self.record(0, None)
        return list(enumerate(runs, start=1))

    def step(self, seq: int, run_at: datetime) -> None:
        """Snapshot run `seq` and record it."""
        self.write_step(seq, self.spark.read.schema(_RUN_SOURCE_SCHEMA).parquet(f"{self.root}/runs/seq={seq}"), run_at)
        self.record(seq, run_at)

    def run(self, captures: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Replay every run not yet done, in run order; `stop_after` ends early after that step."""
        runs = self.stage_runs(captures)
        done = self.last_step()
        for seq, run_at in runs:
            if seq <= done:
                continue
            self.step(seq, run_at)
            if stop_after is not None and seq >= stop_after:
                return self.history(seq)
        return self.history(len(runs))


def scd2_replay_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild history by replaying one snapshot per capture run from an empty history.

    With `root`, a replay that was stopped goes on there after its last completed run.
    """
    replay = HistoryReplay(spark, workspace(spark, "replay", root))
    return replay.run(read_input(spark, data_dir, "raw_postings"))


# Runs in any order ------------------------------------------------------------------------


def _newest_lists(layers: DataFrame) -> DataFrame:
    """Of each posting the versions that the last batch to touch it wrote; a layer holds all of a posting's."""
    last = F.max("batch").over(Window.partitionBy(KEY))
    return layers.withColumn("_last", last).where("batch = _last").drop("_last")


class CorrectedHistory:
    """A history that takes captures in any order, as if each had come at its own time.

    A batch looks up the versions that were valid when its captures were taken. Most repeat what
    these say and change nothing. Only the other postings are worked out anew, from all their
    captures, and written as one layer; whatever else the history holds is not written again.
    """

    def __init__(self, store: TableStore, name: str = "posting_history"):
        self.store, self.name = store, name
        self.table = LayeredTable(store, name, HISTORY_SCHEMA, _newest_lists)

    def begin(self, captures: DataFrame) -> None:
        """Start with the history of all typed captures so far, as batch 0."""
        self.table.add(0, history.scd2_history(captures))

    def take(self, batch: int, new: DataFrame, captures: DataFrame) -> DataFrame:
        """Fit typed captures `new` in; `captures` holds these and all before. The versions of all postings touched.

        The first batch has number 0 or, after `begin`, 1. A batch may be repeated.
        """
        touched = f"{self.name}/touched/batch={batch}"
        self.store.overwrite(touched, history.changed_keys(self.table.read(before=batch), new))
        keys = self.store.read(touched, T.StructType([HISTORY_SCHEMA[KEY]]))
        # Captures sorted by posting then need not all be read.
        low, high = keys.agg(F.min(KEY), F.max(KEY)).first()
        theirs = captures.where(F.col(KEY).between(F.lit(low), F.lit(high))).join(keys, KEY, "left_semi")
        return self.table.add(batch, history.scd2_history(theirs))

    def correct(self, batch: int, new: DataFrame, captures: DataFrame) -> None:
        """As `take`, and note which versions that added, removed or changed."""
        after = self.take(batch, new, captures)
        before = self.table.read(before=batch).join(after.select(KEY).distinct(), KEY, "left_semi")
        self.store.overwrite(f"{self.name}/corrections/batch={batch}", history.history_changes(before, after))

    def corrections(self) -> DataFrame:
        """What each batch that was taken by `correct` has corrected, with its number in `batch`."""
        schema = T.StructType([*T.StructType.fromDDL(history.HISTORY_CHANGES).fields, T.StructField("batch", T.LongType())])
        return self.store.read_if_any(f"{self.name}/corrections", schema)

    def read(self) -> DataFrame:
        return self.table.read()


# Nightly transform ------------------------------------------------------------------------


def data_tests(raw: DataFrame, latest: DataFrame) -> DataFrame:
    """The not-null tests of raw, typed and deduplicated captures, and ids that are not unique."""
    repeated = quality.check_unique(latest, KEY).select(
        F.lit("deduplicated").alias("relation"),
        F.lit("posting_id unique").alias("column_name"),
        F.col("n").alias("failing_rows"),
        F.lit(False).alias("passed"),
    )
    checks = {
        "raw": (raw, ["posting_id", "title", "loaded_at"]),
        "typed": (typed_captures(raw), ["posting_id", "title"]),
        "deduplicated": (latest, ["posting_id", "title"]),
    }
    return quality.check_not_null(checks).unionByName(repeated)


def nightly_transform(spark: SparkSession, raw: DataFrame, stored: DataFrame, t: datetime, root: str) -> dict:
    """Type and deduplicate captures, snapshot into history, rebuild the models and marts.

    Every output is written below `root` first and all of them are published together at
    the end, so readers never see a fact table from one run beside marts from another. The
    deduplicated captures are written once and read back by the snapshot and both
    dimensions instead of being recomputed. A later run on the same `root` snapshots into the
    history that this one leaves.
    """
    store = TableStore(spark, root)
    written: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        written[name] = store.write_version(name, df)
        return store.read_version(name, written[name], df.schema)

    latest = write("int_postings_deduplicated", latest_capture_per_posting(typed_captures(raw)))
    snapshots = StoredHistory(spark, store.path("snap_postings"), history.typed_history(stored))
    seq = max(snapshots.last_step(), 0) + 1
    snapshots.write_step(seq, latest.where(F.col(KEY).isNotNull()), t)
    new_history = snapshots.history(seq)
    fact = write("fct_postings", marts.enrich_postings(marts.current_postings(new_history)))
    write("dim_companies", marts.dim_companies(latest))
    write("dim_categories", marts.dim_categories(latest))
    write("agg_postings_by_category", marts.agg_postings_by_category(fact))
    write("time_spine", time_spine(spark))
    write("data_tests", data_tests(raw, latest))
    store.mark_published_many(written)
    snapshots.record(seq, t)
    return {"fct_postings": fact, "history": new_history}


def nightly_transform_run(
    spark: SparkSession, data_dir: str, t: datetime = NIGHTLY_AT, root: str | None = None
) -> DataFrame:
    """The whole transform at t; returns the fact table it published."""
    out = nightly_transform(
        spark,
        read_input(spark, data_dir, "raw_postings"),
        read_input(spark, data_dir, "posting_history"),
        t,
        workspace(spark, "nightly", root),
    )
    return out["fct_postings"]
