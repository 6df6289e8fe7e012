"""Daily operation over lasting tables: load a landed run, snapshot it, publish the models, report.

Each run is one numbered step. A step writes folders of its own and counts only once it was
recorded, as its last act; so a job that was stopped anywhere repeats the open step and ends
with the same tables, and a loaded run is never loaded again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.operators import marts
from capstan.operators.dedup import latest_capture_per_posting
from capstan.operators.history import typed_history
from capstan.operators.loading import load_audit
from capstan.operators.merge import keys_to_look_up
from capstan.operators.staging import typed_captures
from capstan.plans.history import StoredHistory, data_tests
from capstan.plans.materialize import at_once, write_dimensions, write_facts
from capstan.schemas import CATEGORY_REPORT_SCHEMA, CURRENT_COLUMNS, HISTORY_SCHEMA, MODEL_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from capstan.sources import pages
from capstan.sources.tables import TableStore, read_input, workspace

KEY = "posting_id"
LATEST = "intermediate/latest_capture_per_posting"
CURRENT = "intermediate/current_postings"
MART = "marts/agg_postings_by_category"
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("term", T.StringType()),
        *(T.StructField(name, T.LongType()) for name in ("pages_landed", "pages_failed", "pages_read", "postings")),
    ]
)


class DailyRuns:
    """The raw log, staging, history and models of a daily operation, below `root`.

    `raw`, `staged` and `stored_history` are the tables as they were before the first run. They
    are read in place; what the runs add lies in `root`, in one folder per table and step. With
    `keep`, only the models of the last so many runs stay readable, for going back after a bad run.
    """

    def __init__(self, spark: SparkSession, root: str, raw: DataFrame, staged: DataFrame, stored_history: DataFrame, keep: int | None = None):
        self.spark, self.keep = spark, keep
        self.store = TableStore(spark, root)
        self.raw_before, self.staged_before = raw.select(*RAW_COLUMNS), staged.select(*RAW_COLUMNS)
        self.history = StoredHistory(spark, self.store.path("snapshots/posting_history"), typed_history(stored_history))

    def _write(self, table: str, seq: int, rows: DataFrame) -> DataFrame:
        self.store.overwrite(f"{table}/seq={seq}", rows)
        return self.store.read(f"{table}/seq={seq}", rows.schema)

    def _added(self, table: str, schema: T.StructType) -> DataFrame:
        """What the completed steps have added to `table`."""
        done = self.history.last_step()
        if done < 1:
            return self.spark.createDataFrame([], schema)
        numbered = T.StructType([*schema.fields, T.StructField("seq", T.IntegerType())])
        return self.store.read(table, numbered).where(F.col("seq") <= done).drop("seq")

    def raw(self) -> DataFrame:
        """The raw log, with every capture loaded so far."""
        return self.raw_before.unionByName(self._added("raw/raw_postings", RAW_SCHEMA))

    def reports(self) -> DataFrame:
        """The category mart as it was published after each run."""
        return self._added("category_reports", CATEGORY_REPORT_SCHEMA)

    def audits(self) -> DataFrame:
        """Pages landed, failed and read per run and term, runs without postings included."""
        return self.store.read("run_audit", AUDIT_SCHEMA)

    def _audit(self, parsed: DataFrame) -> None:
        """Keep the load audit of each run in `parsed`; one that was kept for the same run before is replaced."""
        audit = load_audit(pages.page_walk(pages.page_facts(parsed))).repartition("loaded_at")
        audit.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("loaded_at").parquet(self.store.path("run_audit"))

    def _land(self, landed: DataFrame, runs: list[datetime], folder: str) -> DataFrame:
        """Read the pages of all `runs` in one go and keep their audits; their postings, parted by run in `folder`."""
        seq = max(self.history.last_step(), 0) + 1
        parsed = self._write("parsed_pages", seq, pages.parse_bodies(landed.where(F.col("loaded_at").isin(runs))))
        postings = pages.raw_rows(pages.flatten_parsed(parsed))
        at_once(self.spark, lambda: self._audit(parsed), lambda: self.store.overwrite(folder, postings, "loaded_at"))
        self.store.remove(f"parsed_pages/seq={seq}")
        return self.store.read(folder, RAW_SCHEMA)

    def load(self, postings: DataFrame, runs: list[datetime]) -> bool:
        """Load the postings of `runs`, of which the last is the newest; False if there are none."""
        done = max(self.history.last_step(), 0)
        seq, t = done + 1, runs[-1]
        staged = self._write("staging", seq, postings.where(F.col("loaded_at").isin(runs)).select(*RAW_COLUMNS))
        if staged.isEmpty():
            return False
        batch = staged if done else self.staged_before.unionByName(staged)
        captured = typed_captures(batch).select(*MODEL_COLUMNS)
        versions: dict[str, str] = {}

        def write(name: str, df: DataFrame) -> DataFrame:
            versions[name] = self.store.write_version(name, df, seq)
            return self.store.read_version(name, versions[name], df.schema)

        def follow_latest(latest: DataFrame) -> None:
            tests = data_tests(batch, latest)
            at_once(self.spark, lambda: write_dimensions(write, latest), lambda: self._write("data_tests", seq, tests))

        def first_facts(latest: DataFrame) -> None:
            self.history.write_step(seq, latest.where("posting_id is not null"), t)
            write_facts(write, marts.current_postings(self.history.history(seq)))

        def next_facts(newest: DataFrame, keys: DataFrame) -> None:
            self.history.write_step(seq, newest.where("posting_id is not null"), t, keys)
            changed, written = self.history.changes(seq)
            current = self._before(CURRENT, seq, CURRENT_COLUMNS).join(changed, KEY, "left_anti")
            write_facts(write, current.unionByName(marts.current_postings(written)))

        def append() -> None:
            self._write("raw/raw_postings", seq, batch)

        if done:
            # Only postings that this run captured can differ from the run before: they are worked
            # out anew, and all others are copied from the models of that run.
            before, keys = self._before(LATEST, seq, MODEL_COLUMNS), keys_to_look_up(captured)
            same = before[KEY].eqNullSafe(F.col("_key"))  # captures without an id are one group
            known, others = (before.join(keys.withColumnRenamed(KEY, "_key"), same, how) for how in ("left_semi", "left_anti"))
            newest = self._write("recaptured", seq, latest_capture_per_posting(known.unionByName(captured)))
            at_once(
                self.spark,
                append,
                lambda: follow_latest(write(LATEST, others.unionByName(newest))),
                lambda: next_facts(newest, keys),
            )
        else:
            known = typed_captures(self.raw_before).select(*MODEL_COLUMNS)
            latest = write(LATEST, latest_capture_per_posting(known.unionByName(captured)))
            at_once(self.spark, append, lambda: follow_latest(latest), lambda: first_facts(latest))
        self.store.mark_published_many(versions)

        mart = self.store.read_published(MART, T.StructType(CATEGORY_REPORT_SCHEMA.fields[1:]))
        report = mart.select(F.lit(t).cast("timestamp_ntz").alias("loaded_at"), "*")
        self._write("category_reports", seq, report)
        self.history.record(seq, *runs)
        self._clear(seq)
        return True

    def _before(self, name: str, seq: int, columns: list[str]) -> DataFrame:
        """A model as the step before `seq` published it."""
        schema = T.StructType([HISTORY_SCHEMA[column] for column in columns])
        return self.store.read_version(name, self.store.numbered_version(name, seq - 1), schema)

    def _clear(self, seq: int) -> None:
        """Empty staging after a finished run, drop what only that run needed, and retire old versions."""
        self.store.truncate(f"staging/seq={seq}", RAW_SCHEMA)
        self.store.remove(f"recaptured/seq={seq}")
        if self.keep:
            self.store.keep_versions(self.keep)

    def kept_reports(self) -> DataFrame:
        """The category mart of every run whose models are still there, read from its own version."""
        runs = {r.seq: r.run_at for r in self.history.progress().groupBy("seq").agg(F.max("run_at").alias("run_at")).collect()}
        schema, found = T.StructType(CATEGORY_REPORT_SCHEMA.fields[1:]), self.spark.createDataFrame([], CATEGORY_REPORT_SCHEMA)
        for version in self.store.all_versions().get(MART, []):
            if at := runs.pop(int(version.rsplit("-", 1)[1]), None):
                mart = self.store.read_version(MART, version, schema)
                found = found.unionByName(mart.select(F.lit(at).cast("timestamp_ntz").alias("loaded_at"), "*"))
        return found

    def run(self, landed: DataFrame, most: int | None = None) -> DataFrame:
        """Load every landed run not loaded yet, in time order, at most `most` of them; all reports.

        A run that lands after a later one was loaded goes in with the next run: the history
        cannot take a snapshot of the past.
        """
        loaded = {r.run_at for r in self.history.progress().collect()}
        waiting = sorted({r.loaded_at for r in landed.select("loaded_at").distinct().collect()} - loaded)
        late = [run for run in waiting if loaded and run < max(loaded)]
        if most == 0 or len(late) == len(waiting):
            return self.reports()
        postings = self._land(landed, waiting, "landed_postings")
        for run in waiting[len(late) :]:
            if most == 0:
                break
            if self.load(postings, [*late, run]):
                late = []
                most = None if most is None else most - 1
        self.store.remove("landed_postings")
        return self.reports()


def daily_runs_end_to_end(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load, snapshot and publish every landed run on top of the day before; the category report after each.

    With `root`, the tables last there, and a later call takes only runs that it has not seen.
    """
    before = [read_input(spark, data_dir, name) for name in ("raw_postings", "staged_postings", "posting_history")]
    return DailyRuns(spark, workspace(spark, "daily", root), *before).run(read_input(spark, data_dir, "landed_pages"))


def published_versions_kept(spark: SparkSession, data_dir: str, keep: int = 3, root: str | None = None) -> DataFrame:
    """Daily operation with bounded storage: the category mart as each of the last `keep` runs published it."""
    before = [read_input(spark, data_dir, name) for name in ("raw_postings", "staged_postings", "posting_history")]
    daily = DailyRuns(spark, workspace(spark, "daily", root), *before, keep=keep)
    daily.run(read_input(spark, data_dir, "landed_pages"))
    return daily.kept_reports()
