"""Models kept current while captures or landed pages arrive as a stream.

A micro-batch changes few rows of a large table. Tables by posting therefore gather a small layer
of files per batch, which readers merge and a later step folds together; tables by run are split
by run date, and a batch rewrites only the dates that it touches. What a batch adds is kept under
the batch's number, so one that is repeated after a stop changes nothing. No stream holds state
of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.operators import captures as capture_reports
from capstan.operators.dedup import latest_capture_per_posting
from capstan.operators.loading import load_audit
from capstan.operators.staging import typed_captures
from capstan.plans.history import CorrectedHistory
from capstan.schemas import HISTORY_SCHEMA, MODEL_COLUMNS, RAW_SCHEMA
from capstan.sources.layers import LayeredTable
from capstan.sources.pages import page_facts, page_walk, parse_bodies
from capstan.sources.tables import TableStore

KEY = "posting_id"

#: Layers that tables by posting gather before they are folded into one.
MOST_LAYERS = 16

_MODEL_SCHEMA = T.StructType(HISTORY_SCHEMA.fields[: len(MODEL_COLUMNS)])
_EPOCH = T.StructField("epoch", T.LongType())
_RUN_DATE = T.StructField("run_date", T.DateType())


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files below `path` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run_query(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        df.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType([*schema.fields, *fields])


def _parts(df: DataFrame, part: str) -> list:
    """The parts of a table that the rows of `df` fall into: few, as run dates are."""
    return [r[0] for r in df.select(part).distinct().collect()]


def _replace(store: TableStore, name: str, rows: DataFrame, *parts: str) -> None:
    """Write `rows` in place of the parts that they fall into; other parts' files stay as they are."""
    writer = rows.hint("rebalance", *parts[:1]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).parquet(store.path(name))


def keep_latest_postings(
    captures: DataFrame, store: TableStore, checkpoint: str, name: str = "latest_postings", most_layers: int = MOST_LAYERS
) -> DataFrame:
    """Maintain the latest capture per posting in table `name` from a stream of raw captures.

    A batch writes the latest of its own captures and looks at no others. Merging decides by
    loaded_at, so a late capture never wins over a newer one, whatever the arrival order.
    """
    table = LayeredTable(store, name, _MODEL_SCHEMA, latest_capture_per_posting)
    _run_query(captures, lambda batch, epoch: table.add(epoch, latest_capture_per_posting(typed_captures(batch))), checkpoint)
    table.compact(most_layers)
    return table.read()


def keep_captures_per_run(
    captures: DataFrame, store: TableStore, checkpoint: str, name: str = "captures_per_run"
) -> DataFrame:
    """Maintain captures per run from a stream; late rows update the run they belong to.

    Each batch adds its captures per run and posting; the report is made once, after the last.
    """
    pairs = T.StructType([RAW_SCHEMA["loaded_at"], RAW_SCHEMA[KEY], T.StructField("_n", T.LongType())])

    def count(batch: DataFrame, epoch: int) -> None:
        store.overwrite(f"{name}_pairs/epoch={epoch}", batch.groupBy("loaded_at", KEY).agg(F.count(F.lit(1)).alias("_n")))

    _run_query(captures, count, checkpoint)
    counted = store.read_if_any(f"{name}_pairs", pairs).groupBy("loaded_at", KEY).agg(F.sum("_n").alias("_n"))
    return store.publish_and_read(name, capture_reports.captures_per_run_from_pairs(counted))


def keep_history(
    captures: DataFrame, store: TableStore, checkpoint: str, name: str = "posting_history", most_layers: int = MOST_LAYERS
) -> DataFrame:
    """Maintain the type 2 history from a capture stream, one snapshot per arriving batch.

    The captures are kept, sorted by posting within a batch. A batch rebuilds the history of those
    postings only that it changes, so a row arriving after later runs is placed by its loaded_at.
    """
    kept = CorrectedHistory(store, name)

    def snapshot(batch: DataFrame, epoch: int) -> None:
        typed = typed_captures(batch).where(F.col(KEY).isNotNull()).select(*MODEL_COLUMNS)
        log = f"{name}_captures/epoch={epoch}"
        store.overwrite(log, typed.repartitionByRange(KEY).sortWithinPartitions(KEY))
        so_far = store.read(f"{name}_captures", _with(_MODEL_SCHEMA, _EPOCH)).where(F.col("epoch") <= epoch)
        kept.take(epoch, store.read(log, _MODEL_SCHEMA), so_far)

    _run_query(captures, snapshot, checkpoint)
    kept.table.compact(most_layers)
    return kept.read()


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("term", T.StringType()),
        T.StructField("pages_landed", T.LongType()),
        T.StructField("pages_failed", T.LongType()),
        T.StructField("pages_read", T.LongType()),
        T.StructField("postings", T.LongType()),
    ]
)


def keep_load_audit(pages: DataFrame, store: TableStore, checkpoint: str, name: str = "load_audit") -> DataFrame:
    """Maintain the load audit while landed pages stream in, late or twice.

    Only small page facts are kept, by run date. A batch replays the walk over the dates it touches.
    """
    facts = f"{name}_pages"

    def publish(batch: DataFrame, epoch: int) -> None:
        new = page_facts(parse_bodies(batch)).withColumn("run_date", F.to_date("loaded_at"))
        _replace(store, facts, new.withColumn("epoch", F.lit(epoch).cast("long")), "run_date", "epoch")
        dates = _parts(batch.select(F.to_date("loaded_at").alias("run_date")), "run_date")
        landed = store.read_if_any(facts, _with(new.drop("run_date").schema, _RUN_DATE, _EPOCH)).where(F.col("run_date").isin(dates))
        audit = load_audit(page_walk(page_facts(landed)))
        _replace(store, name, audit.withColumn("run_date", F.to_date("loaded_at")), "run_date")

    _run_query(pages, publish, checkpoint)
    return store.read_if_any(name, _with(AUDIT_SCHEMA, _RUN_DATE)).drop("run_date")
