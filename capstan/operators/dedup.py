"""Latest capture per posting, repeated captures, and the insert-only view of the capture log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstan.operators.merge import spread_null_key
from capstan.schemas import MODEL_COLUMNS, RAW_COLUMNS

KEY = "posting_id"
# Tie-break among captures of one posting in one run: the remaining columns in model order.
TIEBREAK_COLUMNS = [c for c in MODEL_COLUMNS if c not in (KEY, "loaded_at")]


def newest_first(ts: str = "loaded_at", tiebreak: Sequence[str] = TIEBREAK_COLUMNS) -> list[Column]:
    """Newest capture first, then the smallest by the tie-break columns, NULL after any value."""
    return [F.col(ts).desc()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under `order`.

    Written as row_number() == 1 so that Spark plans a partial group limit before the
    shuffle: each map task forwards at most one row per key, which keeps a hot key (such
    as the NULL id group) from flooding one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_capture_per_posting(typed: DataFrame) -> DataFrame:
    """One whole row per posting id (all NULL ids form one group): its most recent capture."""
    return dedup_latest(typed, [KEY], newest_first()).select(*MODEL_COLUMNS)


def duplicate_captures(raw: DataFrame) -> DataFrame:
    """Groups of captures equal in all 11 columns, with the group size, when it is at least two.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, and aggregates map-side
    first, so a heavily repeated row costs one partial count per task.
    """
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def first_captures(raw: DataFrame) -> DataFrame:
    """What the insert-only load would have kept: each id's first run with all its copies.

    Rows with a NULL id are always kept, as the insert-only merge never matches them; their
    window partitions are spread by row content so that they never pile up in one task.
    """
    first_run = F.min("loaded_at").over(Window.partitionBy(spread_null_key(raw, KEY)))
    kept = F.col(KEY).isNull() | (F.col("loaded_at") == F.col("_first"))
    return raw.withColumn("_first", first_run).where(kept).select(*RAW_COLUMNS)
