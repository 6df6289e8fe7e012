"""Loading captures into the raw log: insert-only on posting_id, or append everything.

The insert-only merge never updates a known id: a staging row goes in when its id is NULL
(NULL never matches) or absent from the target. When a batch spans several runs, a new id
goes in only for its earliest run in the batch, with all copies found in that run, which
is what merging the runs one after another in run order gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "posting_id"


def spread_null_key(df: DataFrame, key: str) -> Column:
    """A partitioning key equal to `key`, except that NULL keys are spread by row content.

    Rows with a NULL key never match anything, so they need no common partition; hashing
    the whole row keeps copies of one row together and spreads the rest over all tasks.
    """
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.xxhash64(*df.columns).cast("string")))


def _unknown(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """The rows of `batch` whose key is NULL or not in `target`, with their spread key `_spread`."""
    known = known_keys(target, key).select(F.col(key).alias("_spread"))
    return batch.withColumn("_spread", spread_null_key(batch, key)).join(known, "_spread", "left_anti")


def insert_new(batch: DataFrame, target: DataFrame, key: str = KEY, ts: str = "loaded_at") -> DataFrame:
    """The rows of `batch` an insert-only merge on `key` adds to `target`, run by run.

    The anti-join needs only the target's distinct keys. They are folded map-side before the
    shuffle (a posting captured on every run sends one key per task), and Spark broadcasts
    them instead when their measured size allows. The join and the earliest-run window use
    the same key, in which NULLs are spread, so the batch is shuffled once and no task gets
    all rows without an id.
    """
    fresh = _unknown(batch, target, key)
    first_run = F.min(ts).over(Window.partitionBy("_spread"))
    kept = F.col(key).isNull() | (F.col(ts) == F.col("_first_run"))
    return fresh.withColumn("_first_run", first_run).where(kept).select(*batch.columns)


def insert_new_single_batch(batch: DataFrame, target: DataFrame, key: str = KEY) -> DataFrame:
    """Insert-only merge of one staging batch taken as a whole: every row with a new or NULL id."""
    return _unknown(batch, target, key).select(*batch.columns)


def known_keys(target: DataFrame, key: str = KEY) -> DataFrame:
    """The distinct non-null keys of a table: all an insert-only merge needs to know of it."""
    return target.select(key).where(F.col(key).isNotNull()).distinct()


#: Keys of up to this many bytes in all are given to every task that looks them up.
FEW_BYTES = 64 * 2**20


def keys_to_look_up(rows: DataFrame, key: str = KEY) -> DataFrame:
    """The keys of a small written table, NULL included, for semi- and anti-joins with a large one.

    While they are few, every task gets them all, so the large table is not shuffled.
    """
    size = rows.agg(F.sum(F.coalesce(F.octet_length(key), F.lit(0)) + 64)).first()[0] or 0
    keys = rows.select(key)
    return F.broadcast(keys) if size <= FEW_BYTES else keys
