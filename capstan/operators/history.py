"""Type 2 history of postings: snapshot steps, one-pass rebuilds, point-in-time reads, checks.

Tracked columns (salary_min, salary_max, description by default) open a new version when
they change, NULL being equal only to NULL. Intervals are half-open, [valid_from, valid_to),
and an open version has a NULL valid_to. Keys absent from a snapshot's source stay open.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.functions import clean_salary, ntz_literal, parse_created, row_changed, scd_id
from capstan.operators.dedup import TIEBREAK_COLUMNS, dedup_latest
from capstan.schemas import HISTORY_COLUMNS, MODEL_COLUMNS

KEY = "posting_id"
TRACKED = ("salary_min", "salary_max", "description")


def _ts(t: datetime | str | Column) -> Column:
    if isinstance(t, Column):
        return t.cast("timestamp_ntz")
    return ntz_literal(t)


def typed_history(stored: DataFrame) -> DataFrame:
    """A stored history in model column order, created typed and NaN salaries as NULL."""
    return stored.select(
        KEY,
        "title",
        "company",
        "location",
        clean_salary("salary_max").alias("salary_max"),
        clean_salary("salary_min").alias("salary_min"),
        "description",
        parse_created("created").alias("created"),
        "category",
        "redirect_url",
        "loaded_at",
        "scd_id",
        "updated_at",
        "valid_from",
        "valid_to",
    )


def scd2_snapshot_step(
    history: DataFrame,
    source: DataFrame,
    t: datetime | str | Column,
    key: str = KEY,
    check_cols: Sequence[str] = TRACKED,
) -> DataFrame:
    """One snapshot at time t of a source that is unique on `key` into a typed history.

    New keys open a version; a key whose open version differs in a tracked column has it
    closed at t and a new version opened at t; everything else is returned unchanged.
    Closed versions never meet the joins: only open versions and the source are shuffled, both
    by key. Should a malformed history have several open versions of a key, each is compared
    on its own and the key still gets one new version.
    """
    at = _ts(t)
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    s = source.select(F.col(key).alias("_key"), F.struct(*MODEL_COLUMNS).alias("s"))
    changed = row_changed([F.col(c) for c in check_cols], [F.col(f"s.{c}") for c in check_cols])
    compared = open_.join(s, F.col(key) == F.col("_key"), "left").withColumn("_changed", F.col("s").isNotNull() & changed)
    old = compared.withColumn("valid_to", F.when(F.col("_changed"), at))
    known = compared.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.bool_or("_changed").alias("_changed"))
    opening = s.join(known, "_key", "left").where(F.coalesce("_changed", F.lit(True)))
    new = opening.select(
        *[F.col(f"s.{c}").alias(c) for c in MODEL_COLUMNS],
        scd_id(F.col(f"s.{key}"), at).alias("scd_id"),
        at.alias("updated_at"),
        at.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return (
        closed.select(*HISTORY_COLUMNS)
        .unionByName(old.select(*HISTORY_COLUMNS))
        .unionByName(new.select(*HISTORY_COLUMNS))
    )


def touched_keys(
    versions: DataFrame, source: DataFrame, key: str = KEY, check_cols: Sequence[str] = TRACKED, step: str = "seq"
) -> DataFrame:
    """The keys of a snapshot's source that get a new version, as scd2_snapshot_step would find.

    `versions` were open when they were written; of each key only those of its last `step` still
    count. Texts are compared by their SHA-256, so that no long text is shuffled to find the few
    keys that changed.
    """
    texts = {f.name for f in source.schema.fields if isinstance(f.dataType, T.StringType)}
    marks = [F.unhex(F.sha2(c, 256)).alias(c) if c in texts else F.col(c) for c in check_cols]
    new = source.select(key, F.struct(*marks).alias("_new"))
    old = versions.select(F.col(key).alias("_key"), step, F.struct(*marks).alias("_old"))
    changed = row_changed([F.col(f"_old.{c}") for c in check_cols], [F.col(f"_new.{c}") for c in check_cols])
    last = F.max(F.struct(step, changed.alias("changed")))
    compared = new.join(old, F.col(key) == F.col("_key"), "left").groupBy(key).agg(last.alias("_last"))
    return compared.where(F.col("_last")[step].isNull() | F.col("_last.changed")).select(key)


def dedup_per_key_and_run(typed: DataFrame, key: str = KEY, ts: str = "loaded_at") -> DataFrame:
    """One capture per key and run, chosen by the latest-capture tie-break, in model columns."""
    order = [F.col(c).asc_nulls_last() for c in TIEBREAK_COLUMNS]
    return dedup_latest(typed, [key, ts], order).select(*MODEL_COLUMNS)


def scd2_history(
    typed: DataFrame,
    key: str = KEY,
    check_cols: Sequence[str] = TRACKED,
    ts: str = "loaded_at",
) -> DataFrame:
    """The whole history from a typed capture log in one pass, as if snapshotted at every run.

    Per key and run the capture kept is the one the latest-capture rule picks. A version
    starts at a key's first run and at every run whose tracked columns differ from the
    previous run's; it ends where the next version starts. All three windows share one
    partitioning by key, so the log is shuffled once.
    """
    by_key = Window.partitionBy(key).orderBy(F.col(ts), *[F.col(c).asc_nulls_last() for c in TIEBREAK_COLUMNS])
    in_order = Window.partitionBy(key).orderBy(ts)
    runs = (
        typed.where(F.col(key).isNotNull())
        .withColumn("_prev_ts", F.lag(ts).over(by_key))
        .where(F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col(ts)))
    )
    prev = [F.lag(c).over(in_order) for c in check_cols]
    starts = (
        runs.withColumn("_first", F.lag(ts).over(in_order).isNull())
        .withColumn("_changed", row_changed(prev, [F.col(c) for c in check_cols]))
        .where(F.col("_first") | F.col("_changed"))
    )
    return starts.select(
        *MODEL_COLUMNS,
        scd_id(F.col(key), F.col(ts)).alias("scd_id"),
        F.col(ts).alias("updated_at"),
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(in_order).alias("valid_to"),
    )


def changed_keys(history: DataFrame, new: DataFrame, key: str = KEY, check_cols: Sequence[str] = TRACKED) -> DataFrame:
    """The keys whose history typed captures `new` may change, wherever in time they belong.

    A capture changes nothing when it repeats the tracked columns of the version that was valid
    then. At the start of a version it may, as the version has its other columns from there.
    """
    seen = dedup_per_key_and_run(new.where(F.col(key).isNotNull()), key).select(key, "loaded_at", F.struct(*check_cols).alias("_new"))
    known = history.select(F.col(key).alias("_key"), "valid_from", "valid_to", F.struct(*check_cols).alias("_old"))
    same = ~row_changed([F.col(f"_old.{c}") for c in check_cols], [F.col(f"_new.{c}") for c in check_cols])
    within = (F.col("valid_from") < F.col("loaded_at")) & (F.col("valid_to").isNull() | (F.col("loaded_at") < F.col("valid_to")))
    return seen.join(known, (F.col(key) == F.col("_key")) & within & same, "left_anti").select(key).distinct()


HISTORY_CHANGES = "scd_id string, posting_id string, valid_from timestamp_ntz, change string, old_valid_to timestamp_ntz, new_valid_to timestamp_ntz"


def history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The versions that were added to a history, removed from it, or got another end."""
    old = before.select("scd_id", F.struct(KEY, "valid_from", "valid_to").alias("_old"))
    new = after.select("scd_id", F.struct(KEY, "valid_from", "valid_to").alias("_new"))
    both = old.join(new, "scd_id", "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    version = F.coalesce("_new", "_old")
    return both.select(
        "scd_id", version[KEY].alias(KEY), version["valid_from"].alias("valid_from"), change.alias("change"),
        F.col("_old.valid_to").alias("old_valid_to"), F.col("_new.valid_to").alias("new_valid_to"),
    )


def valid_at(t: Column) -> Column:
    return (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))


def history_as_of(history: DataFrame, t: datetime | str) -> DataFrame:
    """Every version valid at instant t; at most one per key in a well-formed history."""
    return history.where(valid_at(_ts(t)))


def history_at_instants(history: DataFrame, instants: Sequence[datetime | str], name: str = "as_of") -> DataFrame:
    """Each version once per listed instant at which it was valid, with the instant in `name`.

    The instants are a short list given by the caller; each row tests them in place, so
    there is no join and no shuffle.
    """
    arr = F.array(*[_ts(i) for i in instants])
    return history.select("*", F.explode(F.filter(arr, lambda i: valid_at(i))).alias(name))


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("valid_to").isNull())


def version_counts(history: DataFrame, key: str = KEY) -> DataFrame:
    """History depth per key: versions, first and last start, and how many are open."""
    return history.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
    )


def integrity_issues(history: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key and shape problem: several_open, overlap, empty_interval, bad_scd_id."""
    end = F.coalesce(F.col("valid_to"), ntz_literal(datetime(9999, 12, 31)))
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    w = Window.partitionBy(key).orderBy("valid_from", end)
    prior_end = F.max(F.when(nonempty, end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    open_count = F.count_if(F.col("valid_to").isNull()).over(Window.partitionBy(key))
    flagged = history.select(
        key,
        F.filter(
            F.array(
                F.when(open_count > 1, F.lit("several_open")),
                F.when(nonempty & (F.col("valid_from") < prior_end), F.lit("overlap")),
                F.when(~nonempty, F.lit("empty_interval")),
                F.when(~F.col("scd_id").eqNullSafe(scd_id(F.col(key), F.col("valid_from"))), F.lit("bad_scd_id")),
            ),
            lambda x: x.isNotNull(),
        ).alias("issues"),
    )
    return flagged.select(key, F.explode("issues").alias("issue")).distinct()


def salary_changes(history: DataFrame, key: str = KEY) -> DataFrame:
    """Versions whose bounds differ from the previous version's, with old and new bounds."""
    w = Window.partitionBy(key).orderBy("valid_from")
    lo, hi = F.col("salary_min"), F.col("salary_max")
    old_lo, old_hi = F.lag(lo).over(w), F.lag(hi).over(w)
    steps = history.select(
        key,
        F.col("valid_from").alias("changed_at"),
        old_lo.alias("old_salary_min"),
        lo.alias("new_salary_min"),
        old_hi.alias("old_salary_max"),
        hi.alias("new_salary_max"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
    )
    moved = row_changed(
        [F.col("old_salary_min"), F.col("old_salary_max")], [F.col("new_salary_min"), F.col("new_salary_max")]
    )
    return steps.where(F.col("_has_prev") & moved).drop("_has_prev")
