"""Typing of the API's created text and truncation of dates to metric grains."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of created: a calendar date, optionally a clock time with a fraction,
# optionally a trailing Z or +hh:mm / -hh:mm offset that is dropped without shifting.
CREATED_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created(c: str | Column) -> Column:
    """ISO-8601 text to a zone-less timestamp, NULL for anything else.

    A date alone is midnight. Impossible dates or times (2026-02-30, 25:00:00) are NULL,
    as are empty text and every other layout such as dd/mm/yyyy.
    """
    text = _col(c)
    # Up to 20 characters there is neither a fraction nor a numeric offset, so nothing has to be searched for.
    clock = F.regexp_extract(text, CREATED_PATTERN, 2)
    local = F.when(F.length(text) <= 20, F.substring(text, 1, 19)).otherwise(F.concat(F.substring(text, 1, 10), F.lit(" "), clock))
    return F.when(text.rlike(CREATED_PATTERN), local.try_cast("timestamp_ntz"))


def to_day(c: str | Column) -> Column:
    """Timestamp or ISO text to its calendar date."""
    return F.to_date(_col(c))


GRAINS = ("day", "week", "month", "quarter", "year")


def time_grain(c: str | Column, grain: str) -> Column:
    """The first day of the grain holding the date of c; weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    day = to_day(c)
    return day if grain == "day" else F.trunc(day, grain)


def ntz_literal(t: datetime | str) -> Column:
    """A zone-less timestamp literal with exactly this wall-clock time, whatever the session zone."""
    text = t.isoformat(sep=" ") if isinstance(t, datetime) else str(t)
    return F.lit(text).cast("timestamp_ntz")


EPOCH = datetime(1970, 1, 1)


def micros_since_epoch(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, computed without any zone."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), _col(c))
