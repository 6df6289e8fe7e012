"""Change detection and version ids for type 2 history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_changed(old: Sequence[Column], new: Sequence[Column]) -> Column:
    """True when any pair differs, NULL being equal only to NULL."""
    diffs = [~a.eqNullSafe(b) for a, b in zip(old, new, strict=True)]
    return reduce(lambda x, y: x | y, diffs)


def scd_id(key: str | Column = "posting_id", valid_from: str | Column = "valid_from") -> Column:
    """Lowercase hex MD5 of the key, a vertical bar and the version start as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    k = F.col(key) if isinstance(key, str) else key
    ts = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat(k, F.lit("|"), F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")))
