"""Text helpers of the enriched model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREVIEW_LENGTH = 100


def description_preview(c: str | Column = "description", length: int = PREVIEW_LENGTH) -> Column:
    """The first `length` Unicode code points; white space kept, NULL stays NULL."""
    x = F.col(c) if isinstance(c, str) else c
    return F.substring(x, 1, length)
