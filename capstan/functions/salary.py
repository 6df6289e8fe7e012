"""Salary rules of the enriched model, the category mart and the metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Experience bands on salary_max: at least the first bound is Senior, at least the second Mid-Level.
SENIOR_FLOOR = 150000
MID_LEVEL_FLOOR = 120000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_salary(c: str | Column) -> Column:
    """NaN becomes NULL so it can neither pass the both-bounds filter nor rank as Senior."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def round_whole(c: str | Column) -> Column:
    """Round to a whole number, halves away from zero, keeping a double."""
    return F.round(_col(c), 0)


def unrounded_midpoint(lo: str | Column = "salary_min", hi: str | Column = "salary_max") -> Column:
    """Half the sum of the bounds, as the average-salary metric measures it."""
    return (_col(lo) + _col(hi)) / 2


def salary_midpoint(lo: str | Column = "salary_min", hi: str | Column = "salary_max") -> Column:
    """Half the sum of the bounds rounded to a whole number."""
    return round_whole(unrounded_midpoint(lo, hi))


def salary_range(lo: str | Column = "salary_min", hi: str | Column = "salary_max") -> Column:
    """Upper bound minus lower bound; negative for an inverted range."""
    return _col(hi) - _col(lo)


def experience_level(hi: str | Column = "salary_max") -> Column:
    x = _col(hi)
    return (
        F.when(x >= SENIOR_FLOOR, F.lit("Senior"))
        .when(x >= MID_LEVEL_FLOOR, F.lit("Mid-Level"))
        .otherwise(F.lit("Junior"))
    )
