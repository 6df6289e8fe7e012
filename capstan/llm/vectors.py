"""Checks and layout shared by the operators on vectors."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good, F.lit(False))


def as_matrix(vectors: Iterable[np.ndarray], width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = list(vectors)
    width = max([width, *map(len, vectors)])
    if all(len(v) == width for v in vectors):
        return np.array(vectors, np.float64).reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows
