"""Staging model: type the raw capture log without filtering it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.functions import clean_salary, parse_created
from capstan.schemas import RAW_COLUMNS


def typed_captures(raw: DataFrame) -> DataFrame:
    """Every capture, copies included, with created as a zone-less timestamp and NaN salaries as NULL."""
    return raw.select(
        "posting_id",
        "title",
        "company",
        "location",
        clean_salary("salary_min").alias("salary_min"),
        clean_salary("salary_max").alias("salary_max"),
        "description",
        parse_created("created").alias("created"),
        "category",
        "redirect_url",
        "loaded_at",
    )


def unparsed_created(raw: DataFrame) -> DataFrame:
    """Captures whose created text is present (empty counts) but does not type as a timestamp."""
    return raw.where(F.col("created").isNotNull() & parse_created("created").isNull()).select(
        "posting_id", "loaded_at", "created"
    )


def raw_columns(df: DataFrame) -> DataFrame:
    return df.select(*RAW_COLUMNS)


def normalize_columns(df: DataFrame, case: str = "upper") -> DataFrame:
    """Rename every column to upper or lower case, for sinks that expect one case."""
    if case not in ("upper", "lower"):
        raise ValueError(f"case must be 'upper' or 'lower', not {case!r}")
    return df.toDF(*[c.upper() if case == "upper" else c.lower() for c in df.columns])
