"""Declared schemas and column orders of every stored relation.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
DBL = T.DoubleType()
TS = T.TimestampNTZType()

# Raw capture log and staging table: one row per posting per run it was seen.
RAW_COLUMNS = [
    "posting_id",
    "title",
    "company",
    "location",
    "salary_min",
    "salary_max",
    "description",
    "created",
    "category",
    "redirect_url",
    "loaded_at",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("posting_id", STR),
        T.StructField("title", STR),
        T.StructField("company", STR),
        T.StructField("location", STR),
        T.StructField("salary_min", DBL),
        T.StructField("salary_max", DBL),
        T.StructField("description", STR),
        T.StructField("created", STR),
        T.StructField("category", STR),
        T.StructField("redirect_url", STR),
        T.StructField("loaded_at", TS),
    ]
)

# From the deduplicated model on, salary_max precedes salary_min and created is typed.
MODEL_COLUMNS = [
    "posting_id",
    "title",
    "company",
    "location",
    "salary_max",
    "salary_min",
    "description",
    "created",
    "category",
    "redirect_url",
    "loaded_at",
]

VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]
HISTORY_COLUMNS = MODEL_COLUMNS + VERSION_COLUMNS
CURRENT_COLUMNS = MODEL_COLUMNS + ["valid_from", "valid_to"]
ENRICHED_COLUMNS = CURRENT_COLUMNS + ["salary_midpoint", "experience_level", "description_preview"]

# The stored history keeps the raw column order and created as text.
STORED_HISTORY_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("scd_id", STR),
        T.StructField("updated_at", TS),
        T.StructField("valid_from", TS),
        T.StructField("valid_to", TS),
    ]
)

# History as the snapshot jobs write it: model order, typed created.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("posting_id", STR),
        T.StructField("title", STR),
        T.StructField("company", STR),
        T.StructField("location", STR),
        T.StructField("salary_max", DBL),
        T.StructField("salary_min", DBL),
        T.StructField("description", STR),
        T.StructField("created", TS),
        T.StructField("category", STR),
        T.StructField("redirect_url", STR),
        T.StructField("loaded_at", TS),
        T.StructField("scd_id", STR),
        T.StructField("updated_at", TS),
        T.StructField("valid_from", TS),
        T.StructField("valid_to", TS),
    ]
)

# One row per landed response page of the job-board search API.
LANDED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("loaded_at", TS),
        T.StructField("term", STR),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", STR),
        T.StructField("body", STR),
    ]
)

_DISPLAY_NAME = T.StructType([T.StructField("display_name", STR)])

# The fields of a posting document the loader keeps; other keys are ignored.
POSTING_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", STR),
        T.StructField("title", STR),
        T.StructField("company", _DISPLAY_NAME),
        T.StructField("location", _DISPLAY_NAME),
        T.StructField("salary_min", DBL),
        T.StructField("salary_max", DBL),
        T.StructField("description", STR),
        T.StructField("created", STR),
        T.StructField("category", T.StructType([T.StructField("label", STR)])),
        T.StructField("redirect_url", STR),
    ]
)

# A response page body: the postings and the page count the API reports.
PAGE_BODY_SCHEMA = T.StructType(
    [
        T.StructField("results", T.ArrayType(T.StringType())),
        T.StructField("pagecount", T.DoubleType()),
    ]
)

LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("labelled_at", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

# Input tables by name, as stored under a data folder.
TABLE_SCHEMAS = {
    "raw_postings": RAW_SCHEMA,
    "staged_postings": RAW_SCHEMA,
    "posting_history": STORED_HISTORY_SCHEMA,
    "landed_pages": LANDED_PAGES_SCHEMA,
    "labelled_postings": LABELLED_SCHEMA,
}

#: The category mart as it was after a run.
CATEGORY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("category", T.StringType()),
        T.StructField("posting_count", T.LongType()),
        T.StructField("company_count", T.LongType()),
        *(T.StructField(name, T.DoubleType()) for name in ("avg_salary", "min_salary", "max_salary", "avg_range")),
    ]
)
