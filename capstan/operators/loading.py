"""The loader's audit: pages landed, failed and read, and postings obtained per run and term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_TERM = ["loaded_at", "term"]


def load_audit(walked: DataFrame) -> DataFrame:
    """Counts per (run, term) from the replayed page walk (one row per distinct landed page).

    postings is the number of flattened capture rows: the result counts of the pages read.
    """
    return walked.groupBy(*RUN_TERM).agg(
        F.count(F.lit(1)).alias("pages_landed"),
        F.count_if(F.col("failed")).alias("pages_failed"),
        F.count_if(F.col("kept")).alias("pages_read"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("n_results"))), F.lit(0)).cast("bigint").alias("postings"),
    )
