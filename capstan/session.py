"""Session settings the jobs are written for.

The jobs read zone-less timestamps and compare wall-clock instants, so the session runs in
UTC. Adaptive execution re-plans joins and partition counts from measured sizes, splits
skewed join partitions, and coalesces the small partitions of small steps. Shuffle
partitions and input split size should be sized so that a task's share fits in executor
memory at the target scale: about 128-256 MB per shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder; the caller keeps the final say."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
