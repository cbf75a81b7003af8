"""Session settings for large inputs.

The jobs are declared with the DataFrame API and leave physical choices to
Spark. On a cluster reading many terabytes, these settings let adaptive
execution size shuffle partitions from runtime statistics, split skewed
partitions, and keep scan splits at a size that fits executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None,
                         **overrides: str) -> None:
    """Set the settings above on a running session (session-level SQL settings only).

    ``shuffle_partitions`` is the initial number before adaptive coalescing;
    on a cluster it is usually a small multiple of the total executor cores.
    """
    for key, value in {**SCALE_SETTINGS, **overrides}.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
