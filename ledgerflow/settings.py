"""Session settings for large runs.

The jobs are written so that Spark's adaptive execution can do its work:
partial aggregates before every shuffle, joins whose small side is
broadcast only under the size threshold, and skewed join keys split at run
time. These settings turn that on and size partitions so each task's share
of a shuffle fits comfortably in executor memory.

:func:`apply` sets a value only where the session was launched without it,
so a cluster's own tuning always wins.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024**2

# Bytes of shuffle data (and of scan input) one task should handle.
TARGET_PARTITION_BYTES = 128 * MIB

BASE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.parquet.filterPushdown": "true",
    # A lookup semi-joins the whole log with the requested keys; a runtime
    # bloom filter built from the keys prunes log rows before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Trim ranking windows before their shuffle whatever number of versions
    # is asked for; by default Spark stops doing so above 1000.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions(shuffle_bytes: int, *, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 200) -> int:
    """Partitions for a shuffle of about ``shuffle_bytes``: one per
    ``target_bytes``, never fewer than ``minimum``. Adaptive execution
    merges partitions that turn out small, so erring high is cheap."""
    if shuffle_bytes < 0:
        raise ValueError("shuffle_bytes must not be negative")
    return max(minimum, math.ceil(shuffle_bytes / target_bytes))


def scale_settings(shuffle_bytes: int | None = None) -> dict[str, str]:
    """The settings for a run whose largest shuffle moves about
    ``shuffle_bytes`` (for log resolution: the log's size after map-side
    combining, at most the bytes of the columns read)."""
    settings = dict(BASE_SETTINGS)
    if shuffle_bytes is not None:
        n = str(shuffle_partitions(shuffle_bytes))
        settings["spark.sql.shuffle.partitions"] = n
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = n
    return settings


def apply(spark: SparkSession, shuffle_bytes: int | None = None) -> dict[str, str]:
    """Set :func:`scale_settings` on ``spark`` where the launch configuration
    does not name the key; returns what was set."""
    launched = spark.sparkContext.getConf()
    applied = {k: v for k, v in scale_settings(shuffle_bytes).items() if not launched.contains(k)}
    for key, value in applied.items():
        spark.conf.set(key, value)
    return applied
