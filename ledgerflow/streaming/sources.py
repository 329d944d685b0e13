"""Streaming sources of broker records.

Records have the columns a Kafka source delivers: ``key`` and ``value``
bytes, ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``. In production the stream comes from the broker; files
of records with the same columns (for example a topic export) stream
through Spark's file source with identical downstream code.

Both sources bound the size of a micro-batch. A pipeline that starts on a
large backlog (a new deployment, or a restart after a long outage) then
works through it in a series of batches of predictable size instead of
one batch holding the whole topic, which each batch caches while it
writes its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


# Upper bounds of one micro-batch: records taken from the broker, or bytes
# of record files. Either keeps a batch to a few tens of GiB of messages.
MAX_OFFSETS_PER_TRIGGER = 50_000_000
MAX_BYTES_PER_TRIGGER = 16 * 1024**3


def broker_stream(
    spark: SparkSession, servers: str, topic: str, *, max_offsets_per_trigger: int = MAX_OFFSETS_PER_TRIGGER
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset, at most
    ``max_offsets_per_trigger`` records per micro-batch (needs Spark's Kafka
    connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        .load()
    )


# Spark skips files this much older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def record_file_stream(
    spark: SparkSession,
    path: str,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files of broker records found at ``path`` (a folder or
    a glob). Every file present when the query first starts is read, which
    is the earliest offset of this source; files added later arrive in later
    batches, however old they are: the query remembers each file it has read
    instead of skipping files by age.

    A micro-batch takes files up to ``max_bytes_per_trigger`` bytes (at
    least one file), or exactly ``max_files_per_trigger`` files when that is
    given instead."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def table_file_glob(data_dir: str, name: str) -> str:
    """Glob of a table stored as ``<name>.parquet`` (one file or a folder).
    It matches no other name; a stream doesn't take a plain path to a file."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    return records.where(F.col("topic") == F.lit(topic))


def records_as_text(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text; NULL stays NULL."""
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
