"""Parquet tables: reading inputs and writing derived tables.

Every derived table is written to a path of its own and read back, which
cuts the lineage: later stages and retries start from files instead of
recomputing the whole plan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete the shuffle files of each query run inside when that
    query ends. Otherwise they stay until the driver next collects garbage,
    and a job of many written tables fills the executors' disks."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_freed(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, which jobs append to; no rows before
    the first write. The declared schema also reads a table whose files have
    all been expired."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        # The filter makes the plan an empty relation; without it, reading no
        # rows is a job with a task for every core of the cluster.
        return spark.createDataFrame([], schema).where(F.lit(False))


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``; existing files stay."""
    df.write.mode("append").parquet(path)
