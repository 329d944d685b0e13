"""Avro data files.

Spark's Avro source is a separate module; it is addressed by its class name
so it works whether or not the short name ``avro`` is registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def upper_case_fields(df: DataFrame) -> DataFrame:
    """Field names in upper case, as a relational import delivers them."""
    return df.select(*[F.col(c).alias(c.upper()) for c in df.columns])


def write_avro(df: DataFrame, path: str, *, append: bool = True) -> None:
    """Write Avro data files to ``path``. Appending keeps the files already
    there; an empty input adds no records and leaves the folder readable."""
    df.write.mode("append" if append else "errorifexists").format(AVRO).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Every record of every Avro data file under ``path``, fields by name."""
    return spark.read.format(AVRO).load(path)
