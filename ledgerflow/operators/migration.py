"""Moving a position log from mixed key layouts to hashed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import range_id, rehashed_key
from ledgerflow.operators.versions import KEY, VALUE_COLUMNS
from ledgerflow.sources.tables import append_table, read_written

LOG_SCHEMA = f"{KEY} string, version bigint, seq bigint, accountKey string, balance string, units string"


def migrate_to_hashed_keys(log: DataFrame, target: str) -> DataFrame:
    """Append the writes of ``log`` to the migrated log at ``target/log``
    under their hashed keys, those under invalid keys to
    ``target/quarantine`` as they are, and return the migrated log.

    Every version moves, partial writes included, with its version, seq and
    values. Writes that are there already (same key and seq) aren't moved
    again, so a migration can be repeated while the old log still grows.

    The migrated log lies in folders by key range, sorted by key, so reading
    an account (:func:`~ledgerflow.operators.scans.in_key_ranges`) touches
    one range. Tasks are cut by key and version, so a busy key is spread.
    """
    spark = log.sparkSession
    writes = log.select(rehashed_key(KEY).alias("_new"), KEY, "version", "seq", *VALUE_COLUMNS)
    moved = writes.where(F.col("_new").isNotNull()).drop(KEY).withColumnRenamed("_new", KEY)
    invalid = writes.where(F.col("_new").isNull()).drop("_new")
    there = read_written(spark, f"{target}/log", f"{LOG_SCHEMA}, range_id int")
    rows = moved.join(there.select(KEY, "seq"), [KEY, "seq"], "left_anti").withColumn("range_id", range_id(KEY))
    rows = rows.repartitionByRange(KEY, "version", "seq").sortWithinPartitions("range_id", KEY, "version")
    rows.write.mode("append").partitionBy("range_id").parquet(f"{target}/log")
    known = read_written(spark, f"{target}/quarantine", LOG_SCHEMA)
    append_table(invalid.join(known.select("seq"), "seq", "left_anti"), f"{target}/quarantine")
    return read_written(spark, f"{target}/log", f"{LOG_SCHEMA}, range_id int")
