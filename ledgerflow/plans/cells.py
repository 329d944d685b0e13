"""Cell export and import jobs: the current position table as binary
cells, typed rows assembled from a cell export, and reconciliation of a
cell export against the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import cells, versions
from ledgerflow.operators.sets import keyed_differences
from ledgerflow.plans.positions import read_log
from ledgerflow.sources.tables import append_table, read_table, write_table
from ledgerflow.workspace import run_dir

CELL_TABLE = "position_cells"

POSITION_CELL_SCHEMA = T.StructType(
    [
        T.StructField("accountKey", T.StringType()),
        T.StructField("balance", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("tradeCount", T.LongType()),
    ]
)

WIDE_SCHEMA = T.StructType(
    [
        T.StructField("accountKey", T.StringType()),
        T.StructField("balance", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("stamp", T.LongType()),
    ]
)


def wide_positions(log: DataFrame) -> DataFrame:
    """Current values plus ``stamp``, the greatest version of any write of
    the key, from one aggregation over the log."""
    o = versions.write_order()
    return log.groupBy("row_key").agg(
        *[versions.newest_value(c, o).alias(c) for c in versions.VALUE_COLUMNS],
        F.max("version").alias("stamp"),
    )


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current position table as named binary cells."""
    return cells.rows_to_cells(wide_positions(read_log(spark, data_dir)))


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed position rows from the cell export; rows with a malformed long
    cell go to a quarantine table."""
    work = run_dir(spark, "cells_to_rows")
    # The assembly (one shuffle of every cell) is written once; rows and
    # rejects are both read from it.
    raw = cells.assemble_cells(read_table(spark, data_dir, CELL_TABLE), POSITION_CELL_SCHEMA)
    flagged = write_table(cells.flag_malformed(raw, POSITION_CELL_SCHEMA), f"{work}/assembled")
    rows, rejects = cells.split_flagged(flagged, POSITION_CELL_SCHEMA)
    write_table(rejects, f"{work}/quarantine")
    return rows


def cells_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the wide table to cells and assemble it back.

    A current table has one value per cell, so all cells carry one version.
    """
    wide = wide_positions(read_log(spark, data_dir))
    exported = cells.rows_to_cells(wide).withColumn("version", F.lit(0).cast("long"))
    rows, _ = cells.cells_to_rows(exported, WIDE_SCHEMA)
    return rows


def reconcile_cells_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose text fields differ between the cell export and the log.

    Both sides hold one row per key, so they are full-outer-joined on the
    key and compared column by column, NULL equal to NULL.
    """
    text = ["accountKey", "balance", "units"]
    from_cells, _ = cells.cells_to_rows(read_table(spark, data_dir, CELL_TABLE), POSITION_CELL_SCHEMA)
    left = from_cells.select("row_key", *[F.col(c).alias("c_" + c) for c in text], F.lit(True).alias("c_exists"))
    right = versions.latest_values(read_log(spark, data_dir)).select(
        "row_key", *[F.col(c).alias("l_" + c) for c in text], F.lit(True).alias("l_exists")
    )
    joined = left.join(right, "row_key", "full_outer").select(
        "row_key",
        *[F.col("c_" + c) for c in text],
        *[F.col("l_" + c) for c in text],
        F.coalesce("c_exists", F.lit(False)).alias("c_exists"),
        F.coalesce("l_exists", F.lit(False)).alias("l_exists"),
    )
    return keyed_differences(joined, "row_key", text, "c_", "l_", "cells", "log")


def merge_cell_export_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cell export, every version of it, into the position log and
    resolve one current table over both.

    The export becomes a segment of the log, beside its base files; cells
    that can't be read go to a quarantine table. Loading an export again adds
    the same writes again, which changes no read.
    """
    work = run_dir(spark, "merge_cell_export_into_log")
    writes, rejects = cells.cells_to_writes(read_table(spark, data_dir, CELL_TABLE), POSITION_CELL_SCHEMA)
    write_table(rejects, f"{work}/quarantine")
    append_table(writes, f"{work}/log_segment")
    log = spark.read.parquet(f"{work}/log_segment").unionByName(read_log(spark, data_dir), allowMissingColumns=True)
    return write_table(cells.latest_typed_values(log, POSITION_CELL_SCHEMA), f"{work}/current")


# Reference SQL (DuckDB dialect) for the jobs above.

_CURRENT_WIDE_CTE = """
wide AS (
  SELECT row_key,
    first(accountKey ORDER BY version DESC, seq DESC) FILTER (WHERE accountKey IS NOT NULL) AS accountKey,
    first(balance ORDER BY version DESC, seq DESC) FILTER (WHERE balance IS NOT NULL) AS balance,
    first(units ORDER BY version DESC, seq DESC) FILTER (WHERE units IS NOT NULL) AS units,
    max(version) AS stamp
  FROM position_writes GROUP BY row_key
)"""

ROWS_TO_CELLS_SQL = f"""WITH {_CURRENT_WIDE_CTE}
SELECT row_key, 'cf' AS family, 'accountKey' AS qualifier, encode(accountKey) AS value FROM wide WHERE accountKey IS NOT NULL
UNION ALL SELECT row_key, 'cf', 'balance', encode(balance) FROM wide WHERE balance IS NOT NULL
UNION ALL SELECT row_key, 'cf', 'units', encode(units) FROM wide WHERE units IS NOT NULL
UNION ALL SELECT row_key, 'cf', 'stamp', unhex(printf('%016X', CAST((CAST(stamp AS HUGEINT) + 18446744073709551616) % 18446744073709551616 AS UBIGINT))) FROM wide"""

CELLS_ROUND_TRIP_SQL = f"WITH {_CURRENT_WIDE_CTE} SELECT * FROM wide"

_ASSEMBLED_CTE = """
winners AS (
  SELECT row_key, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC, value DESC) AS rn
    FROM position_cells
    WHERE family = 'cf' AND value IS NOT NULL
      AND qualifier IN ('accountKey', 'balance', 'units', 'quantity', 'tradeCount')
  ) WHERE rn = 1
), assembled AS (
  SELECT row_key,
    max(CASE WHEN qualifier = 'accountKey' THEN decode(value) END) AS accountKey,
    max(CASE WHEN qualifier = 'balance' THEN decode(value) END) AS balance,
    max(CASE WHEN qualifier = 'units' THEN decode(value) END) AS units,
    max(CASE WHEN qualifier = 'quantity' THEN value END) AS q,
    max(CASE WHEN qualifier = 'tradeCount' THEN value END) AS t
  FROM winners GROUP BY row_key
), cell_rows AS (
  SELECT row_key, accountKey, balance, units,
    CAST(CASE WHEN ('0x' || hex(q))::UBIGINT >= 9223372036854775808
      THEN CAST(('0x' || hex(q))::UBIGINT AS HUGEINT) - 18446744073709551616
      ELSE ('0x' || hex(q))::UBIGINT END AS BIGINT) AS quantity,
    CAST(CASE WHEN ('0x' || hex(t))::UBIGINT >= 9223372036854775808
      THEN CAST(('0x' || hex(t))::UBIGINT AS HUGEINT) - 18446744073709551616
      ELSE ('0x' || hex(t))::UBIGINT END AS BIGINT) AS tradeCount
  FROM assembled
  WHERE (q IS NULL OR octet_length(q) = 8) AND (t IS NULL OR octet_length(t) = 8)
)"""

CELLS_TO_ROWS_SQL = f"WITH {_ASSEMBLED_CTE} SELECT * FROM cell_rows"

RECONCILE_CELLS_WITH_LOG_SQL = f"""WITH {_ASSEMBLED_CTE},
current AS (
  SELECT row_key,
    first(accountKey ORDER BY version DESC, seq DESC) FILTER (WHERE accountKey IS NOT NULL) AS accountKey,
    first(balance ORDER BY version DESC, seq DESC) FILTER (WHERE balance IS NOT NULL) AS balance,
    first(units ORDER BY version DESC, seq DESC) FILTER (WHERE units IS NOT NULL) AS units
  FROM position_writes GROUP BY row_key
), c AS (SELECT row_key, accountKey, balance, units FROM cell_rows)
SELECT 'cells' AS side, * FROM (SELECT * FROM c EXCEPT SELECT * FROM current)
UNION ALL
SELECT 'log' AS side, * FROM (SELECT * FROM current EXCEPT SELECT * FROM c)"""
