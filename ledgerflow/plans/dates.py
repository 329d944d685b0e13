"""Date-range jobs over ``date_ranges``, alone and with the position log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import dates
from ledgerflow.operators.coverage import coverage_by_chunk
from ledgerflow.plans.positions import read_log
from ledgerflow.sources.tables import read_table, write_table
from ledgerflow.workspace import run_dir


def split_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of every valid range; invalid ranges go to a quarantine table."""
    ranges = read_table(spark, data_dir, "date_ranges")
    write_table(dates.date_range_rejects(ranges), f"{run_dir(spark, 'split_date_ranges')}/quarantine")
    return dates.split_date_ranges(ranges)


def date_range_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges that cannot be split, with the reason."""
    return dates.date_range_rejects(read_table(spark, data_dir, "date_ranges"))


def backfill_coverage_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many positions the store holds in each chunk of every valid range,
    and on how many of its days it holds none."""
    chunks = dates.split_date_ranges(read_table(spark, data_dir, "date_ranges"))
    return coverage_by_chunk(chunks, read_log(spark, data_dir))


# Reference SQL (DuckDB dialect) for the rejects.

DATE_RANGE_REJECTS_SQL = """
SELECT range_id, CASE
  WHEN startDate IS NULL OR endDate IS NULL OR step IS NULL OR unit IS NULL THEN 'null'
  WHEN step < 1 THEN 'step'
  WHEN unit NOT IN ('DAYS', 'MONTHS') THEN 'unit' END AS reason
FROM date_ranges
WHERE startDate IS NULL OR endDate IS NULL OR step IS NULL OR unit IS NULL
   OR step < 1 OR unit NOT IN ('DAYS', 'MONTHS')"""
