"""Reconciliation of two extracts (``recon_left``, ``recon_right``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import sets
from ledgerflow.sources.tables import read_table


def _extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    left = read_table(spark, data_dir, "recon_left").select("number", "text")
    right = read_table(spark, data_dir, "recon_right").select("number", "text")
    return left, right


def diff_one_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the left extract missing from the right one."""
    return sets.diff_one_way(*_extracts(spark, data_dir))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts concatenated, duplicates kept."""
    return sets.union_all(*_extracts(spark, data_dir))


def diff_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows found in exactly one extract."""
    return sets.diff_symmetric(*_extracts(spark, data_dir))


# Reference SQL (DuckDB dialect) for the jobs above.

DIFF_ONE_WAY_SQL = "SELECT number, text FROM recon_left EXCEPT SELECT number, text FROM recon_right"

UNION_ALL_SQL = "SELECT number, text FROM recon_left UNION ALL SELECT number, text FROM recon_right"

DIFF_SYMMETRIC_SQL = """
(SELECT number, text FROM recon_left EXCEPT SELECT number, text FROM recon_right)
UNION ALL
(SELECT number, text FROM recon_right EXCEPT SELECT number, text FROM recon_left)"""
