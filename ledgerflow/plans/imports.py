"""Avro import-directory jobs over the ``employees`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.avro import read_avro, upper_case_fields, write_avro
from ledgerflow.sources.tables import read_table
from ledgerflow.workspace import run_dir


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return upper_case_fields(read_table(spark, data_dir, "employees").select("emp_id", "name", "dept", "hired_on"))


def sink_avro_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employees as Avro records into an empty folder, append them
    again, and read the folder back: every record twice, first files kept."""
    target = f"{run_dir(spark, 'sink_avro_append')}/avro"
    rows = _employees(spark, data_dir)
    write_avro(rows, target)
    write_avro(rows, target)
    return read_avro(spark, target)


def scan_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employees once as Avro files and scan the whole folder."""
    target = f"{run_dir(spark, 'scan_avro')}/avro"
    write_avro(_employees(spark, data_dir), target)
    return read_avro(spark, target)


SINK_AVRO_APPEND_SQL = """
SELECT emp_id AS EMP_ID, name AS NAME, dept AS DEPT, hired_on AS HIRED_ON FROM employees
UNION ALL
SELECT emp_id, name, dept, hired_on FROM employees"""

SCAN_AVRO_SQL = "SELECT emp_id AS EMP_ID, name AS NAME, dept AS DEPT, hired_on AS HIRED_ON FROM employees"
