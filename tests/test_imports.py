"""Avro sinks and scans, and the split conditions of relational imports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import imports as I
from ledgerflow.sources.avro import read_avro, write_avro
from ledgerflow.sources.jdbc import import_query_to_avro, split_conditions
from ledgerflow.workspace import run_dir
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_sink_avro_append(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(I.sink_avro_append(spark, data_dir), I.SINK_AVRO_APPEND_SQL, data_dir)


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_scan_avro(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(I.scan_avro(spark, data_dir), I.SCAN_AVRO_SQL, data_dir)


def test_append_keeps_files_and_empty_append_is_readable(spark, small):
    target = f"{run_dir(spark, 'avro-test')}/avro"
    rows = spark.read.parquet(os.path.join(small, "employees.parquet"))
    write_avro(rows, target)
    first = set(os.listdir(target.replace("file:", "")))
    write_avro(rows.where(F.lit(False)), target)
    write_avro(rows, target)
    assert first <= set(os.listdir(target.replace("file:", "")))
    assert read_avro(spark, target).count() == 2 * rows.count()


@pytest.mark.parametrize("bounds", [[], ["M"], ["Dantar", "Lumoo", "Rostar"]])
def test_split_conditions_cover_every_row_once(spark, small, bounds):
    names = spark.read.parquet(os.path.join(small, "employees.parquet")).select("emp_id", "name")
    names = names.unionByName(spark.createDataFrame([(-1, None), (-2, "")], "emp_id long, name string"))
    conds = split_conditions("name", bounds)
    hits = names.select(
        "emp_id", sum(F.expr(f"CASE WHEN {c} THEN 1 ELSE 0 END") for c in conds).alias("hits")
    )
    assert hits.where("hits <> 1").count() == 0


def test_split_conditions_quote_and_validate():
    assert split_conditions("name", ["O'Brien"])[0] == "name < 'O''Brien'"
    with pytest.raises(ValueError):
        split_conditions("name", ["a", "b", "a"])
    # A database that ignores case sorts "a" before "B".
    assert split_conditions("name", ["a", "B"])[1] == "name >= 'a' AND name < 'B'"


def test_failing_import_raises_and_writes_nothing(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "avro")
    # No driver accepts this made-up URL, so the source query cannot run.
    with pytest.raises(Exception, match="(?i)driver"):
        import_query_to_avro(spark, "jdbc:no-such-database:test", "SELECT 1", target)
    assert not os.path.exists(target)
