"""Small end-to-end scenarios: the newest version wins, filters over key
ranges, hashed-key lookups, bulk writes, account and date reads and an Avro
import.

Every input is built here; accounts, dates, balances and names
are made up for the tests.
"""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import keys
from ledgerflow.operators import lookups, scans, versions
from ledgerflow.plans import loads
from ledgerflow.sources.avro import read_avro, upper_case_fields, write_avro
from ledgerflow.sources.jdbc import split_conditions
from ledgerflow.sources.tables import append_table
from tests.compare import spark_rows

LOG = "row_key string, version long, seq long, accountKey string, balance string, units string"
ACCOUNT = "88213004417"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def salted_log(spark, writes, first_seq=0):
    """Writes ``(account, date, balance)`` as log rows under salted keys."""
    rows = [(a, d, b, first_seq + i) for i, (a, d, b) in enumerate(writes)]
    df = spark.createDataFrame(rows, "accountKey string, date string, balance string, seq long")
    return df.select(
        keys.salted_key(keys.composite_key("accountKey", "date"), "seq").alias("row_key"),
        F.lit(1).cast("long").alias("version"),
        "seq",
        "accountKey",
        "balance",
        F.lit("0").alias("units"),
    )


def test_newest_version_wins(spark):
    log = spark.createDataFrame(
        [("41_02-Feb-16", 200, 2, "A", "73.25", "0"), ("41_02-Feb-16", 100, 1, "A", "61.50", "0")], LOG
    )
    got = spark_rows(scans.filter_key_prefix(log, "41_02-Feb-16", ("balance",)).select("balance"))
    assert got == [("73.25",)]


def test_equality_filter_over_key_ranges(spark):
    data_dir = scratch()
    log = salted_log(spark, [(ACCOUNT, "03-Feb-17", "61.50"), (ACCOUNT, "11-Jun-16", "73.25"), (ACCOUNT, "12-Jun-16", "61.50")])
    log.write.parquet(os.path.join(data_dir, "position_writes.parquet"))
    per_range = loads.scan_key_ranges(spark, data_dir, {"balance": "61.50"}).collect()
    assert len(per_range) == 20
    assert sum(r["matches"] for r in per_range) == 2
    assert sum(r["rows"] for r in per_range) == 3


def test_lookup_by_hashed_keys(spark):
    accounts = spark.createDataFrame([(f"5530{i}",) for i in range(400)], "accountKey string")
    log = accounts.select(
        keys.hashed_key("accountKey", F.lit("03-Feb-17")).alias("row_key"),
        F.lit(1).cast("long").alias("version"),
        F.lit(1).cast("long").alias("seq"),
        "accountKey",
        F.lit("61.50").alias("balance"),
        F.lit("0").alias("units"),
    )
    first = log.where(F.col("accountKey") == "55301").select("row_key").first()[0]
    assert first == hashlib.md5(b"55301").hexdigest().upper() + "_55301_03-Feb-17"
    requests = log.select(F.col("row_key").alias("rowKey"))
    found = lookups.lookup_by_keys(log, requests)
    assert found.count() == 400
    assert found.select("acctKey").distinct().count() == 400
    assert found.where(F.col("balance") != "61.50").count() == 0


def test_bulk_write_keeps_every_row(spark):
    path = os.path.join(scratch(), "log")
    seed = [(f"{ACCOUNT}{i:03d}", "03-Feb-17", "61.50") for i in range(40)]
    bulk = [(ACCOUNT, "03-Feb-17", str(b)) for b in range(7000, 7060)]
    append_table(salted_log(spark, seed), path)
    append_table(salted_log(spark, bulk, first_seq=1000), path)
    current = versions.latest_values(spark.read.parquet(path))
    assert current.count() == 100

    def matches(balance):
        return scans.count_matches(scans.filter_columns_equal(current, {"balance": balance})).first()[0]

    assert (matches("61.50"), matches("7050"), matches("9")) == (40, 1, 0)


def test_account_and_date_reads_with_salted_writes(spark):
    once = os.path.join(scratch(), "log")
    append_table(salted_log(spark, [(ACCOUNT, "03-Feb-17", "61.50")]), once)
    assert scans.account_date_positions(spark.read.parquet(once), ACCOUNT, "03-Feb-17").count() == 1

    twice = os.path.join(scratch(), "log")
    append_table(salted_log(spark, [(ACCOUNT, "03-Feb-17", "61.50")]), twice)
    append_table(salted_log(spark, [(ACCOUNT, "03-Feb-17", "61.50")], first_seq=1), twice)
    assert scans.account_date_positions(spark.read.parquet(twice), ACCOUNT, "03-Feb-17").count() == 2


def test_account_and_instrument_reads(spark):
    log = spark.createDataFrame(
        [("730_INS4_05-May-16", 1, 1, "730_INS4", "61.50", "0"), ("730_INS4_06-May-16", 1, 2, "730_INS4", "64.00", "0")],
        LOG,
    )
    assert scans.account_positions(log, "730_INS4").count() == 2
    day = spark_rows(scans.account_date_positions(log, "730_INS4", "06-May-16").select("balance"))
    assert day == [("64.00",)]


def test_filtered_import_writes_one_avro_file(spark):
    employees = spark.createDataFrame(
        [(1, "Ada"), (2, "Tomas"), (3, "Noor")], "emp_id long, name string"
    )
    query = employees.where(F.col("name") == "Noor").select("name")
    # One split over the name column, read as one frame with a partition per
    # condition (as a split import reads them): every row once, NULLs included.
    parts = [query.where(cond).coalesce(1) for cond in split_conditions("name", [])]
    target = os.path.join(scratch(), "avro")
    write_avro(upper_case_fields(functools.reduce(DataFrame.unionByName, parts)), target)
    files = [f for f in os.listdir(target) if f.endswith(".avro")]
    assert len(files) == 1
    assert spark_rows(read_avro(spark, target)) == [("Noor",)]
