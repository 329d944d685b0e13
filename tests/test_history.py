"""Jobs over the whole history of the position log: validity periods, balance
movements, the migration to hashed keys and the merge with a cell export.

Expected answers come from plain Python over the same rows.
"""

from __future__ import annotations

import contextlib
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.keys import prefix_ranges, range_boundaries
from ledgerflow.operators import lookups, versions
from ledgerflow.operators.balances import balance_movements
from ledgerflow.operators.cells import cells_to_writes, latest_typed_values
from ledgerflow.operators.migration import migrate_to_hashed_keys
from ledgerflow.operators.periods import validity_periods
from ledgerflow.operators.scans import in_key_ranges
from ledgerflow.plans import cells, keys, positions
from tests.compare import assert_same_rows, spark_rows
from tests.test_values import MONTHS, python_amount, python_date

LOG = "row_key string, version long, seq long, accountKey string, balance string, units string"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@contextlib.contextmanager
def session_settings(spark, settings):
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_partitions(spark):
    """Keeps small shuffles in many partitions, as large ones would be."""
    with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module", params=["odd", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def hot_log(spark):
    """A log, made up for the test, in which one key has a third of the writes."""
    i = F.col("id")
    key = F.when(i % 3 == 0, F.lit("1_07-Mar-16")).otherwise(F.concat(i % 50, F.lit("_08-Mar-16")))
    log = spark.range(30_000).select(
        key.alias("row_key"), (i * 7919 % 20_011).alias("version"), i.alias("seq"), F.lit(None).cast("string").alias("accountKey"),
        F.when(i % 2 == 0, (i % 5).cast("string")).alias("balance"), F.when(i % 7 == 0, F.lit("0")).alias("units"),
    )
    return spark.read.parquet(_written(log))


def _written(df) -> str:
    path = os.path.join(scratch(), "table")
    df.write.parquet(path)
    return path


def test_validity_periods(spark, folder, many_partitions):
    assert_same_rows(positions.position_validity_periods(spark, folder), positions.POSITION_VALIDITY_PERIODS_SQL, folder)


def test_periods_give_the_table_at_any_version(spark, hot_log, many_partitions):
    periods = validity_periods(hot_log, scratch()).cache()
    for version in (-1, 0, 13, 9_000, 2**63 - 1):
        there = periods.where((F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version)))
        want = versions.latest_values_as_of(hot_log, version)
        assert sorted(spark_rows(there.drop("valid_from", "valid_to")), key=repr) == sorted(spark_rows(want), key=repr)


def test_a_busy_key_is_spread_over_partitions(spark, hot_log, many_partitions):
    path = scratch()
    validity_periods(hot_log, path)
    rows = spark.read.parquet(f"{path}/writes").where("row_key = '1_07-Mar-16'")
    assert rows.select("_part").distinct().count() > 1


def python_days(data_dir: str) -> dict:
    """The newest balance of each account and day, as written."""
    pattern = re.compile(rf"([0-9]+(?:_INS[0-9]+)?)(?:_([0-9]{{2}}-(?:{'|'.join(MONTHS)})-[0-9]{{2}})(?:_-?[0-9]+)?|-([0-9]{{2}}-(?:{'|'.join(MONTHS)})-[0-9]{{2}}))")
    best: dict = {}
    for w in pq.read_table(os.path.join(data_dir, "position_writes.parquet")).to_pylist():
        m = pattern.fullmatch(w["row_key"])
        day = python_date(m[2] or m[3]) if m else None
        if day and w["balance"] is not None:
            order = (w["version"], w["seq"])
            if (m[1], day) not in best or order > best[m[1], day][0]:
                best[m[1], day] = (order, w["balance"])
    return {k: v for k, (_, v) in best.items()}


def test_balance_movements(spark, folder, many_partitions):
    want, last = set(), {}
    for (account, day), text in sorted(python_days(folder).items()):
        balance = python_amount(text)
        if balance is not None:
            before = last.get(account)
            want.add((account, day, balance, before and before[0], None if before is None else balance - before[1]))
            last[account] = (day, balance)
    got = spark_rows(positions.account_balance_movements(spark, folder))
    assert len(got) == len(want) and set(got) == want


def test_changes_add_up_to_the_last_balance(spark, many_partitions):
    day = F.date_format(F.date_add(F.lit("2001-01-01").cast("date"), F.col("id").cast("int")), "dd-MMM-yy")
    log = spark.range(20_000).select(
        F.concat(F.lit("5_"), day).alias("row_key"), F.lit(1).cast("long").alias("version"), F.col("id").alias("seq"),
        F.lit(None).cast("string").alias("accountKey"), (F.col("id") * 7919 % 1000).cast("string").alias("balance"), F.lit("0").alias("units"),
    )
    rows = balance_movements(spark.read.parquet(_written(log)), scratch()).orderBy("position_date").collect()
    assert len(rows) == 20_000 and [r["previous_date"] for r in rows[1:]] == [r["position_date"] for r in rows[:-1]]
    assert rows[0]["balance"] + sum(r["change"] for r in rows[1:]) == rows[-1]["balance"]


def test_migration_to_hashed_keys(spark, folder):
    assert_same_rows(keys.migrate_log_to_hashed_keys(spark, folder), keys.MIGRATE_LOG_TO_HASHED_KEYS_SQL, folder)


def test_a_second_migration_moves_only_new_writes(spark, odd):
    log = positions.read_log(spark, odd).dropDuplicates(["seq"])
    target = scratch()
    half = migrate_to_hashed_keys(log.where("seq % 2 = 0"), target).count()
    both = migrate_to_hashed_keys(log, target)
    total, current = both.count(), set(spark_rows(versions.latest_values(both)))
    again = migrate_to_hashed_keys(log, target)
    assert half < total == again.count()
    assert set(spark_rows(versions.latest_values(again))) == current
    invalid = spark.read.parquet(f"{target}/quarantine")
    assert invalid.count() + total == log.count()
    # An account is read from the one range that can hold it.
    prefix = again.select(F.substring("row_key", 1, 33)).first()[0]
    found = again.where(in_key_ranges(prefix))
    assert found.count() == again.where(F.col("row_key").startswith(prefix)).count() > 0
    assert len(found.inputFiles()) > len({f for f, in found.select(F.input_file_name()).distinct().collect()})
    assert "PartitionFilters: [isnotnull(range_id" in found._jdf.queryExecution().executedPlan().toString()


def test_ranges_of_a_prefix():
    bounds = range_boundaries()

    def ranges(key: str) -> int:
        return sum(b <= key for b in bounds)

    for prefix in ("", "0", "1", "4CC", "CCC", "CCCCCC", bounds[3], bounds[3][:-1], "FFFF", "G"):
        low, high = prefix_ranges(prefix)
        inside = {ranges(prefix), ranges(prefix + "\U0010ffff")} | {ranges(b) for b in bounds if b.startswith(prefix)}
        assert (low, high) == (min(inside), max(inside))


def test_merge_of_a_cell_export(spark, folder):
    kinds = {f.name: f.dataType.simpleString() for f in cells.POSITION_CELL_SCHEMA}
    best, keys_ = {}, set()

    def offer(key, name, order, value):
        keys_.add(key)
        if value is not None and ((key, name) not in best or order > best[key, name][0]):
            best[key, name] = (order, value)

    for w in pq.read_table(os.path.join(folder, "position_writes.parquet")).to_pylist():
        for name in versions.VALUE_COLUMNS:
            offer(w["row_key"], name, (w["version"], 1, w["seq"]), w[name])
    for c in pq.read_table(os.path.join(folder, "position_cells.parquet")).to_pylist():
        if c["family"] == "cf" and c["qualifier"] in kinds and c["value"] is not None:
            try:
                value = c["value"].decode() if kinds[c["qualifier"]] == "string" else int.from_bytes(c["value"], "big", signed=True)
            except UnicodeDecodeError:
                continue
            if kinds[c["qualifier"]] == "string" or len(c["value"]) == 8:
                offer(c["row_key"], c["qualifier"], (c["version"], 0, c["value"]), value)
    want = {(k, *[best.get((k, name), (None, None))[1] for name in kinds]) for k in keys_}
    got = spark_rows(cells.merge_cell_export_into_log(spark, folder))
    assert len(got) == len(want) and set(got) == want


def test_loading_an_export_twice_changes_nothing(spark, odd):
    export = spark.read.parquet(os.path.join(odd, "position_cells.parquet"))
    writes, rejects = cells_to_writes(export, cells.POSITION_CELL_SCHEMA)
    log = writes.unionByName(positions.read_log(spark, odd), allowMissingColumns=True)
    once = latest_typed_values(log, cells.POSITION_CELL_SCHEMA)
    twice = latest_typed_values(log.unionByName(writes), cells.POSITION_CELL_SCHEMA)
    assert set(spark_rows(once)) == set(spark_rows(twice))
    assert rejects.count() > 0


@pytest.mark.parametrize("hot", ["requested", "written"])
def test_hot_keys_do_not_slow_lookups(spark, hot_log, hot):
    """A requested key is split over tasks; a written one is combined first."""
    requests = spark.range(200_000).select(F.when(F.col("id") % 3 > 0, F.lit("1_07-Mar-16")).otherwise(F.col("id").cast("string")).alias("rowKey"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    }
    with session_settings(spark, settings):
        for look_up in (lookups.lookup_by_keys, lookups.snapshot_lookup):
            found = look_up(hot_log, spark.read.parquet(_written(requests)))
            assert len(found.collect()) == 200_000
            plan = found._jdf.queryExecution().executedPlan().toString()
            plan = plan[: plan.index("== Initial Plan ==")]
            if hot == "requested":
                assert "SortMergeJoin(skew=true)" in plan
            else:  # the log's partial aggregate lies below its exchange
                assert plan.rindex("Aggregate(") > plan.rindex("Exchange hashpartitioning(row_key")
