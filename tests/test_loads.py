"""Load, key-layout and lookup jobs against their reference SQL."""

from __future__ import annotations

import bisect
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions import keys
from ledgerflow.plans import keys as K
from ledgerflow.plans import loads as L
from ledgerflow.plans import positions as P
from tests.compare import assert_same_rows

CASES = {
    "lookup_positions_by_keys": (P.lookup_positions_by_keys, P.LOOKUP_POSITIONS_BY_KEYS_SQL),
    "snapshot_lookup": (P.snapshot_lookup, P.SNAPSHOT_LOOKUP_SQL),
    "key_salted": (K.key_salted, K.KEY_SALTED_SQL),
    "validate_key_layout": (K.validate_key_layout, K.VALIDATE_KEY_LAYOUT_SQL),
    "seed_versioned_positions": (L.seed_versioned_positions, P.LATEST_VALUES_SQL),
    "bulk_load_positions": (L.bulk_load_positions, L.BULK_LOAD_POSITIONS_SQL),
    "load_positions_with_manifest": (L.load_positions_with_manifest, L.LOAD_POSITIONS_WITH_MANIFEST_SQL),
    "layout_key_ranges": (L.layout_key_ranges, L.LAYOUT_KEY_RANGES_SQL),
    "hashed_key_range_counts": (L.hashed_key_range_counts, L.HASHED_KEY_RANGE_COUNTS_SQL),
    "scan_key_ranges": (L.scan_key_ranges, L.SCAN_KEY_RANGES_SQL),
    "lookup_hashed_positions": (L.lookup_hashed_positions, L.LOOKUP_HASHED_POSITIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_range_boundaries():
    from ledgerflow.functions.keys import range_boundaries

    bounds = range_boundaries()
    assert len(bounds) == 19
    assert bounds[0] == "0CCCCCCC"
    assert bounds == sorted(bounds)


def test_layout_is_partitioned_by_range(spark, small):
    import glob

    out = L.layout_key_ranges(spark, small)
    files = out.inputFiles()
    assert files and all("/range_id=" in f for f in files)
    assert glob.os.path.exists(files[0].replace("file:", ""))


def test_null_key_part_is_an_error(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    from ledgerflow.functions.keys import composite_key

    df = spark.createDataFrame([("1", None)], "a string, d string")
    with pytest.raises(PySparkException):
        df.select(composite_key(F.col("a"), F.col("d"))).collect()


def test_key_layouts():
    import duckdb  # only to confirm the patterns agree on a few hand-made keys

    from ledgerflow.plans.keys import VALIDATE_KEY_LAYOUT_SQL

    sql = VALIDATE_KEY_LAYOUT_SQL.replace("FROM position_writes", "FROM keys")
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE keys AS SELECT * FROM (VALUES ('123_01-Jan-18'), ('123_INS4_01-Jan-18_-77'),"
        " ('123-01-Jan-18'), ('123_01-JAN-18'), (' 123_01-Jan-18'), ('123_01-Jan-18\n')) t(row_key)"
    )
    got = {r[0]: r[1] for r in con.execute(sql).fetchall()}
    assert got["123_01-Jan-18"] == "plain"
    assert got["123_INS4_01-Jan-18_-77"] == "salted"
    assert got["123-01-Jan-18"] == "dash"
    assert got["123_01-JAN-18"] == got[" 123_01-Jan-18"] == got["123_01-Jan-18\n"] == "invalid"


def test_key_layouts_in_spark(spark):
    from ledgerflow.functions.keys import key_account, key_date, key_layout

    rows = ["123_01-Jan-18", "123_INS4_01-Jan-18_-77", "123-01-Jan-18", "123_01-JAN-18", " 123_01-Jan-18", "123_01-Jan-18\n"]
    df = spark.createDataFrame([(r,) for r in rows], "row_key string")
    got = {r[0]: tuple(r[1:]) for r in df.select("row_key", key_layout("row_key"), key_account("row_key"), key_date("row_key")).collect()}
    assert got["123_01-Jan-18"] == ("plain", "123", "01-Jan-18")
    assert got["123_INS4_01-Jan-18_-77"] == ("salted", "123_INS4", "01-Jan-18")
    assert got["123-01-Jan-18"] == ("dash", "123", "01-Jan-18")
    for bad in rows[3:]:
        assert got[bad] == ("invalid", None, None)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=50))
def test_salt_matches_python_md5(spark, seeds):
    df = spark.createDataFrame([(s,) for s in seeds], "seq long")
    got = [r[0] for r in df.select(keys.salt("seq")).collect()]
    want = [int(hashlib.md5(str(s).encode()).hexdigest()[:8], 16) - 2**31 for s in seeds]
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.text(min_size=1, max_size=12), st.text(min_size=1, max_size=10)), min_size=1, max_size=30))
def test_hashed_key_matches_python_md5(spark, parts):
    df = spark.createDataFrame(parts, "account string, date string")
    got = [r[0] for r in df.select(keys.hashed_key("account", "date")).collect()]
    want = [f"{hashlib.md5(a.encode()).hexdigest().upper()}_{a}_{d}" for a, d in parts]
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="0123456789ABCDEFabcdef_", min_size=0, max_size=12), min_size=1, max_size=50))
def test_range_id_counts_boundaries_at_or_below(spark, row_keys):
    bounds = keys.range_boundaries()
    df = spark.createDataFrame([(k,) for k in row_keys], "row_key string")
    got = [r[0] for r in df.select(keys.range_id("row_key")).collect()]
    assert got == [bisect.bisect_right(bounds, k) for k in row_keys]
