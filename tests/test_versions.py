"""Version resolution against a brute-force resolution on generated logs:
out-of-order versions, ties broken by seq, partial writes, exact replays and
signed extreme versions."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.operators import versions
from tests.compare import spark_rows

# Logs below are generated for the test: keys, versions and values are made up.
SCHEMA = "row_key string, version long, seq long, accountKey string, balance string, units string"
COLS = ("accountKey", "balance", "units")

value = st.one_of(st.none(), st.sampled_from(["", "0", "100", "100.00", " 7 ", "é"]))
version = st.one_of(st.sampled_from([0, -1, 2**63 - 1, 5, 5, 6]), st.integers(-(2**63), 2**63 - 1))
write = st.tuples(st.sampled_from(["a_01-Jan-18", "a_01-Jan-18_5", "b-02-Feb-17", "c"]), version, value, value, value)


def build(writes, replays):
    rows = [(k, v, seq, a, b, u) for seq, (k, v, a, b, u) in enumerate(writes)]
    rows += [rows[i % len(rows)] for i in replays]
    random.Random(len(rows)).shuffle(rows)
    return rows


def brute_current(rows):
    best = {}
    for k, v, s, *vals in rows:
        for c, x in zip(COLS, vals):
            best.setdefault((k, c), None)
            if x is not None and (best[(k, c)] is None or (v, s) > best[(k, c)][0]):
                best[(k, c)] = ((v, s), x)
    keys = {r[0] for r in rows}
    return {(k, *[best[(k, c)][1] if best[(k, c)] else None for c in COLS]) for k in keys}


def brute_snapshot(rows):
    best = {}
    for r in rows:
        if r[0] not in best or (r[1], r[2]) > (best[r[0]][1], best[r[0]][2]):
            best[r[0]] = r
    return {(k, r[3], r[4], r[5], r[1], r[2]) for k, r in best.items()}


@settings(max_examples=20, deadline=None)
@given(st.lists(write, min_size=1, max_size=25), st.lists(st.integers(0, 100), max_size=5))
def test_latest_values_and_snapshot(spark, writes, replays):
    rows = build(writes, replays)
    log = spark.createDataFrame(rows, SCHEMA)
    assert set(spark_rows(versions.latest_values(log))) == brute_current(rows)
    assert set(spark_rows(versions.snapshot(log))) == brute_snapshot(rows)


@settings(max_examples=10, deadline=None)
@given(st.lists(write, min_size=1, max_size=25), st.integers(-10, 10))
def test_as_of_and_history(spark, writes, bound):
    rows = build(writes, [])
    log = spark.createDataFrame(rows, SCHEMA)
    kept = [r for r in rows if r[1] <= bound]
    assert set(spark_rows(versions.latest_values_as_of(log, bound))) == (brute_current(kept) if kept else set())
    history = spark_rows(versions.version_history(log, 2))
    for k, q, rank, v, s, x in history:
        assert 1 <= rank <= 2
    assert len({(k, q, rank) for k, q, rank, *_ in history}) == len(history)


def test_replayed_batch_changes_nothing(spark, small):
    log = spark.read.parquet(f"{small}/position_writes.parquet")
    once = set(spark_rows(versions.latest_values(log)))
    replayed = log.unionByName(log.where(F.col("seq") % 3 == 0))
    assert set(spark_rows(versions.latest_values(replayed))) == once


def test_every_version_ranked_without_cap(spark, odd):
    from ledgerflow.workspace import run_dir

    log = spark.read.parquet(f"{odd}/position_writes.parquet")
    capped = set(spark_rows(versions.version_history(log, 10**9)))
    uncapped = set(spark_rows(versions.version_history(log, None, work_path=f"{run_dir(spark, 't')}/r")))
    assert capped == set(spark_rows(versions.version_history(log, 10**9, work_path=f"{run_dir(spark, 't')}/r")))
    assert uncapped == capped


def test_one_hot_cell_is_numbered_across_tasks(spark):
    from ledgerflow.workspace import run_dir

    # A made-up log where one key holds most writes.
    rows = [("hot", i, i, "a", None, None) for i in range(3000)] + [("cold", i, i, "b", None, None) for i in range(40)]
    log = spark.createDataFrame(rows, SCHEMA).repartition(8)
    work = f"{run_dir(spark, 'hot-cell')}/ranked"
    # Keep the range partitions apart: at this size adaptive execution would
    # otherwise merge them into one, which large inputs never are.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = versions.version_history(log, None, work_path=work)
        got = {(r.row_key, r.version): r.rank for r in ranked.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == 3040
    assert got[("hot", 2999)] == 1 and got[("hot", 0)] == 3000 and got[("cold", 0)] == 40
    assert sorted(v for (k, _), v in got.items() if k == "hot") == list(range(1, 3001))
    spread = spark.read.parquet(work).where("row_key = 'hot'").select("_part").distinct().count()
    assert spread > 1


def brute_retain(rows, n):
    writes = set(rows)
    newest = {}
    stamps = {}
    for k, v, s, *vals in writes:
        newest[k] = max(newest.get(k, (v, s)), (v, s))
        for c, x in zip(COLS, vals):
            if x is not None:
                stamps.setdefault((k, c), set()).add((v, s))
    top = {kc: set(sorted(vs, reverse=True)[:n]) for kc, vs in stamps.items()}
    out = set()
    for k, v, s, *vals in writes:
        kept = [x if x is not None and (v, s) in top[(k, c)] else None for c, x in zip(COLS, vals)]
        if any(x is not None for x in kept) or (v, s) == newest[k]:
            out.add((k, v, s, *kept))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(write, min_size=1, max_size=25), st.lists(st.integers(0, 100), max_size=5), st.integers(1, 3))
def test_retention_keeps_the_newest_versions(spark, writes, replays, n):
    rows = build(writes, replays)
    log = spark.createDataFrame(rows, SCHEMA)
    assert set(spark_rows(versions.retain_versions(log, n))) == brute_retain(rows, n)


def test_retention_leaves_reads_unchanged(spark, odd):
    log = spark.read.parquet(f"{odd}/position_writes.parquet")
    compacted = versions.retain_versions(log, 2)
    assert compacted.count() < log.count()
    for read in (versions.latest_values, versions.snapshot, versions.latest_version_stamp):
        assert set(spark_rows(read(compacted))) == set(spark_rows(read(log)))
    for n in (1, 2):
        assert set(spark_rows(versions.version_history(compacted, n))) == set(
            spark_rows(versions.version_history(log, n))
        )


def test_hot_key_keeps_only_its_newest_versions(spark):
    # A made-up log where one key holds most writes.
    rows = [("hot", i, i, "a", str(i), None) for i in range(3000)] + [("cold", 1, 5000, "b", None, "0")]
    log = spark.createDataFrame(rows, SCHEMA).repartition(8)
    got = sorted(spark_rows(versions.retain_versions(log, 2)))
    assert got == [
        ("cold", 1, 5000, "b", None, "0"),
        ("hot", 2998, 2998, "a", "2998", None),
        ("hot", 2999, 2999, "a", "2999", None),
    ]
