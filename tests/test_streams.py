"""Streaming jobs against brute-force answers, and restart behaviour.

Multi-batch runs stage the topic's records as several files (built by the
test) so the stream sees them in separate micro-batches.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import messages as M
from ledgerflow.plans import streams as S
from ledgerflow.streaming.ingest import PositionStream, run_position_stream
from ledgerflow.streaming.sources import RECORD_SCHEMA, record_file_stream
from tests.compare import spark_rows
from tests.test_messages import distinct_records, python_parse


@pytest.fixture(scope="module", params=["odd", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def all_records(data_dir):
    return pq.read_table(os.path.join(data_dir, "account_messages.parquet")).to_pylist()


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def expected_positions(data_dir):
    best = {}
    for r in distinct_records(data_dir):
        p = python_parse(r["value"])
        if p:
            key = f"{p['accountKey']}_{p['date']}"
            order = (r["timestamp"], r["partition"], r["offset"])
            if key not in best or order > best[key][0]:
                best[key] = (order, p, r)
    return best


def test_stream_messages(spark, folder):
    want = [r for r in all_records(folder) if r["topic"] == "ledger.accounts"]
    got = S.stream_messages(spark, folder).collect()
    assert len(got) == len(want)

    def text(b):
        return None if b is None else b.decode("utf-8")

    fixed = Counter((text(r["key"]), text(r["value"])) for r in want if r["value"] is None or _utf8(r["value"]))
    assert not fixed - Counter((r.key, r.value) for r in got)


def _utf8(b):
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_stream_positions(spark, folder):
    want = []
    for r in all_records(folder):
        if r["topic"] == "ledger.accounts":
            p = python_parse(r["value"])
            if p:
                want.append((p["num"], p["accountKey"], p["amount"], p["date"], ""))
    assert sorted(spark_rows(S.stream_positions(spark, folder))) == sorted(want)


def test_stream_account_positions(spark, folder):
    want = {(k, v[1]["amount"], utc(v[2]["timestamp"])) for k, v in expected_positions(folder).items()}
    got = spark_rows(S.stream_account_positions(spark, folder))
    assert len(got) == len(want) and set(got) == want


def test_stream_position_snapshot(spark, folder):
    want = {
        (k, p["num"], p["accountKey"], p["amount"], p["date"], "") for k, (_, p, _) in expected_positions(folder).items()
    }
    got = spark_rows(S.stream_position_snapshot(spark, folder))
    assert len(got) == len(want) and set(got) == want
    assert S.stream_position_snapshot(spark, folder, prefix="no such account").count() == 0


def test_stream_rejects_and_offsets(spark, folder):
    batch = set(spark_rows(M.message_rejects(spark, folder)))
    assert set(spark_rows(S.stream_message_rejects(spark, folder))) == batch
    per_part = {}
    for r in distinct_records(folder):
        mx, n = per_part.get((r["topic"], r["partition"]), (-1, 0))
        per_part[(r["topic"], r["partition"])] = (max(mx, r["offset"]), n + 1)
    want = {(t, p, mx, n) for (t, p), (mx, n) in per_part.items()}
    assert set(spark_rows(S.stream_offsets_committed(spark, folder))) == want


def _stage(records, staging, parts, schema):
    """Write the records as ``parts`` files, in the given order, to ``staging``."""
    table = pa.Table.from_pylist(records, schema=schema)
    size = -(-len(records) // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(staging, f"records-{i:03d}.parquet"))


def test_many_batches_and_restart_equal_one_run(spark, odd):
    schema = pq.read_schema(os.path.join(odd, "account_messages.parquet"))
    records = sorted(all_records(odd), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    records = records[::-1]  # newest first: arrival order must not matter
    one_run = set(spark_rows(S.stream_account_positions(spark, odd)))

    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(records[: len(records) // 2], staging, 3, schema)
    pipeline = PositionStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    run_position_stream(record_file_stream(spark, staging, max_files_per_trigger=1), pipeline)
    first_batches = len(os.listdir(pipeline.log_path("position_updates")))
    assert first_batches >= 3

    # The rest of the topic arrives, plus a replay of records already applied.
    rest = records[len(records) // 2 :] + records[:50]
    more = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(rest, more, 2, schema)
    for name in os.listdir(more):
        os.replace(os.path.join(more, name), os.path.join(staging, "late-" + name))
    run_position_stream(record_file_stream(spark, staging, max_files_per_trigger=1), pipeline)
    batches = sorted(os.listdir(pipeline.log_path("position_updates")))
    assert len(batches) == first_batches + 2

    assert set(spark_rows(pipeline.positions(spark))) == one_run
    assert set(spark_rows(pipeline.rejects(spark))) == set(spark_rows(M.message_rejects(spark, odd)))


# Arrow schema of broker records, as the record file stream reads them.
RECORDS = pa.schema(
    [
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
        ("partition", pa.int32()), ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
    ]
)


def _message(account: str, amount: str) -> bytes:
    return (
        f"<account><num>1</num><accountKey>{account}</accountKey>"
        f"<amount>{amount}</amount><date>07-Mar-16</date></account>"
    ).encode()


@pytest.mark.parametrize("per_batch", [1, 3])
@pytest.mark.parametrize("prefix, accounts", [("777", set()), ("555", {"100", "777", "200", "300"})])
def test_gate_checks_the_seeded_table_only(spark, prefix, accounts, per_batch):
    # Accounts and amounts made up for the test. Account 777 is absent from
    # the seeded table and arrives in the stream; one file is 8 days older.
    schema = RECORDS
    files = [[("100", "1.00")], [("777", "2.00"), ("200", "3.00")], [("300", "4.00")]]
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    offset = 0
    for i, messages in enumerate(files):
        rows = []
        for account, amount in messages:
            rows.append({
                "key": None, "value": _message(account, amount), "topic": "ledger.accounts",
                "partition": 0, "offset": offset, "timestamp": start + dt.timedelta(minutes=offset),
                "timestampType": 0,
            })
            offset += 1
        path = os.path.join(staging, f"records-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        written = 1_600_000_000 + (-8 * 86_400 if i == 2 else i * 60)
        os.utime(path, (written, written))

    seeded = spark.createDataFrame([("555_07-Mar-16",)], "row_key string")
    pipeline = PositionStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"), gate_prefix=prefix)
    run_position_stream(record_file_stream(spark, staging, max_files_per_trigger=per_batch), pipeline, position_table=seeded)
    got = {r["id"] for r in pipeline.snapshot(spark).collect()}
    assert got == {f"{account}_07-Mar-16" for account in accounts}

    # A new run over the same folders keeps the decision.
    resumed = PositionStream(pipeline.root, gate_prefix=prefix)
    late = [{
        "key": None, "value": _message("400", "5.00"), "topic": "ledger.accounts", "partition": 0,
        "offset": offset, "timestamp": start + dt.timedelta(minutes=offset), "timestampType": 0,
    }]
    pq.write_table(pa.Table.from_pylist(late, schema=schema), os.path.join(staging, "records-3.parquet"))
    run_position_stream(record_file_stream(spark, staging, max_files_per_trigger=1), resumed, position_table=seeded)
    got = {r["id"] for r in resumed.snapshot(spark).collect()}
    assert got == {f"{account}_07-Mar-16" for account in accounts | ({"400"} if accounts else set())}


def test_a_batch_caches_only_what_its_logs_write(spark, monkeypatch):
    # Messages made up for the test: most of their bytes are an element that
    # no log keeps. One is a replay, and two are rejected.
    note = "".join(chr(97 + i * i % 26) for i in range(20_000))
    values = [_message(f"{i}", f"{i}.00").replace(b"</account>", f"<note>{i}{note}</note></account>".encode()) for i in range(50)]
    rejected = {(50, None, "null value"), (51, b"<account>\xff", "not utf-8")}
    start = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(None, value, "ledger.accounts", 0, i, start, 0) for i, value in enumerate([*values, None, b"<account>\xff"])]
    cached = []
    write = PositionStream.write_batch

    def write_and_measure(self, written, name, batch_id):
        write(self, written, name, batch_id)
        relation = written.select("*")._jdf.queryExecution().withCachedData().collectLeaves().head()
        assert relation.nodeName() == "InMemoryRelation"
        cached.append(relation.stats().sizeInBytes())

    monkeypatch.setattr(PositionStream, "write_batch", write_and_measure)
    pipeline = PositionStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    pipeline.process_batch(spark.createDataFrame([*rows, rows[0]], RECORD_SCHEMA), 0, None)
    assert max(cached) < sum(map(len, values)) / 10

    assert {(r["offset"], r["value"] and bytes(r["value"]), r["reason"]) for r in pipeline.rejects(spark).collect()} == rejected
    assert sorted(r["balance"] for r in pipeline.positions(spark).collect()) == sorted(f"{i}.00" for i in range(50))
    assert pipeline.snapshot(spark).count() == 50
    assert [tuple(r) for r in pipeline.offsets(spark).collect()] == [("ledger.accounts", 0, 51, 52)]


def test_positions_resolve_by_order_and_shuffle_each_timestamp_once(spark):
    # Updates made up for the test. Key a: the greatest balance is the oldest.
    # Key b: equal times, so partition and then offset decide. Key c: replays.
    early, late = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2)
    rows = [
        ("a", "9.00", early, 9, 9), ("a", "", late, 0, 0),
        ("b", "1.00", late, 1, 0), ("b", "8.00", late, 0, 7), ("b", "0.50", late, 1, 1),
        ("c", "3.00", early, 0, 1), ("c", "3.00", early, 0, 1),
    ]
    pipeline = PositionStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    updates = spark.createDataFrame(rows, PositionStream.schemas["position_updates"])
    pipeline.write_batch(updates.repartition(3), "position_updates", 0)
    got = pipeline.positions(spark)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"functions=\[partial_.*", plan)[0].count("timestamp#") == 1
    assert sorted(map(tuple, got.collect())) == [("a", "", late), ("b", "0.50", late), ("c", "3.00", early)]


def test_compacted_read_equals_reading_every_batch(spark, folder):
    assert set(spark_rows(S.compact_stream_logs(spark, folder))) == set(
        spark_rows(S.stream_account_positions(spark, folder))
    )


def test_incremental_compaction_between_runs(spark, odd):
    schema = pq.read_schema(os.path.join(odd, "account_messages.parquet"))
    records = sorted(all_records(odd), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))[::-1]
    one_run = set(spark_rows(S.stream_account_positions(spark, odd)))

    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(records[: len(records) // 2], staging, 3, schema)
    pipeline = PositionStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    run_position_stream(record_file_stream(spark, staging, max_files_per_trigger=1), pipeline)
    first_last = pipeline.last_batch
    assert first_last is not None and first_last >= 2

    def reads():
        return tuple(
            set(spark_rows(read(spark)))
            for read in (pipeline.positions, pipeline.snapshot, pipeline.rejects, pipeline.offsets)
        )

    before = reads()
    assert pipeline.compact(spark, 1)
    assert not pipeline.compact(spark, 1)
    # A compaction that stopped before its commit row leaves data no read may use.
    junk = spark.createDataFrame(
        [("junk_key", "junk", dt.datetime(2100, 1, 1), 0, 0)],
        "row_key string, balance string, timestamp timestamp, partition int, offset bigint",
    )
    junk.write.parquet(pipeline.base_path("stopped", "position_updates"))
    assert reads() == before

    # The rest of the topic arrives, with replays of records already applied.
    more = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(records[len(records) // 2 :] + records[:50], more, 2, schema)
    for name in os.listdir(more):
        os.replace(os.path.join(more, name), os.path.join(staging, "late-" + name))
    run_position_stream(record_file_stream(spark, staging, max_files_per_trigger=1), pipeline)
    last = pipeline.last_batch
    assert last == first_last + 2
    uncompacted = reads()
    assert uncompacted[0] == one_run
    assert pipeline.compact(spark, last)
    assert pipeline.latest_base(spark)[1] == last
    assert reads() == uncompacted


def test_empty_topic_gives_empty_tables(spark):
    topic = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pipeline = PositionStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"), gate_prefix="1")
    run_position_stream(record_file_stream(spark, topic), pipeline)
    assert pipeline.last_batch is None
    for read in (pipeline.positions, pipeline.snapshot, pipeline.rejects, pipeline.offsets):
        assert read(spark).count() == 0
    assert not os.path.exists(pipeline.commits_path)

    # Records that arrive later are the stream's first batch, and count.
    rows = [{
        "key": None, "value": _message("900", "9.00"), "topic": "ledger.accounts", "partition": 0,
        "offset": 0, "timestamp": dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc), "timestampType": 0,
    }]
    pq.write_table(pa.Table.from_pylist(rows, schema=RECORDS), os.path.join(topic, "records.parquet"))
    run_position_stream(record_file_stream(spark, topic), pipeline)
    assert pipeline.last_batch == 0
    assert pipeline.compact(spark, pipeline.last_batch)
    assert [r["row_key"] for r in pipeline.positions(spark).collect()] == ["900_07-Mar-16"]


def test_compacting_while_the_stream_runs(spark, odd):
    schema = pq.read_schema(os.path.join(odd, "account_messages.parquet"))
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(all_records(odd), staging, 6, schema)
    pipeline = PositionStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"), compact_every=2)
    run_position_stream(record_file_stream(spark, staging, max_files_per_trigger=1), pipeline)
    assert pipeline.last_batch == 5
    assert sorted(r["through"] for r in spark.read.parquet(pipeline.commits_path).collect()) == [1, 3]
    assert set(spark_rows(pipeline.positions(spark))) == set(spark_rows(S.stream_account_positions(spark, odd)))
    assert set(spark_rows(pipeline.rejects(spark))) == set(spark_rows(M.message_rejects(spark, odd)))


def test_reads_survive_expired_batch_folders(spark, odd):
    schema = pq.read_schema(os.path.join(odd, "account_messages.parquet"))
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _stage(all_records(odd), staging, 2, schema)
    pipeline = PositionStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    run_position_stream(record_file_stream(spark, staging, max_files_per_trigger=1), pipeline)
    before = set(spark_rows(pipeline.positions(spark)))
    assert pipeline.compact(spark, pipeline.last_batch)
    # Storage lifecycle rules expire the folders the base covers; this test
    # moves them aside within its own scratch folder to stand in for that.
    aside = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("position_updates", "snapshot_puts", "rejects", "consumed"):
        log = pipeline.log_path(name)
        for folder in os.listdir(log):
            os.replace(os.path.join(log, folder), os.path.join(aside, f"{name}-{folder}"))
    assert set(spark_rows(pipeline.positions(spark))) == before
