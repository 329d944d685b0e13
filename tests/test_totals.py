"""Running totals against sums over the whole topic, in any order of arrival."""

from __future__ import annotations

import os
import random
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import streams as S
from ledgerflow.streaming.sources import record_file_stream
from ledgerflow.streaming.totals import AccountTypeTotals, run_totals_stream
from tests.compare import spark_rows
from tests.test_messages import distinct_records, python_parse
from tests.test_streams import RECORDS, all_records
from tests.test_values import python_amount, python_date


def expected_totals(records: list[dict]) -> set[tuple]:
    best: dict[tuple, tuple] = {}
    for r in records:
        p = python_parse(r["value"]) if r["topic"] == "ledger.accounts" else None
        amount, date = (python_amount(p["amount"]), python_date(p["date"])) if p else (None, None)
        if amount is not None and date is not None:
            order = (r["timestamp"], r["partition"], r["offset"])
            key = (p["accountKey"], date)
            if key not in best or order > best[key][0]:
                best[key] = (order, p.get("accountType"), amount)
    sums: dict[tuple, list] = {}
    for (_, date), (_, kind, amount) in best.items():
        group = sums.setdefault((date, kind), [0, Decimal(0)])
        group[0] += 1
        group[1] += amount
    return {(*group, *values) for group, values in sums.items()}


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_totals_of_the_topic(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = spark_rows(S.stream_account_type_totals(spark, folder))
    want = expected_totals(distinct_records(folder))
    assert len(got) == len(want) and set(got) == want


def test_corrections_in_any_order_with_restarts_and_compaction(spark, odd):
    records = all_records(odd)
    random.Random(5).shuffle(records)
    size = -(-len(records) // 4)
    parts = [records[i : i + size] for i in range(0, len(records), size)]
    parts.append(records[: size // 2])  # replays of records already applied
    topic = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    totals = AccountTypeTotals(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for i, part in enumerate(parts):
        pq.write_table(pa.Table.from_pylist(part, schema=RECORDS), os.path.join(topic, f"records-{i}.parquet"))
        run_totals_stream(record_file_stream(spark, topic), totals)
        assert set(spark_rows(totals.totals(spark))) == expected_totals(sum(parts[: i + 1], []))
        if i == 1:
            assert totals.compact(spark, totals.last_batch)
            rejects = totals.rejects(spark).count()
            assert totals.compact(spark, totals.last_batch) is False
    assert rejects < totals.rejects(spark).count()


def test_a_group_without_messages_disappears(spark):
    # Messages made up for the test: the second moves the account to another type.
    def message(offset: int, kind: str, amount: str) -> dict:
        value = f"<account><accountKey>7</accountKey><amount>{amount}</amount><accountType>{kind}</accountType><date>07-Mar-16</date></account>"
        return {"key": None, "value": value.encode(), "topic": "ledger.accounts", "partition": 0, "offset": offset, "timestamp": offset, "timestampType": 0}

    topic = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    totals = AccountTypeTotals(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    seen = []
    for message_ in (message(1, "CASH", "1.5"), message(3, "MARGIN", "2"), message(2, "CASH", "9")):
        pq.write_table(pa.Table.from_pylist([message_], schema=RECORDS), os.path.join(topic, f"{message_['offset']}.parquet"))
        run_totals_stream(record_file_stream(spark, topic), totals)
        seen.append([(r["accountType"], r["accounts"], r["total"]) for r in totals.totals(spark).collect()])
    assert seen == [[("CASH", 1, Decimal("1.5"))], [("MARGIN", 1, 2)], [("MARGIN", 1, 2)]]
    # The last batch, run again after a failure, writes the same.
    batch = spark.read.schema(record_file_stream(spark, topic).schema).parquet(os.path.join(topic, "2.parquet"))
    totals.process_batch(batch, totals.last_batch)
    assert totals.totals(spark).count() == 1
