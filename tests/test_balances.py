"""Monthly statements, balances on requested days, the reconciliation of
messages with the store and the coverage of date chunks.

Expected answers come from plain Python over the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerflow.functions.keys import key_account
from ledgerflow.operators.balances import balances_on_days, differing_balances, key_day, monthly_statements
from ledgerflow.operators.coverage import coverage_by_chunk
from ledgerflow.plans import dates, messages, positions
from tests.compare import spark_rows
from tests.test_history import LOG, python_days
from tests.test_messages import distinct_records, python_parse
from tests.test_values import python_amount, python_date


@pytest.fixture(scope="module", params=["odd", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def daily_amounts(data_dir: str) -> dict[str, dict]:
    """The readable balances of each account by day, in order."""
    accounts = defaultdict(dict)
    for (account, day), text in sorted(python_days(data_dir).items()):
        amount = python_amount(text)
        if amount is not None:
            accounts[account][day] = amount
    return accounts


def next_month(month: dt.date) -> dt.date:
    return (month + dt.timedelta(days=31)).replace(day=1)


def log_of(spark, writes):
    """Writes (row key, balance), made up for the test."""
    return spark.createDataFrame([(k, 1, i, None, b, None) for i, (k, b) in enumerate(writes)], LOG)


def test_monthly_statements(spark, folder):
    want = set()
    for account, days in daily_amounts(folder).items():
        month, last, opening = min(days).replace(day=1), max(days), None
        while month <= last:
            inside = [d for d in days if d.replace(day=1) == month]
            closing = days[max(inside)] if inside else opening
            want.add((account, month, len(inside), opening, closing))
            month, opening = next_month(month), closing
    got = spark_rows(positions.monthly_account_statements(spark, folder))
    assert len(got) == len(want) and set(got) == want


def test_months_without_positions_keep_the_balance(spark):
    log = log_of(spark, [("1_31-Dec-15", "5"), ("1_02-Mar-16", "8"), ("1_01-Mar-16", "7"), ("2_01-Mar-16", "x")])
    rows = sorted((r["month"].isoformat(), r["positions"], r["opening"], r["closing"]) for r in monthly_statements(log).collect())
    assert rows == [("2015-12-01", 1, None, 5), ("2016-01-01", 0, 5, 5), ("2016-02-01", 0, 5, 5), ("2016-03-01", 2, 5, 8)]
    assert monthly_statements(log.limit(0)).count() == 0


def test_balances_on_requested_dates(spark, folder):
    accounts = daily_amounts(folder)
    requests = positions.read_lookups(spark, folder)
    want = Counter()
    for r in requests.select("rowKey", "batch_id", key_account("rowKey").alias("a"), key_day("rowKey").alias("d")).collect():
        days = accounts.get(r["a"], {})
        held = max((d for d in days if d <= r["d"]), default=None) if r["d"] else None
        want[r["rowKey"], r["batch_id"], held, days.get(held)] += 1
    assert Counter(spark_rows(positions.balances_on_requested_dates(spark, folder))) == want


def test_the_balance_in_force(spark):
    log = log_of(spark, [("1_07-Mar-16", "5"), ("1-09-Mar-16", "6"), ("1_10-Mar-16_-4", "n/a"), ("12_01-Jan-01", "9")])
    asked = {
        "1_06-Mar-16": None, "1_07-Mar-16": 5, "1_08-Mar-16_77": 5, "1_09-Mar-16": 6, "1-31-Dec-99": 6,
        " 1_09-Mar-16": None, "1_31-Feb-17": None, "3_09-Mar-16": None, "": None, None: None,
    }
    # The requests' own columns clash with those that the operator adds.
    requests = spark.createDataFrame([(k, i, k) for i, k in enumerate([*asked, *asked])], "rowKey string, _day int, account string")
    rows = balances_on_days(log, requests).collect()
    assert sorted(r["_day"] for r in rows) == list(range(2 * len(asked)))
    assert all(r["balance"] == asked[r["rowKey"]] and r["account"] == r["rowKey"] for r in rows)
    assert [r["balance"] for r in balances_on_days(log.limit(0), requests).collect()] == [None] * len(rows)


def test_reconciliation_of_messages(spark, folder):
    received = {}
    for r in distinct_records(folder):
        p = python_parse(r["value"])
        day = python_date(p["date"]) if p else None
        if day is not None:
            order, key = (r["timestamp"], r["partition"], r["offset"]), (p["accountKey"], day)
            if key not in received or order > received[key][0]:
                received[key] = (order, p["amount"])
    stored, want = python_days(folder), set()
    for key in received.keys() | stored.keys():
        left, right = received.get(key, (None, None))[1], stored.get(key)
        if left is None or right is None:
            want.add((*key, "not_received" if left is None else "not_stored", left, right))
        elif left != right and (python_amount(left) is None or python_amount(left) != python_amount(right)):
            want.add((*key, "different", left, right))
    got = spark_rows(messages.reconcile_messages_with_store(spark, folder))
    assert len(got) == len(want) and set(got) == want


def test_equal_values_agree(spark):
    kind = "account string, position_date date, balance string"
    day = dt.date(2016, 3, 7)
    left = spark.createDataFrame([(a, day, b) for a, b in [("1", "1,250.00"), ("2", "n/a"), ("3", "n/a"), ("4", "1"), ("5", None)]], kind)
    right = spark.createDataFrame([(a, day, b) for a, b in [("1", "1250"), ("2", "n/a"), ("3", "1"), ("4", None), ("5", "2")]], kind)
    rows = {(r["account"], r["kind"]) for r in differing_balances(left, right).collect()}
    assert rows == {("3", "different"), ("4", "not_stored"), ("5", "not_received")}


def test_coverage_of_chunks(spark, folder):
    keys = pq.read_table(os.path.join(folder, "position_writes.parquet"), columns=["row_key"])["row_key"].to_pylist()
    written = spark.createDataFrame([(k,) for k in set(keys)], "k string").select(key_account("k"), key_day("k")).distinct()
    per_day = Counter(day for account, day in spark_rows(written) if account and day)
    got = dates.backfill_coverage_by_chunk(spark, folder).collect()
    chunks = spark_rows(dates.split_date_ranges(spark, folder))
    assert Counter(tuple(r)[:4] for r in got) == Counter(chunks)
    for r in got:
        days = [r["chunk_start"] + dt.timedelta(days=i) for i in range((r["chunk_end"] - r["chunk_start"]).days + 1)]
        assert (r["positions"], r["empty_days"]) == (sum(per_day[d] for d in days), sum(d not in per_day for d in days))


def test_chunks_outside_the_calendar_of_keys(spark):
    log = log_of(spark, [("1_01-Jan-00", None), ("1-01-Jan-00", "1"), ("2_01-Jan-00", None), ("1_31-Dec-99", "1"), ("1_31-Feb-16", "1"), ("?", "1")])
    day = dt.date.fromisoformat
    spans = [("1990-01-01", "1999-12-31"), ("1999-12-31", "2000-01-01"), ("2000-01-02", "2200-01-01"), ("2100-01-01", "2100-01-02"), ("2001-01-02", "2001-01-01")]
    chunks = spark.createDataFrame([(i, day(a), day(b)) for i, (a, b) in enumerate(spans)], "id int, chunk_start date, chunk_end date")
    got = {r["id"]: (r["positions"], r["empty_days"]) for r in coverage_by_chunk(chunks, log).collect()}
    assert got == {0: (0, 3652), 1: (2, 1), 2: (1, (day("2200-01-01") - day("2000-01-02")).days), 3: (0, 2), 4: (0, 0)}
    assert {r["positions"] for r in coverage_by_chunk(chunks, log.limit(0)).collect()} == {0}
