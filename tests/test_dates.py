"""Date chunks against a step-by-step computation, on the tables and on
generated ranges."""

from __future__ import annotations

import calendar
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators import dates as D
from ledgerflow.plans import dates as P
from tests.compare import assert_same_rows, spark_rows


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def stepwise_chunks(start, end, step, unit):
    """Adds one step at a time from each chunk's end."""
    advance = (lambda d: d + dt.timedelta(days=step)) if unit == "DAYS" else (lambda d: add_months(d, step))
    out, lo, hi = [], start, advance(start)
    while True:
        if hi >= end:
            out.append((lo, end))
            return out
        out.append((lo, hi))
        lo, hi = hi + dt.timedelta(days=1), advance(hi)


def expected(rows):
    want = []
    for r in rows:
        if None in (r["startDate"], r["endDate"], r["step"], r["unit"]) or r["step"] < 1:
            continue
        if r["unit"] not in ("DAYS", "MONTHS"):
            continue
        for i, (a, b) in enumerate(stepwise_chunks(r["startDate"], r["endDate"], r["step"], r["unit"]), 1):
            want.append((r["range_id"], i, a, b))
    return want


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_split_matches_stepwise_chunks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = pq.read_table(os.path.join(data_dir, "date_ranges.parquet")).to_pylist()
    got = spark_rows(P.split_date_ranges(spark, data_dir))
    assert sorted(got) == sorted(expected(rows))


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_rejects_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(P.date_range_rejects(spark, data_dir), P.DATE_RANGE_REJECTS_SQL, data_dir)


def test_month_end_clamps_accumulate(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2018, 1, 31), dt.date(2018, 4, 30), 1, "MONTHS"),
         (2, dt.date(2017, 8, 1), dt.date(2018, 8, 1), 3, "MONTHS"),
         (3, dt.date(2017, 8, 1), dt.date(2017, 9, 1), 3, "MONTHS"),
         (4, dt.date(2018, 5, 1), dt.date(2018, 5, 1), 2, "DAYS"),
         (5, dt.date(2018, 6, 1), dt.date(2018, 5, 1), 2, "DAYS")],
        "range_id long, startDate date, endDate date, step int, unit string",
    )
    got = sorted(spark_rows(D.split_date_ranges(df)))
    d = dt.date
    assert [r[2:] for r in got if r[0] == 1] == [
        (d(2018, 1, 31), d(2018, 2, 28)), (d(2018, 3, 1), d(2018, 3, 28)),
        (d(2018, 3, 29), d(2018, 4, 28)), (d(2018, 4, 29), d(2018, 4, 30))]
    assert [r[2:] for r in got if r[0] == 2] == [
        (d(2017, 8, 1), d(2017, 11, 1)), (d(2017, 11, 2), d(2018, 2, 1)),
        (d(2018, 2, 2), d(2018, 5, 1)), (d(2018, 5, 2), d(2018, 8, 1))]
    assert [r[2:] for r in got if r[0] == 3] == [(d(2017, 8, 1), d(2017, 9, 1))]
    assert [r[2:] for r in got if r[0] == 4] == [(d(2018, 5, 1), d(2018, 5, 1))]
    assert [r[2:] for r in got if r[0] == 5] == [(d(2018, 6, 1), d(2018, 5, 1))]


dates_st = st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2031, 12, 31))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(dates_st, dates_st, st.integers(1, 40), st.sampled_from(["DAYS", "MONTHS"])),
                min_size=1, max_size=30))
def test_generated_ranges(spark, ranges):
    rows = [dict(range_id=i, startDate=a, endDate=b, step=n, unit=u) for i, (a, b, n, u) in enumerate(ranges)]
    df = spark.createDataFrame(
        [tuple(r.values()) for r in rows], "range_id long, startDate date, endDate date, step int, unit string"
    )
    assert sorted(spark_rows(D.split_date_ranges(df))) == sorted(expected(rows))


def test_long_ranges_span_several_blocks(spark):
    # Ranges made up for the test, each needing several thousand chunks.
    rows = [
        dict(range_id=1, startDate=dt.date(1990, 1, 1), endDate=dt.date(2020, 12, 31), step=1, unit="DAYS"),
        dict(range_id=2, startDate=dt.date(1000, 1, 31), endDate=dt.date(2000, 2, 29), step=1, unit="MONTHS"),
        dict(range_id=3, startDate=dt.date(2016, 2, 29), endDate=dt.date(2016, 3, 1), step=1, unit="DAYS"),
    ]
    df = spark.createDataFrame(
        [tuple(r.values()) for r in rows], "range_id long, startDate date, endDate date, step int, unit string"
    )
    want = sorted(expected(rows))
    assert sum(1 for w in want if w[0] == 1) > 2 * D.CHUNKS_PER_BLOCK
    assert sorted(spark_rows(D.split_date_ranges(df))) == want


def test_a_step_past_the_end_makes_one_chunk(spark):
    rows = [(i, dt.date(2018, 1, 1), dt.date(2018, 3, 1), step, unit) for i, (step, unit) in enumerate(
        (step, unit) for step in (59, 200_000_000, 2_147_483_647) for unit in ("DAYS", "MONTHS")
    )]
    ranges = spark.createDataFrame(rows, "range_id long, startDate date, endDate date, step int, unit string")
    got = {tuple(r) for r in D.split_date_ranges(ranges).collect()}
    assert got == {(i, 1, dt.date(2018, 1, 1), dt.date(2018, 3, 1)) for i in range(len(rows))}
