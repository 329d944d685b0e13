"""Hand-made edge cases for message parsing, filters and lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.messages import parse_messages
from ledgerflow.operators import lookups, scans, versions
from tests.compare import spark_rows
from tests.test_messages import FIELDS, python_parse

BODY = "<accountKey>42</accountKey><amount>1.50</amount><date>07-Mar-16</date>"

# Message payloads made up for the test, several deliberately malformed.
DOCUMENTS = [
    f"<account><num>7</num>{BODY}</account>",
    f"<account>{BODY}</account>",
    f'<?xml version="1.0" encoding="UTF-8"?><account><num>007</num>{BODY}</account>',
    f"<account><num>+5</num>{BODY}<extra>x</extra></account>",
    f"<account><num>-2147483648</num>{BODY}</account>",
    f"<account><num>2147483648</num>{BODY}</account>",
    f"<account><num>n/a</num>{BODY}</account>",
    f"<account><num> 5</num>{BODY}</account>",
    f"<account><num></num>{BODY}</account>",
    f"<acct><num>1</num>{BODY}</acct>",
    f"<account><num>1</num>{BODY}",
    "<account><num>1</num><amount>2</amount><date>d</date></account>",
    "<account><accountKey>  4&amp;2 </accountKey><amount>&lt;1&gt;</amount><date>x</date></account>",
    "<account><accountKey>é</accountKey><amount>1</amount><date>d</date><time></time></account>",
    "<account><accountKey></accountKey><amount>1</amount><date>d</date></account>",
    f"<!-- note --><account>{BODY}</account>",
    f"  <account>{BODY}</account>  ",
    f"<account>{BODY}<accountType>IRA</accountType><time>10:00</time></account>",
    f"<account>{BODY}<accountKey>43</accountKey></account>",
    f"<account><num>1</num><num>2</num>{BODY}</account>",
    "<account><accountKey><![CDATA[<5>]]></accountKey><amount>1</amount><date>d</date></account>",
    f'<!DOCTYPE account><account>{BODY}</account>',
    "not xml at all",
    "",
]


def records(spark, values):
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


def test_hand_made_messages_match_the_python_parser(spark):
    values = [bytearray(d.encode("utf-8")) for d in DOCUMENTS] + [bytearray(b"<account>\xff</account>"), None]
    got = {r.offset: r for r in parse_messages(records(spark, values)).collect()}
    mismatches = []
    for i, v in enumerate(values):
        want = python_parse(None if v is None else bytes(v))
        row = got[i]
        if (want is not None) != row.valid:
            mismatches.append((i, "valid", want, row.valid))
        elif want is not None:
            for f in FIELDS:
                if want.get(f) != row[f]:
                    mismatches.append((i, f, want.get(f), row[f]))
        if not row.valid:
            assert row.reason
    assert not mismatches, mismatches


@pytest.fixture(scope="module")
def log(spark):
    # A made-up log: an old matching value, a missing column and literal characters in keys.
    rows = [
        ("a_1", 1, 1, "a", "100", "0"),
        ("a_1", 2, 2, None, "100.00", None),
        ("a%_2", 1, 3, "a%", "5", None),
        ("a__3", 1, 4, "a_", "6", "1"),
        ("A_4", 1, 5, "A", "7", "0"),
    ]
    return spark.createDataFrame(rows, "row_key string, version long, seq long, accountKey string, balance string, units string")


def test_only_the_newest_value_is_tested(spark, log):
    current = versions.latest_values(log)
    assert spark_rows(scans.filter_columns_equal(current, {"balance": "100"}, ["row_key"])) == []
    assert {r[0] for r in spark_rows(scans.filter_columns_equal(current, {"units": "0"}, ["row_key"]))} == {
        "a_1", "a%_2", "A_4"}
    assert len(spark_rows(scans.filter_columns_equal(current, {}, ["row_key"]))) == 4


def test_wrong_literal_type_raises(spark, log):
    with pytest.raises(TypeError):
        scans.filter_columns_equal(versions.latest_values(log), {"balance": 100})
    with pytest.raises(KeyError):
        scans.filter_columns_equal(versions.latest_values(log), {"missing": "1"})


def test_prefix_characters_are_literal(spark, log):
    def keys(prefix):
        return sorted(r[0] for r in spark_rows(scans.filter_key_prefix(log, prefix)))

    assert keys("a%") == ["a%_2"]
    assert keys("a_") == ["a_1", "a__3"]
    assert keys("a__") == ["a__3"]
    assert keys("a") == ["a%_2", "a_1", "a__3"]
    assert keys("") == ["A_4", "a%_2", "a_1", "a__3"]


def test_exact_account_stops_at_a_separator(spark, log):
    got = sorted(r[3] for r in spark_rows(scans.account_positions(log, "a", exact=True)))
    assert got == ["a_1", "a__3"]


def test_lookup_keeps_duplicates_misses_and_nulls(spark, log):
    reqs = spark.createDataFrame([("a_1", 1), ("a_1", 1), ("zz", 2), (None, 2), ("", 3), ("A_1", 3)],
                                 "rowKey string, batch_id int")
    got = sorted(spark_rows(lookups.lookup_by_keys(log, reqs)), key=repr)
    assert len(got) == 6
    assert [r[0] for r in got if r[5] is not None] == ["a_1", "a_1"]
    assert sum(1 for r in got if r[0] == "a_1" and r[4] == "100.00" and r[3] == "a") == 2
    assert all(r[2] == 1 for r in got)
    empty = lookups.lookup_by_keys(log, reqs.where(F.lit(False)))
    assert empty.count() == 0
