"""Message jobs against a brute-force parse written with Python's own
XML parser over the same records."""

from __future__ import annotations

import hashlib
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from ledgerflow.functions.messages import parse_messages
from ledgerflow.plans import messages as M
from ledgerflow.plans.positions import busiest_account, read_log
from tests.compare import spark_rows

FIELDS = ("num", "accountKey", "amount", "accountType", "date", "time")


def python_parse(value: bytes | None) -> dict | None:
    """Parsed fields of a valid message, or None when it must be rejected."""
    if value is None:
        return None
    try:
        value.decode("utf-8")
        root = ET.fromstring(value)
    except (UnicodeDecodeError, ET.ParseError):
        return None
    if root.tag != "account":
        return None
    found = {}
    for child in root:
        if child.tag in FIELDS:
            found[child.tag] = child.text or ""
    if any(f not in found for f in ("accountKey", "amount", "date")):
        return None
    num = found.get("num")
    if num is not None:
        body = num[1:] if num[:1] in "+-" else num
        if not body or not all("0" <= ch <= "9" for ch in body):
            return None
        if not -(2**31) <= int(num) < 2**31:
            return None
    found["num"] = int(num) if num is not None else 0
    return found


def distinct_records(data_dir: str, topic: str | None = "ledger.accounts") -> list[dict]:
    rows = pq.read_table(os.path.join(data_dir, "account_messages.parquet")).to_pylist()
    seen = {}
    for r in rows:
        if topic is None or r["topic"] == topic:
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


@pytest.fixture(scope="module", params=["odd", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_parse_account_xml(spark, folder):
    want = []
    for r in distinct_records(folder):
        p = python_parse(r["value"])
        fields = tuple(p.get(f) if p else None for f in FIELDS)
        want.append((r["topic"], r["partition"], r["offset"], p is not None, *fields))
    got = spark_rows(M.parse_account_xml(spark, folder))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_rejects_are_the_invalid_messages(spark, folder):
    want = {
        (r["topic"], r["partition"], r["offset"], r["value"])
        for r in distinct_records(folder)
        if python_parse(r["value"]) is None
    }
    got = M.message_rejects(spark, folder).collect()
    assert {(r.topic, r.partition, r.offset, r.value) for r in got} == want
    assert all(r.reason for r in got)


def test_dedupe_replayed_messages(spark, folder):
    want = {(r["topic"], r["partition"], r["offset"]) for r in distinct_records(folder, topic=None)}
    got = M.dedupe_replayed_messages(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.topic, r.partition, r.offset) for r in got} == want


def test_keys_of_valid_messages(spark, folder):
    want_comp, want_hash = set(), set()
    for r in distinct_records(folder):
        p = python_parse(r["value"])
        if p:
            coord = (r["topic"], r["partition"], r["offset"])
            a, d = p["accountKey"], p["date"]
            want_comp.add((*coord, f"{a}_{d}", f"{a}-{d}"))
            h = hashlib.md5(a.encode("utf-8")).hexdigest().upper()
            want_hash.add((*coord, f"{h}_{a}_{d}"))
    assert set(spark_rows(M.key_composite(spark, folder))) == want_comp
    assert set(spark_rows(M.key_hashed(spark, folder))) == want_hash


def test_gate_on_existing(spark, folder):
    valid = [r for r in distinct_records(folder) if python_parse(r["value"])]
    open_gate = M.gate_on_existing(spark, folder)
    assert open_gate.count() == len(valid)
    closed = M.gate_on_existing(spark, folder, prefix="no such account")
    assert closed.count() == 0
    assert M.gate_on_existing(spark, folder, prefix="").count() == len(valid)


def test_upsert_balances(spark, folder):
    log = pq.read_table(os.path.join(folder, "position_writes.parquet")).to_pylist()
    best: dict[tuple, tuple] = {}

    def offer(key, col, order, value):
        if value is None:
            return
        cur = best.get((key, col))
        if cur is None or order > cur[0]:
            best[(key, col)] = (order, value)

    keys = set()
    for w in log:
        keys.add(w["row_key"])
        for c in ("accountKey", "balance", "units"):
            offer(w["row_key"], c, (w["version"], 0, w["seq"], 0), w[c])
    for r in distinct_records(folder):
        p = python_parse(r["value"])
        if p:
            key = f"{p['accountKey']}_{p['date']}"
            keys.add(key)
            millis = int(r["timestamp"].timestamp() * 1000 // 1)
            ts = r["timestamp"]
            millis = (int(ts.timestamp()) * 1000) + ts.microsecond // 1000
            offer(key, "balance", (millis, 1, r["partition"], r["offset"]), p["amount"])
    want = {
        (k, *[best.get((k, c), (None, None))[1] for c in ("accountKey", "balance", "units")]) for k in keys
    }
    got = spark_rows(M.upsert_balances(spark, folder))
    assert len(got) == len(want)
    assert set(got) == want


def test_busiest_account_is_a_written_account(spark, small):
    log = read_log(spark, small)
    acct = busiest_account(log)
    assert log.where(log.accountKey == acct).count() > 0


def _one(spark, value: str):
    records = spark.createDataFrame([(bytearray(value.encode()),)], "value binary")
    return parse_messages(records).select("valid", "accountKey").first()


DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'
GOOD = "<account><accountKey>7</accountKey><amount>1</amount><date>07-Mar-16</date></account>"


@pytest.mark.parametrize(
    "value, valid",
    [
        (GOOD + "\n<!-- end -->", True),
        ("<?audit on?>" + GOOD, True),
        ("\ufeff" + GOOD, True),
        (" " * 300_000 + GOOD, True),
        ("<!--" + "a-" * 150_000 + "x-->" + GOOD, True),
        ("<!-- x -->" * 20_000 + GOOD, True),
        (DECLARATION + GOOD, True),
        ("<!DOCTYPE account>" + GOOD, True),
        (GOOD + "text", False),
        (GOOD + GOOD, False),
        (GOOD + "<open>", False),
        (GOOD.replace("accountKey", "ACCOUNTKEY"), False),
        ("<acct/>" + GOOD, False),
        (" " + DECLARATION + GOOD, False),
        (DECLARATION * 2 + GOOD, False),
        ("<!DOCTYPE account>" * 2 + GOOD, False),
        ("<!-- a -- b -->" + GOOD, False),
        (GOOD + "<![CDATA[x]]>", False),
        (GOOD + "&#32;", False),
        (GOOD + "</account>", False),
        (GOOD.replace(">7<", ">&unknown;<"), False),
        (GOOD.replace("<amount>", "<num>-2147483648</num><amount>"), True),
        (GOOD.replace("<amount>", "<num>+00000000000002147483648</num><amount>"), False),
    ],
    ids=[
        "comment after", "instruction", "byte order mark", "blanks", "long comment", "many comments", "declaration", "document type",
        "text after", "two roots", "unclosed after", "other case", "root after another", "blank before declaration", "two declarations",
        "two document types", "dashes in a comment", "character data after", "reference after", "closed twice", "unknown entity",
        "smallest number", "number too large",
    ],
)
def test_message_validity(spark, value, valid):
    # Messages made up for the test, some deliberately broken.
    assert _one(spark, value)["valid"] is valid


def test_names_match_exactly(spark):
    # Messages made up for the test.
    both = GOOD.replace("<amount>", "<AccountKey>9</AccountKey><amount>")
    assert _one(spark, both)["accountKey"] == "7"


def test_entities_of_the_document_type_are_decoded(spark):
    declared = '<!DOCTYPE account [<!ENTITY who "7 &#38;#38; 8">]>' + GOOD.replace(">7<", ">&who;<")
    assert _one(spark, declared)["accountKey"] == "7 & 8"
