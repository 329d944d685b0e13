"""Account XML messages as delivered by a message broker.

A record carries ``key`` and ``value`` bytes plus ``topic``, ``partition``,
``offset``, ``timestamp`` and ``timestampType``. The value is an XML
document::

    <account><num/><accountKey/><amount/><accountType/><date/><time/></account>

Spark's ``from_xml`` reads one element, ignores what surrounds it and matches
names in any case, so it can't tell whether a message is valid. Values are
therefore read with Python's compiled XML parser, an Arrow batch at a time.
"""

from __future__ import annotations

import re
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Elements of an account message, in document order.
MESSAGE_FIELDS = ("num", "accountKey", "amount", "accountType", "date", "time")
REQUIRED_FIELDS = ("accountKey", "amount", "date")
ROOT = "account"

# Reasons a message is rejected, in the order they are checked.
REJECT_REASONS = ("null value", "not utf-8", "malformed xml", "wrong root", "missing element", "bad num")

# Sign and digits; with over ten digits that count, a number can't fit 32 bits.
_INTEGER = re.compile(r"([+-]?)0*([0-9]{1,10})")
_INT_RANGE = range(-(2**31), 2**31)


def read_message(value: bytes | None) -> dict[str, object]:
    """The fields of one message, or why it is rejected as ``reason``.

    Text is kept as written after entity decoding. An element given twice
    takes its last value, as fields assigned in document order do.
    """
    if value is None:
        return {"reason": REJECT_REASONS[0]}
    try:
        value.decode("utf-8")
        # The broker's bytes are UTF-8, whatever a declaration says.
        root = ElementTree.fromstring(value, ElementTree.XMLParser(encoding="utf-8"))
    except UnicodeDecodeError:
        return {"reason": REJECT_REASONS[1]}
    except ElementTree.ParseError:
        return {"reason": REJECT_REASONS[2]}
    if root.tag != ROOT:
        return {"reason": REJECT_REASONS[3]}
    fields: dict[str, object] = {e.tag: e.text or "" for e in root if e.tag in MESSAGE_FIELDS}
    if any(f not in fields for f in REQUIRED_FIELDS):
        return {"reason": REJECT_REASONS[4]}
    num = _INTEGER.fullmatch(fields.get("num", "0"))
    if num is None or int(num[1] + num[2]) not in _INT_RANGE:
        return {"reason": REJECT_REASONS[5]}
    return fields | {"num": int(num[1] + num[2])}


_PARSED = T.StructType(
    [T.StructField("reason", T.StringType()), T.StructField("num", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS[1:]]
)


@F.arrow_udf(_PARSED)
def _read_messages(values: pa.Array) -> pa.Array:
    return pa.array([read_message(v.as_py()) for v in values], to_arrow_type(_PARSED))


def parse_messages(records: DataFrame) -> DataFrame:
    """Add parsed message columns and validity to broker records.

    Adds ``valid`` (boolean), ``reason`` (NULL for valid messages) and the
    typed fields ``num`` (INT, 0 when absent), ``accountKey``, ``amount``,
    ``accountType``, ``date`` and ``time``, which are NULL for invalid
    messages. See :func:`read_message`.
    """
    # Declared non-deterministic so that later filters on validity aren't
    # pushed below it with a copy of the call: each value is parsed once.
    parsed = records.withColumn("_m", _read_messages.asNondeterministic()("value"))
    return parsed.select(
        *records.columns, F.col("_m.reason").isNull().alias("valid"), "_m.reason", *[f"_m.{f}" for f in MESSAGE_FIELDS]
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset).

    A replayed record repeats the same bytes, so any copy may be kept. The
    de-duplication shuffles on the record coordinate, which spreads the
    topic's partitions and offsets evenly even when one account dominates
    the payloads.
    """
    return records.dropDuplicates(["topic", "partition", "offset"])


def message_positions(messages: DataFrame) -> DataFrame:
    """Valid parsed messages as position records: ``amount`` becomes
    ``balance``, ``units`` is the empty string, and the record key,
    ``accountType`` and ``time`` are dropped."""
    return messages.where(F.col("valid")).select(
        "num",
        F.col("accountKey").alias("acctKey"),
        F.col("amount").alias("balance"),
        "date",
        F.lit("").alias("units"),
    )


def message_order() -> Column:
    """Order of messages for the same position: greatest (timestamp,
    partition, offset) is newest, whatever the arrival order."""
    return F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))
