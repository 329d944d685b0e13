"""Jobs over the account message topic (``account_messages``) as a table.

The streaming jobs in :mod:`ledgerflow.plans.streams` apply the same
parsing and keying per micro-batch; these batch jobs give the same answers
over the whole topic at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import keys
from ledgerflow.functions.messages import distinct_records, message_order, parse_messages
from ledgerflow.functions.values import calendar_date
from ledgerflow.operators import lookups, versions
from ledgerflow.operators.balances import differing_balances, stored_balances
from ledgerflow.plans.positions import busiest_account, read_log
from ledgerflow.sources.tables import append_table, read_table, write_table
from ledgerflow.workspace import run_dir

MESSAGE_TABLE = "account_messages"
ACCOUNT_TOPIC = "ledger.accounts"


def read_records(spark: SparkSession, data_dir: str, topic: str | None = ACCOUNT_TOPIC) -> DataFrame:
    """Broker records, optionally of one topic (the filter reaches the scan)."""
    records = read_table(spark, data_dir, MESSAGE_TABLE)
    return records if topic is None else records.where(F.col("topic") == F.lit(topic))


def parsed_messages(spark: SparkSession, data_dir: str, topic: str = ACCOUNT_TOPIC) -> DataFrame:
    """Every record of ``topic`` parsed, replays included.

    A replay repeats the bytes of its record, so it parses to the same row.
    Jobs therefore parse first, keep the rows and columns they need, and
    only then keep one row per record coordinate
    (:func:`~ledgerflow.functions.messages.distinct_records`): the
    de-duplication shuffles those few columns instead of whole documents.
    """
    return parse_messages(read_records(spark, data_dir, topic))


def parse_account_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields and validity of every account message."""
    return distinct_records(
        parsed_messages(spark, data_dir).select(
            "topic", "partition", "offset", "valid", "num", "accountKey", "amount", "accountType", "date", "time"
        )
    )


def dedupe_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (topic, partition, offset) once, across all topics."""
    return distinct_records(read_records(spark, data_dir, topic=None)).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be parsed, with the raw value and a reason."""
    return distinct_records(
        parsed_messages(spark, data_dir)
        .where(~F.col("valid"))
        .select("topic", "partition", "offset", "value", "reason")
    )


def key_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys ``account_date`` and ``account-date`` of valid messages."""
    return distinct_records(
        parsed_messages(spark, data_dir)
        .where(F.col("valid"))
        .select(
            "topic",
            "partition",
            "offset",
            keys.composite_key("accountKey", "date", "_").alias("key_underscore"),
            keys.composite_key("accountKey", "date", "-").alias("key_dash"),
        )
    )


def key_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed keys ``MD5(account)_account_date`` of valid messages."""
    return distinct_records(
        parsed_messages(spark, data_dir)
        .where(F.col("valid"))
        .select("topic", "partition", "offset", keys.hashed_key("accountKey", "date").alias("hashed_key"))
    )


def gate_on_existing(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Message positions, passed on only when the position table holds a key
    under ``prefix`` (default: the busiest account)."""
    log = read_log(spark, data_dir)
    prefix = busiest_account(log) if prefix is None else prefix
    positions = distinct_records(
        parsed_messages(spark, data_dir)
        .where(F.col("valid"))
        .select(
            "topic",
            "offset",
            "partition",
            "num",
            F.col("accountKey").alias("acctKey"),
            F.col("amount").alias("balance"),
            "date",
            F.lit("").alias("units"),
        )
    ).drop("topic")
    return lookups.gate_on_existing(positions, log, prefix)


# Sequence numbers of messages start here, above those of all other writes.
MESSAGE_SEQ = 1 << 62
OFFSET_BITS = 44


def message_balance_updates(messages: DataFrame) -> DataFrame:
    """Valid messages as balance-only writes of the position log.

    ``row_key`` is ``accountKey_date``; ``version`` is the broker timestamp
    in epoch milliseconds. ``seq`` ranks a message after every other write of
    its version, and messages among themselves by (partition, offset), with
    room for 2**18 partitions of 2**44 offsets.
    """
    seq = F.lit(MESSAGE_SEQ) + F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")
    return messages.where(F.col("valid")).select(
        keys.composite_key("accountKey", "date").alias("row_key"),
        F.unix_millis("timestamp").alias("version"),
        seq.alias("seq"),
        F.lit(None).cast("string").alias("accountKey"),
        F.col("amount").alias("balance"),
        F.lit(None).cast("string").alias("units"),
    )


def upsert_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply balance updates from valid messages to the current positions.

    The log is its base files plus appended segments: the updates are
    appended as a new segment (the base is never copied or rewritten), and
    the new current table resolves base and segments together per column,
    so accountKey and units of existing rows survive a balance-only update.
    """
    work = run_dir(spark, "upsert_balances")
    segment = f"{work}/log_segment"
    valid = distinct_records(
        parsed_messages(spark, data_dir)
        .where(F.col("valid"))
        .select("topic", "partition", "offset", "timestamp", "accountKey", "date", "amount", "valid")
    )
    append_table(message_balance_updates(valid), segment)
    log = read_log(spark, data_dir).unionByName(spark.read.parquet(segment))
    return write_table(versions.latest_values(log), f"{work}/current")


def reconcile_messages_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and days whose newest received amount and newest stored
    balance disagree. Replays change nothing, as only the newest message of
    an account and day counts."""
    received = (
        parsed_messages(spark, data_dir)
        .where(F.col("valid"))
        .select(F.col("accountKey").alias("account"), calendar_date("date").alias("position_date"), "amount", message_order().alias("_order"))
        .where("position_date is not null")
        .groupBy("account", "position_date")
        .agg(F.max_by("amount", "_order").alias("balance"))
    )
    return differing_balances(received, stored_balances(read_log(spark, data_dir)))
