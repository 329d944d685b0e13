"""Running totals per position date and account type, with corrections.

A later message for an account and day corrects the earlier one: its amount
replaces the earlier amount, maybe under another account type. Totals can't
be kept by adding up alone, so the stream also keeps each account and day's
standing message. A micro-batch looks up what its messages replace and
writes the difference: what the new messages add and what the replaced ones
take back. Totals are the sums of these differences, exact in any order of
arrival.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.messages import distinct_records, message_order, parse_messages
from ledgerflow.functions.values import calendar_date, exact_amount
from ledgerflow.streaming.ingest import REJECTS_SCHEMA
from ledgerflow.streaming.logs import StreamLogs, newest_per_key
from ledgerflow.streaming.sources import topic_records

STANDING_KEY = ("accountKey", "position_date")
_STANDING = (*STANDING_KEY, "accountType", "amount", "timestamp", "partition", "offset")


def sum_changes(changes: DataFrame) -> DataFrame:
    """``changes`` added up per group, without the groups that they cancel."""
    total = F.sum("total").cast("decimal(38,6)").alias("total")
    summed = changes.groupBy("position_date", "accountType").agg(F.sum("accounts").alias("accounts"), total)
    return summed.where("accounts <> 0 or total <> 0")


@dataclass
class AccountTypeTotals(StreamLogs):
    """The logs behind the totals and the totals themselves."""

    schemas: ClassVar = {
        "rejects": REJECTS_SCHEMA,
        "standings": (
            "accountKey string, position_date date, accountType string, amount decimal(20,6), "
            "timestamp timestamp, partition int, offset bigint"
        ),
        "changes": "position_date date, accountType string, accounts bigint, total decimal(38,6)",
    }
    folds: ClassVar = {"standings": lambda rows: newest_per_key(rows, *STANDING_KEY), "changes": sum_changes}

    def totals(self, spark: SparkSession) -> DataFrame:
        """position_date, accountType, accounts (how many accounts count) and
        total (the exact sum of their amounts). A group whose last message
        was replaced isn't there."""
        return sum_changes(self.read_log(spark, "changes"))

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Messages that don't count, once per record coordinate: invalid
        ones and those without a readable amount or date."""
        return distinct_records(self.read_log(spark, "rejects"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's rejects, standing messages and changes.

        Earlier standings are read only up to the batch before, so a replayed
        batch finds what its first attempt found. They are cut down to the
        batch's keys before they are resolved, and each side of the join has
        one row per key, so an account with very many messages isn't one
        task's work.
        """
        spark = batch.sparkSession
        parsed = parse_messages(topic_records(batch, self.topic)).select(
            "topic", "partition", "offset", "timestamp", "value", "accountKey", "accountType",
            exact_amount("amount").alias("amount"), calendar_date("date").alias("position_date"), "reason",
        )
        unreadable = F.when(F.col("amount").isNull(), "unreadable amount").when(F.col("position_date").isNull(), "unreadable date")
        parsed = parsed.withColumn("reason", F.coalesce("reason", unreadable)).persist()
        try:
            rejected = parsed.where("reason is not null").select("topic", "partition", "offset", "value", "reason")
            self.write_batch(rejected, "rejects", batch_id)
            new = newest_per_key(parsed.where("reason is null").select(*_STANDING), *STANDING_KEY)
            held = self.read_log(spark, "standings", through_batch=batch_id - 1)
            held = newest_per_key(held.join(new.select(*STANDING_KEY), [*STANDING_KEY], "left_semi"), *STANDING_KEY)
            old = held.select(
                *STANDING_KEY, F.struct("accountType", "amount").alias("_replaced"), message_order().alias("_order")
            )
            standing = new.join(old, [*STANDING_KEY], "left").where(F.col("_order").isNull() | (F.col("_order") < message_order()))
            standing = standing.select(*_STANDING, "_replaced").persist()
            self.write_batch(standing.select(*_STANDING), "standings", batch_id)
            added = F.struct("accountType", F.lit(1).cast("long").alias("accounts"), F.col("amount").cast("decimal(38,6)").alias("total"))
            taken = F.struct(
                F.col("_replaced.accountType").alias("accountType"), F.lit(-1).cast("long").alias("accounts"),
                (-F.col("_replaced.amount")).cast("decimal(38,6)").alias("total"),
            )
            both = F.when(F.col("_replaced").isNull(), F.array(added)).otherwise(F.array(added, taken))
            self.write_batch(sum_changes(standing.select("position_date", F.inline(both))), "changes", batch_id)
            standing.unpersist()
        finally:
            parsed.unpersist()


def run_totals_stream(records: DataFrame, totals: AccountTypeTotals, *, available_now: bool = True):
    """Keep ``totals`` up to date from a streaming DataFrame of broker
    records; see :meth:`~ledgerflow.streaming.logs.StreamLogs.run`."""
    return totals.run(records, totals.process_batch, available_now=available_now)
