"""The account-message pipeline: topic -> position table and serving snapshot.

One checkpointed streaming query reads the topic and, in each micro-batch:

1. parses each record once, with no shuffle: replayed records are resolved
   when the logs are read;
2. writes rejected messages to the quarantine, with the reason;
3. upserts each valid message's amount as the balance of ``account_date``
   by appending the batch's updates to the position log;
4. records which (topic, partition, offset) coordinates it consumed, as
   bitmaps of blocks of offsets;
5. checks the existence gate against the position table and, when open,
   appends whole positions to the snapshot log, after the table.

Reads resolve the logs: per key, the message with the greatest
(timestamp, partition, offset) wins, whatever the arrival order, so the
result equals one batch run over the whole topic. See
:mod:`ledgerflow.streaming.logs` for replays, restarts and compaction.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import keys
from ledgerflow.functions.messages import distinct_records, message_order, parse_messages
from ledgerflow.operators.lookups import gate_open
from ledgerflow.streaming.logs import StreamLogs, newest_per_key
from ledgerflow.streaming.sources import topic_records

REJECTS_SCHEMA = "topic string, partition int, offset bigint, value binary, reason string"


def offset_blocks(records: DataFrame) -> DataFrame:
    """One row per topic partition and block of 32,768 offsets: a bitmap of
    the offsets that occur, and the greatest of them."""
    return records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets"), F.max("offset").alias("max_offset")
    )


def merge_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` with one row per topic partition and block."""
    return blocks.groupBy("topic", "partition", "block").agg(
        F.bitmap_or_agg("offsets").alias("offsets"), F.max("max_offset").alias("max_offset")
    )


@dataclass
class PositionStream(StreamLogs):
    """The pipeline's logs and the tables they resolve to.

    The existence gate's decision is kept there too (see :meth:`_gate_open`).
    """

    gate_prefix: str | None = None
    _gate: bool | None = field(default=None, init=False, repr=False, compare=False)

    schemas: ClassVar = {
        "rejects": REJECTS_SCHEMA,
        "position_updates": "row_key string, balance string, timestamp timestamp, partition int, offset bigint",
        "consumed": "topic string, partition int, block bigint, offsets binary, max_offset bigint",
        "snapshot_puts": (
            "id string, num int, acctKey string, balance string, date string, units string, "
            "timestamp timestamp, partition int, offset bigint"
        ),
    }
    folds: ClassVar = {
        "position_updates": lambda rows: newest_per_key(rows, "row_key"),
        "snapshot_puts": lambda rows: newest_per_key(rows, "id"),
        "consumed": merge_blocks,
    }

    # Resolved tables ---------------------------------------------------

    def positions(self, spark: SparkSession) -> DataFrame:
        """The position table: per row key, the balance of the newest message
        and that message's timestamp, which the shuffle carries once, as a
        part of the order."""
        return (
            self.read_log(spark, "position_updates")
            .groupBy("row_key")
            .agg(F.max(F.struct(message_order().alias("order"), "balance")).alias("_w"))
            .select("row_key", "_w.balance", F.col("_w.order.timestamp").alias("updated_at"))
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Serving snapshot: per id, the newest whole position."""
        record = F.struct("num", "acctKey", "balance", "date", "units")
        return (
            self.read_log(spark, "snapshot_puts")
            .groupBy("id")
            .agg(F.max_by(record, message_order()).alias("_p"))
            .select("id", "_p.*")
        )

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Quarantined messages, once per record coordinate."""
        return distinct_records(self.read_log(spark, "rejects"))

    def offsets(self, spark: SparkSession) -> DataFrame:
        """Per topic partition: the greatest offset consumed and the number
        of distinct offsets (replays once), valid and rejected alike."""
        return (
            merge_blocks(self.read_log(spark, "consumed"))
            .groupBy("topic", "partition")
            .agg(F.max("max_offset").alias("max_offset"), F.sum(F.bitmap_count("offsets")).alias("records"))
        )

    # Writing one micro-batch -------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int, position_table: DataFrame | None) -> None:
        # Each log below reads the cached batch, so it holds only what they
        # write, and a message's bytes only where they go to the quarantine.
        parsed = parse_messages(topic_records(batch, self.topic))
        parsed = parsed.select(
            "topic", "partition", "offset", "timestamp", "num", "accountKey", "amount", "date",
            "valid", "reason", F.when(~F.col("valid"), F.col("value")).alias("value"),
        ).persist()
        try:
            rejected = parsed.where(~F.col("valid")).select("topic", "partition", "offset", "value", "reason")
            self.write_batch(rejected, "rejects", batch_id)
            valid = parsed.where(F.col("valid"))
            updates = valid.select(
                keys.composite_key("accountKey", "date").alias("row_key"),
                F.col("amount").alias("balance"),
                "timestamp",
                "partition",
                "offset",
            )
            self.write_batch(updates, "position_updates", batch_id)
            self.write_batch(offset_blocks(parsed), "consumed", batch_id)
            puts = valid.select(
                keys.composite_key("accountKey", "date").alias("id"),
                "num",
                F.col("accountKey").alias("acctKey"),
                F.col("amount").alias("balance"),
                "date",
                F.lit("").alias("units"),
                "timestamp",
                "partition",
                "offset",
            )
            if not self._gate_open(batch.sparkSession, position_table, batch_id):
                puts = puts.where(F.lit(False))
            self.write_batch(puts, "snapshot_puts", batch_id)
        finally:
            parsed.unpersist()

    def _gate_open(self, spark: SparkSession, position_table: DataFrame | None, batch_id: int) -> bool:
        """Whether the position table that was seeded before the stream has a
        key with the prefix.

        The first batch decides and writes the decision beside the logs; all
        later batches and runs read it, so the snapshot depends neither on
        batch boundaries nor on what the stream itself writes.
        """
        if self.gate_prefix is None:
            return True
        if self._gate is None:
            path = f"{self.root}/gate"
            if batch_id == 0:
                opened = position_table is not None and gate_open(position_table, self.gate_prefix)
                decision = spark.range(1).coalesce(1).select(F.lit(opened).alias("open"))
                decision.write.mode("overwrite").parquet(path)
                self._gate = opened
            else:
                self._gate = spark.read.schema("open boolean").parquet(path).first()["open"]
        return self._gate


def run_position_stream(
    records: DataFrame,
    pipeline: PositionStream,
    *,
    position_table: DataFrame | None = None,
    available_now: bool = True,
):
    """Run ``pipeline`` over a streaming DataFrame of broker records; see
    :meth:`~ledgerflow.streaming.logs.StreamLogs.run`."""
    return pipeline.run(
        records, lambda batch, batch_id: pipeline.process_batch(batch, batch_id, position_table), available_now=available_now
    )
