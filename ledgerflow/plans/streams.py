"""Streaming jobs over the account message topic.

Each job streams the topic's records from the earliest offset through a
checkpointed query that stops when it has consumed what is available,
then returns the table the stream produced, read back from its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.messages import message_positions, parse_messages
from ledgerflow.plans.messages import ACCOUNT_TOPIC, MESSAGE_TABLE
from ledgerflow.plans.positions import busiest_account, read_log
from ledgerflow.streaming.ingest import PositionStream, run_position_stream
from ledgerflow.streaming.sources import record_file_stream, records_as_text, table_file_glob, topic_records
from ledgerflow.streaming.totals import AccountTypeTotals, run_totals_stream
from ledgerflow.workspace import run_dir


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_file_stream(spark, table_file_glob(data_dir, MESSAGE_TABLE))


def _to_files(stream: DataFrame, root: str) -> DataFrame:
    """Run ``stream`` into a Parquet file sink until caught up and read the
    sink back (through its commit log, so only committed batches count)."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/sink")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.parquet(f"{root}/sink")


def stream_messages(spark: SparkSession, data_dir: str, topic: str = ACCOUNT_TOPIC) -> DataFrame:
    """Every record of ``topic`` as delivered, key and value as text."""
    stream = records_as_text(topic_records(_records(spark, data_dir), topic))
    return _to_files(stream, run_dir(spark, "stream_messages"))


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered valid account message as a position record."""
    stream = message_positions(parse_messages(topic_records(_records(spark, data_dir), ACCOUNT_TOPIC)))
    return _to_files(stream, run_dir(spark, "stream_positions"))


def run_message_stream(spark: SparkSession, data_dir: str, job: str, gate_prefix: str | None = None) -> PositionStream:
    """Run the message pipeline over the whole topic, with the position
    table seeded from the change log for the gate (default prefix: the
    busiest account of the change log)."""
    if gate_prefix is None:
        gate_prefix = busiest_account(read_log(spark, data_dir))
    pipeline = PositionStream(run_dir(spark, job), ACCOUNT_TOPIC, gate_prefix)
    run_position_stream(_records(spark, data_dir), pipeline, position_table=read_log(spark, data_dir))
    return pipeline


def stream_account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position table fed by the message stream: newest balance per key."""
    return run_message_stream(spark, data_dir, "stream_account_positions").positions(spark)


def stream_position_snapshot(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Serving snapshot fed by the stream behind the existence gate."""
    return run_message_stream(spark, data_dir, "stream_position_snapshot", prefix).snapshot(spark)


def stream_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the stream quarantined instead of stopping."""
    return run_message_stream(spark, data_dir, "stream_message_rejects").rejects(spark)


def stream_offsets_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the stream has processed each topic partition."""
    return run_message_stream(spark, data_dir, "stream_offsets_committed").offsets(spark)


def compact_stream_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the message pipeline over the topic, fold its committed batches
    into a base, and read the position table from the base: the same table
    as reading every batch."""
    pipeline = PositionStream(run_dir(spark, "compact_stream_logs"), ACCOUNT_TOPIC)
    run_position_stream(_records(spark, data_dir), pipeline, position_table=read_log(spark, data_dir))
    if pipeline.last_batch is not None:
        pipeline.compact(spark, pipeline.last_batch)
    return pipeline.positions(spark)


def stream_account_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per position date and account type, kept by the stream, with
    corrections replacing earlier amounts."""
    totals = AccountTypeTotals(run_dir(spark, "stream_account_type_totals"), ACCOUNT_TOPIC)
    run_totals_stream(_records(spark, data_dir), totals)
    return totals.totals(spark)
