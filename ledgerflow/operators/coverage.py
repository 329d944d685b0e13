"""How well the position log covers chunks of the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.keys import key_account
from ledgerflow.operators.balances import key_day

# Row keys write their year as two digits, so all their days lie in here.
FIRST_DAY, LAST_DAY = "2000-01-01", "2099-12-31"


def running_coverage(log: DataFrame) -> DataFrame:
    """For each day from the one before :data:`FIRST_DAY` to
    :data:`LAST_DAY`: day, positions (accounts and days written up to then,
    whatever the writes set) and covered (days with any). 36,526 rows for a
    log of any size."""
    written = log.select(key_account("row_key").alias("account"), key_day().alias("day"))
    written = written.where("account is not null and day is not null").distinct()
    counts = written.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    before_first = F.date_sub(F.lit(FIRST_DAY).cast("date"), 1)
    calendar = log.sparkSession.range(1).select(F.explode(F.sequence(before_first, F.lit(LAST_DAY).cast("date"))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(counts, "day", "left").select(
        "day", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("positions"), F.count("n").over(so_far).alias("covered")
    )


def coverage_by_chunk(chunks: DataFrame, log: DataFrame) -> DataFrame:
    """``chunks`` (with chunk_start and chunk_end, both included) with
    positions, how many accounts and days in the chunk the log has writes
    for, and empty_days, on how many of its days it has none. Both are 0 for
    a chunk that starts after its end.

    Both numbers are differences of running totals at a chunk's borders, so a
    chunk costs the same however long it is, and chunks may overlap.
    """
    totals = running_coverage(log)
    low, high = F.date_sub(F.lit(FIRST_DAY).cast("date"), 1), F.lit(LAST_DAY).cast("date")
    at_end = totals.select(F.col("day").alias("_to"), F.struct("positions", "covered").alias("_end"))
    at_start = totals.select(F.col("day").alias("_from"), F.struct("positions", "covered").alias("_start"))
    bordered = chunks.withColumns(
        {
            "_from": F.greatest(low, F.least(high, F.date_sub("chunk_start", 1))),
            "_to": F.greatest(low, F.least(high, F.col("chunk_end"))),
        }
    )
    # The running totals have a fixed number of rows: a proven bound for broadcasts.
    joined = bordered.join(F.broadcast(at_end), "_to").join(F.broadcast(at_start), "_from")
    days = F.datediff("chunk_end", "chunk_start") + 1
    empty = days - (F.col("_end.covered") - F.col("_start.covered"))
    return joined.select(
        *chunks.columns,
        F.when(days > 0, F.col("_end.positions") - F.col("_start.positions")).otherwise(0).alias("positions"),
        F.when(days > 0, empty).otherwise(0).cast("bigint").alias("empty_days"),
    )
