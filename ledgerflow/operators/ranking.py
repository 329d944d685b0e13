"""Distributed row numbering: positions 1, 2, ... in a sort order, within
groups, without putting a whole group (or the whole table) in one task.

Rows are range-partitioned and sorted on (group, order), so a very large
group is spread over many tasks. Each row takes its position inside its
partition, and that table is written once so every later pass sees the
same partitions. A table with one row per (group, partition) then gives
each group's rows in a partition the count of that group's rows in earlier
partitions; a row's number is that offset plus its position among its
group's rows in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    work_path: str,
    *,
    group: Sequence[str] = (),
    name: str = "n",
) -> DataFrame:
    """``df`` with column ``name``: the 1-based position of each row in
    ``order`` within its ``group`` (the whole table when no group is given).

    ``order`` must make rows of a group distinct, as the numbering of tied
    rows would otherwise depend on the partitioning.
    """
    sort_cols = [*(F.col(g).asc() for g in group), *order]
    numbered = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", _POSITION_BITS))
        .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .drop("_id")
    )
    numbered.write.parquet(work_path)
    numbered = df.sparkSession.read.parquet(work_path)

    # One row per group and partition: a group spans at most every partition,
    # so the window below never holds more than the partition count per group.
    spans = numbered.groupBy(*group, "_part").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    if not group:
        # Without groups there is one row per partition: a proven bound.
        spans = F.broadcast(spans)
    return numbered.join(spans, [*group, "_part"]).select(
        *df.columns,
        (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long").alias(name),
    )
