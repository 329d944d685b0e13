"""Values of earlier or later rows in an order within groups, without
putting a whole group in one task.

A window over a group is one task's work, too much for an account or key
that holds a large share of all rows. Here rows are range-partitioned on
(group, order) first, so a large group is spread over many partitions, and
the windows run over a group's rows *of one partition*. What a partition's
first group needs from the partitions before it comes from a table with at
most two rows per partition: only the groups at a partition's borders can
reach over them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.tables import write_table

PART = "_part"


def spread_by_range(df: DataFrame, group: Sequence[str], order: str, path: str) -> DataFrame:
    """``df`` range-partitioned on (group, order), with the partition of each
    row as ``_part``, written at ``path`` so that every later pass sees the
    same partitions."""
    return write_table(df.repartitionByRange(*group, order).withColumn(PART, F.spark_partition_id()), path)


def nearest_values(
    rows: DataFrame, group: Sequence[str], order: str, values: Mapping[str, Column | str], *, later: bool = False
) -> DataFrame:
    """``rows`` (from :func:`spread_by_range`, maybe filtered and written
    since) with a column for each of ``values``: the value of the nearest
    earlier row of its group where it isn't NULL, or with ``later`` of the
    nearest later row. Rows that have none get NULL.

    ``group`` mustn't hold NULLs, and ``order`` must tell a group's rows apart.
    """
    source = {name: F.col(v) if isinstance(v, str) else v for name, v in values.items()}
    direction = F.desc if later else F.asc
    nearest = F.min_by if later else F.max_by

    def before(*partition: str, by: str):
        return Window.partitionBy(*partition).orderBy(direction(by)).rowsBetween(Window.unboundedPreceding, -1)

    key = F.struct(*group)
    borders = rows.groupBy(PART).agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    # One row per partition, then two at most: a proven bound for broadcasts.
    ends = (
        rows.join(F.broadcast(borders), PART)
        .where((key == F.col("_low")) | (key == F.col("_high")))
        .groupBy(*group, PART)
        .agg(*[nearest(v, F.when(v.isNotNull(), F.col(order))).alias(name) for name, v in source.items()])
    )
    carried = ends.select(
        *group, PART, *[F.last(name, ignorenulls=True).over(before(*group, by=PART)).alias(f"_{name}") for name in source]
    )
    near = rows.withColumns(
        {name: F.last(v, ignorenulls=True).over(before(*group, PART, by=order)) for name, v in source.items()}
    )
    joined = near.join(F.broadcast(carried), [*group, PART], "left")
    return joined.select(*rows.columns, *[F.coalesce(name, f"_{name}").alias(name) for name in source])
