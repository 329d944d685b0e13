"""Change-log resolution.

A position table is stored as an append-only log: one row per write, with
the row key, a version (epoch milliseconds, compared as a signed 64-bit
integer), a sequence number that breaks version ties, and the value
columns. A NULL value means "this write did not set the column".

Reads resolve the log. Per-column resolution (:func:`latest_values`) takes,
for each key and column, the newest non-NULL value, so a later partial
write never erases columns it did not set. Whole-record resolution
(:func:`snapshot`) takes the newest write as it is, NULLs included.

Both are one ``groupBy(row_key)`` with ``max_by`` aggregates: Spark runs a
partial aggregate before the shuffle (map-side combine), so a key written
many times sends one row per map task, and exact replays of a write (same
version and sequence, same values) cannot change the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import number_rows
from ledgerflow.operators.sets import keyed_differences, rows_differ

KEY = "row_key"
VALUE_COLUMNS: tuple[str, ...] = ("accountKey", "balance", "units")
ORDER_COLUMNS: tuple[str, ...] = ("version", "seq")

# Versions per cell that a ranking window keeps at most (see version_history).
WINDOW_DEPTH = 1000


def write_order(order: Sequence[str] = ORDER_COLUMNS) -> Column:
    """The ordering of writes: greatest ``(version, seq)`` is newest."""
    return F.struct(*[F.col(c) for c in order])


def newest_value(column: str, order: Column, where: Column | None = None) -> Column:
    """Aggregate: the non-NULL ``column`` value of the newest write.

    The ordering is NULL wherever the value is NULL (or ``where`` is false),
    and ``max_by`` skips NULL orderings, so unset columns never win.
    """
    cond = F.col(column).isNotNull()
    if where is not None:
        cond = cond & where
    return F.max_by(F.col(column), F.when(cond, order))


def latest_values(
    log: DataFrame,
    columns: Sequence[str] = VALUE_COLUMNS,
    *,
    key: str = KEY,
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Current table: per key and column, the newest value actually written."""
    o = write_order(order)
    return log.groupBy(key).agg(*[newest_value(c, o).alias(c) for c in columns])


def latest_values_as_of(
    log: DataFrame,
    version: int,
    columns: Sequence[str] = VALUE_COLUMNS,
    *,
    key: str = KEY,
) -> DataFrame:
    """The current table as it stood at ``version``: only writes with
    ``version <= V`` count. The filter is pushed into the scan."""
    return latest_values(log.where(F.col("version") <= F.lit(version)), columns, key=key)


def snapshot(
    log: DataFrame,
    columns: Sequence[str] = VALUE_COLUMNS,
    *,
    key: str = KEY,
    order: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Serving snapshot: per key, the newest whole write, NULLs included."""
    record = F.struct(*[F.col(c) for c in (*columns, *order)])
    return (
        log.groupBy(key)
        .agg(F.max_by(record, write_order(order)).alias("_w"))
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in (*columns, *order)])
    )


def latest_version_stamp(
    log: DataFrame, stamp_column: str = "accountKey", *, key: str = KEY
) -> DataFrame:
    """Per key, the greatest version among writes that set ``stamp_column``."""
    return log.groupBy(key).agg(
        F.max(F.when(F.col(stamp_column).isNotNull(), F.col("version"))).alias("version")
    )


def log_cells(log: DataFrame, columns: Sequence[str] = VALUE_COLUMNS, *, key: str = KEY) -> DataFrame:
    """Unpivot the log into cells ``(row_key, qualifier, version, seq, value)``,
    one per column a write set."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).alias("value")) for c in columns])
    )
    return (
        log.select(key, "version", "seq", cells.alias("_c"))
        .select(key, F.col("_c.qualifier").alias("qualifier"), "version", "seq", F.col("_c.value").alias("value"))
        .where(F.col("value").isNotNull())
    )


def version_history(
    log: DataFrame,
    n: int | None = 10,
    columns: Sequence[str] = VALUE_COLUMNS,
    *,
    key: str = KEY,
    work_path: str | None = None,
) -> DataFrame:
    """Up to ``n`` newest versions of every cell, ranked 1, 2, ... newest first.

    With a cap, a ranking window does the work and Spark applies a partial
    group limit before the shuffle, so no task receives more than ``n`` rows
    per cell from each map task. Exact replays of a write share
    ``(version, seq)``: ``dense_rank`` gives them one rank and the copy is
    dropped by comparing with the previous row of the same window.

    ``n=None`` keeps every version. A cell written very often would then be
    one huge window group, so replays are removed first and the ranks come
    from distributed numbering (written under ``work_path``), which spreads
    a large cell over many tasks. With a ``work_path``, so do caps over
    ``WINDOW_DEPTH``, above which Spark doesn't trim windows by default.
    """
    cells = log_cells(log, columns, key=key)
    if n is None or (n > WINDOW_DEPTH and work_path is not None):
        if work_path is None:
            raise ValueError("work_path is required to rank every version")
        distinct_cells = cells.dropDuplicates([key, "qualifier", "seq"])
        ranked = number_rows(
            distinct_cells,
            [F.col("version").desc(), F.col("seq").desc()],
            work_path,
            group=(key, "qualifier"),
            name="rank",
        )
        ranked = ranked if n is None else ranked.where(F.col("rank") <= n)
        return ranked.select(key, "qualifier", F.col("rank").cast("int").alias("rank"), "version", "seq", "value")
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(key, "qualifier").orderBy(F.col("version").desc(), F.col("seq").desc())
    ranked = cells.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= F.lit(n))
    return (
        ranked.withColumn("_prev_seq", F.lag("seq").over(w))
        .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
        .select(key, "qualifier", F.col("rank").cast("int").alias("rank"), "version", "seq", "value")
    )


def as_positions(current: DataFrame, *, key: str = KEY) -> DataFrame:
    """Stored row -> position record.

    ``num`` is always 1 and ``date`` carries the whole row key, which is what
    a position read from the store holds; callers who need a parsed date
    keep it as a value column.
    """
    return current.select(
        F.lit(1).cast("int").alias("num"),
        F.col("accountKey").alias("acctKey"),
        F.col("balance"),
        F.col(key).alias("date"),
        F.col("units"),
    )


def changes_between_versions(
    log: DataFrame,
    v1: int,
    v2: int,
    columns: Sequence[str] = VALUE_COLUMNS,
    *,
    key: str = KEY,
) -> DataFrame:
    """Rows of the current table at ``v1`` and at ``v2`` that differ.

    Both tables are resolved in one aggregation over the log (each column
    twice, with a version bound inside the aggregate), so the comparison
    costs one shuffle and no join. A key's row at ``v1`` is marked
    ``before`` when the ``v2`` row is absent or differs, and the ``v2`` row
    ``after`` likewise.
    """
    if v1 >= v2:
        raise ValueError("v1 must be less than v2")
    o = write_order()
    b1 = F.col("version") <= F.lit(v1)
    b2 = F.col("version") <= F.lit(v2)
    both = log.where(b2).groupBy(key).agg(
        F.max(b1).alias("a_exists"),
        F.lit(True).alias("b_exists"),
        *[newest_value(c, o, b1).alias("a_" + c) for c in columns],
        *[newest_value(c, o).alias("b_" + c) for c in columns],
    )
    return keyed_differences(both, key, columns, "a_", "b_", "before", "after")


def snapshot_mismatch(log: DataFrame, columns: Sequence[str] = VALUE_COLUMNS, *, key: str = KEY) -> DataFrame:
    """Keys whose whole-record snapshot differs from their per-column current
    values: the keys a partial write has touched last. One aggregation
    computes both views."""
    o = write_order()
    record = F.struct(*[F.col(c) for c in columns])
    both = log.groupBy(key).agg(
        *[newest_value(c, o).alias("current_" + c) for c in columns],
        F.max_by(record, o).alias("_snap"),
    )
    cur = [F.col("current_" + c) for c in columns]
    snap = [F.col("_snap." + c) for c in columns]
    return both.where(rows_differ(cur, snap)).select(
        key, *cur, *[s.alias("snapshot_" + c) for s, c in zip(snap, columns, strict=True)]
    )


_WRITE_MARKER = ""  # qualifier of the pseudo-cell that stands for a whole write


def retain_versions(
    log: DataFrame,
    n: int,
    columns: Sequence[str] = VALUE_COLUMNS,
    *,
    key: str = KEY,
) -> DataFrame:
    """The log compacted to the ``n`` newest versions of every cell.

    A wide-column store declares how many versions of a cell it keeps and
    drops older ones when it compacts; this applies that retention to the
    change log. A write survives with the values it set that are among the
    ``n`` newest of their column for the key; a write left with none is
    removed, except each key's newest write, which is kept whole so the
    key, its serving snapshot and its stamps stay. Exact replays of a write
    collapse to one row. The current table, the snapshot and the ``n``
    newest versions of every cell are the same before and after.

    Each write is unpivoted into its cells plus one marker cell, ranked per
    (key, column) with a window whose filter Spark applies partially before
    the shuffle, so a key written very often sends at most ``n`` cells per
    column and map task. A second aggregation reassembles the writes from
    the retained cells only.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    value_cells = [F.struct(F.lit(c).alias("q"), F.col(c).alias("v")) for c in columns]
    marker = F.struct(F.lit(_WRITE_MARKER).alias("q"), F.lit(None).cast("string").alias("v"))
    cells = (
        log.select(key, "version", "seq", F.explode(F.array(*value_cells, marker)).alias("_c"))
        .select(key, "version", "seq", F.col("_c.q").alias("q"), F.col("_c.v").alias("v"))
        .where(F.col("v").isNotNull() | (F.col("q") == F.lit(_WRITE_MARKER)))
    )
    w = Window.partitionBy(key, "q").orderBy(F.col("version").desc(), F.col("seq").desc())
    kept = (
        cells.withColumn("_rank", F.dense_rank().over(w))
        .where(F.col("_rank") <= F.lit(n))
        .where((F.col("q") != F.lit(_WRITE_MARKER)) | (F.col("_rank") == F.lit(1)))
    )
    return kept.groupBy(key, "version", "seq").agg(
        *[F.max(F.when(F.col("q") == F.lit(c), F.col("v"))).alias(c) for c in columns]
    )
