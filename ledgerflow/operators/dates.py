"""Cutting inclusive date ranges into contiguous chunks.

With b0 = start and bk = b(k-1) + step, chunk 1 is [b0, b1] and chunk k is
[b(k-1) + 1 day, bk]; the first chunk whose end reaches the range end is
cut there and is the last. A range with start on or after its end is one
chunk (start, end).

Month steps accumulate from each chunk's end: adding a month keeps the
day, clamped to the month's last day, and a clamped day stays clamped
(Jan 31, Feb 28, Mar 28, ...). The day of bk is therefore the start day
capped by the shortest month among b1..bk. Each range finds, once, the
first step landing on a 30-day month, on a leap February and on a common
February; every chunk end then follows in closed form. Chunks are produced
by exploding sequences, never by looping row by row. A range is first
cut into blocks of :data:`CHUNKS_PER_BLOCK` chunks and the blocks are
spread over tasks, so a range needing millions of chunks (or one range
holding much of the output) is not generated by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = ("DAYS", "MONTHS")

# Chunks generated together in one task; larger ranges span several tasks.
CHUNKS_PER_BLOCK = 4096


def reject_reason(start: Column, end: Column, step: Column, unit: Column) -> Column:
    """First failing rule, or NULL for a range that can be split:
    ``null`` (a missing field), ``step`` (below 1; zero would never end),
    ``unit`` (not exactly DAYS or MONTHS)."""
    return (
        F.when(start.isNull() | end.isNull() | step.isNull() | unit.isNull(), F.lit("null"))
        .when(step < 1, F.lit("step"))
        .when(~unit.isin(*UNITS), F.lit("unit"))
    )


def _leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def _first_step(steps: Column, month_index0: Column, step: Column, pred) -> Column:
    """1-based index of the first step j whose month satisfies ``pred``,
    or 0 when none does."""

    def month_of(j: Column) -> tuple[Column, Column]:
        mi = month_index0 + j * step
        return F.floor(mi / 12).cast("int"), (mi % 12 + 1).cast("int")

    return F.array_position(F.transform(steps, lambda j: pred(*month_of(j))), True).cast("int")


def split_date_ranges(
    ranges: DataFrame,
    *,
    id_col: str = "range_id",
    start: str = "startDate",
    end: str = "endDate",
    step: str = "step",
    unit: str = "unit",
) -> DataFrame:
    """Chunks ``(range_id, chunk, chunk_start, chunk_end)`` of every range
    that can be split; see :func:`reject_reason` for the others."""
    s, e, n, u = F.col(start), F.col(end), F.col(step), F.col(unit)
    valid = ranges.where(reject_reason(s, e, n, u).isNull())

    mi0 = F.year(s) * 12 + F.month(s) - 1
    mi_end = F.year(e) * 12 + F.month(e) - 1
    day_count = F.datediff(e, s)
    # A step past the end date makes one chunk, so it needn't be longer than the range.
    n = F.least(n, F.greatest(F.lit(1), F.when(u == "MONTHS", mi_end + 1 - mi0).otherwise(day_count)))
    chunks_days = F.greatest(F.lit(1), F.ceil(day_count / n)).cast("int")
    chunks_months = F.greatest(F.lit(1), F.ceil((mi_end + 1 - mi0) / n)).cast("int")
    planned = valid.select(
        F.col(id_col),
        s.alias("_s"),
        e.alias("_e"),
        n.alias("_n"),
        (u == "MONTHS").alias("_months"),
        F.dayofmonth(s).alias("_d0"),
        mi0.alias("_mi0"),
        F.when(u == "MONTHS", chunks_months).otherwise(chunks_days).alias("_k"),
    )
    steps = F.sequence(F.lit(1), F.col("_k"))
    first30 = _first_step(steps, F.col("_mi0"), F.col("_n"), lambda y, m: m.isin(4, 6, 9, 11))
    first29 = _first_step(steps, F.col("_mi0"), F.col("_n"), lambda y, m: (m == 2) & _leap(y))
    first28 = _first_step(steps, F.col("_mi0"), F.col("_n"), lambda y, m: (m == 2) & ~_leap(y))
    planned = planned.select(
        "*",
        F.when(F.col("_months"), first30).alias("_j30"),
        F.when(F.col("_months"), first29).alias("_j29"),
        F.when(F.col("_months"), first28).alias("_j28"),
    )

    def boundary(k: Column) -> Column:
        """b_k: the end of chunk k (b_0 is the start)."""
        mi = F.col("_mi0") + k * F.col("_n")
        cap = (
            F.when((F.col("_j28") > 0) & (k >= F.col("_j28")), 28)
            .when((F.col("_j29") > 0) & (k >= F.col("_j29")), 29)
            .when((F.col("_j30") > 0) & (k >= F.col("_j30")), 30)
            .otherwise(31)
        )
        month_end = F.make_date(
            F.floor(mi / 12).cast("int"), (mi % 12 + 1).cast("int"), F.least(F.col("_d0"), cap).cast("int")
        )
        day_end = F.date_add(F.col("_s"), (k * F.col("_n")).cast("int"))
        return F.when(k == 0, F.col("_s")).when(F.col("_months"), month_end).otherwise(day_end)

    block = F.col("_block")
    blocks = planned.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_k") - 1) / CHUNKS_PER_BLOCK).cast("int"))).alias("_block")
    ).repartition(F.col(id_col), block)
    k = F.col("chunk")
    first, last = block * CHUNKS_PER_BLOCK + 1, F.least((block + 1) * CHUNKS_PER_BLOCK, F.col("_k"))
    exploded = blocks.select("*", F.explode(F.sequence(first, last)).alias("chunk"))
    previous_end = boundary(k - 1)
    return exploded.where((k == 1) | (previous_end < F.col("_e"))).select(
        F.col(id_col),
        k.cast("int").alias("chunk"),
        F.when(k == 1, F.col("_s")).otherwise(F.date_add(previous_end, 1)).alias("chunk_start"),
        F.least(boundary(k), F.col("_e")).alias("chunk_end"),
    )


def date_range_rejects(
    ranges: DataFrame,
    *,
    id_col: str = "range_id",
    start: str = "startDate",
    end: str = "endDate",
    step: str = "step",
    unit: str = "unit",
) -> DataFrame:
    """Ranges that cannot be split, with the first failing rule."""
    reason = reject_reason(F.col(start), F.col(end), F.col(step), F.col(unit))
    return ranges.select(F.col(id_col), reason.alias("reason")).where(F.col("reason").isNotNull())
