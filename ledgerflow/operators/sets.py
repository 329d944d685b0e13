"""Set operations for reconciling two extracts.

Rows are compared on every column, NULL equal to NULL and text exactly
(case, trailing spaces and accents count). Grouping treats NULLs as equal
keys, so each difference is one ``groupBy`` over the tagged union of both
sides: one shuffle with a map-side partial aggregate that collapses
repeated rows before they move, instead of the two shuffles and a join
that ``EXCEPT`` plans for each direction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tagged(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        left.select(*columns, F.lit(True).alias("_in_left"), F.lit(False).alias("_in_right"))
        .unionByName(right.select(*columns, F.lit(False).alias("_in_left"), F.lit(True).alias("_in_right")))
        .groupBy(*columns)
        .agg(F.max("_in_left").alias("_in_left"), F.max("_in_right").alias("_in_right"))
    )


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Concatenate by column position; duplicates and NULLs are kept."""
    return left.union(right)


def diff_one_way(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` with no equal row in ``right``."""
    columns = left.columns
    right = right.toDF(*columns)
    return _tagged(left, right, columns).where(F.col("_in_left") & ~F.col("_in_right")).select(*columns)


def diff_symmetric(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows found in exactly one of the two tables. Swapping the
    tables gives the same rows; a table against itself gives none."""
    columns = left.columns
    right = right.toDF(*columns)
    return _tagged(left, right, columns).where(F.col("_in_left") != F.col("_in_right")).select(*columns)


def diff_sides(
    left: DataFrame, right: DataFrame, left_label: str, right_label: str, *, side: str = "side"
) -> DataFrame:
    """Distinct rows found in exactly one table, labelled by the table."""
    columns = left.columns
    right = right.toDF(*columns)
    return (
        _tagged(left, right, columns)
        .where(F.col("_in_left") != F.col("_in_right"))
        .select(F.when(F.col("_in_left"), F.lit(left_label)).otherwise(F.lit(right_label)).alias(side), *columns)
    )


def rows_differ(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    cond = F.lit(False)
    for x, y in zip(a, b, strict=True):
        cond = cond | ~x.eqNullSafe(y)
    return cond


def keyed_differences(
    joined: DataFrame,
    key: str,
    columns: Sequence[str],
    left_prefix: str,
    right_prefix: str,
    left_label: str,
    right_label: str,
    *,
    side: str = "side",
) -> DataFrame:
    """Side-labelled differences of two tables with one row per key each.

    ``joined`` holds, per key, ``<prefix><column>`` for both sides and the
    flags ``<prefix>exists``. A key's row is emitted for a side when that
    side has it and the other side lacks it or differs in any column.
    Because both inputs hold at most one row per key, this equals the
    distinct-row symmetric difference, computed without another shuffle.
    """
    lhs = [F.col(left_prefix + c) for c in columns]
    rhs = [F.col(right_prefix + c) for c in columns]
    le, re_ = F.col(left_prefix + "exists"), F.col(right_prefix + "exists")
    differ = rows_differ(lhs, rhs)
    out = F.filter(
        F.array(
            F.struct(
                F.lit(left_label).alias(side),
                (le & (~re_ | differ)).alias("_emit"),
                *[x.alias(c) for x, c in zip(lhs, columns, strict=True)],
            ),
            F.struct(
                F.lit(right_label).alias(side),
                (re_ & (~le | differ)).alias("_emit"),
                *[x.alias(c) for x, c in zip(rhs, columns, strict=True)],
            ),
        ),
        lambda s: s["_emit"],
    )
    return joined.select(key, F.inline(out)).select(side, key, *columns)
