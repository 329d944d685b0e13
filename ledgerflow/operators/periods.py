"""Validity periods: the position log as a table of states and how long
each of them held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.neighbours import PART, nearest_values, spread_by_range
from ledgerflow.operators.versions import KEY, VALUE_COLUMNS, newest_value
from ledgerflow.sources.tables import write_table


def validity_periods(
    log: DataFrame, work_path: str, columns: Sequence[str] = VALUE_COLUMNS, *, key: str = KEY
) -> DataFrame:
    """One row per key and period in which its current values stay the same,
    written under ``work_path``: key, valid_from, valid_to and ``columns``.

    valid_from is the version that began the period, valid_to the one that
    ended it, NULL for the last. The rows with ``valid_from <= V`` and
    valid_to NULL or greater than V are the table as of version V.

    Writes of the same key and version are combined first, before the
    shuffle, so replays and repeated writes cost nothing later. A value that
    a write doesn't set is that of the nearest earlier version that did.
    """
    writes = log.groupBy(key, F.col("version").alias("valid_from")).agg(
        *[newest_value(c, F.col("seq")).alias(c) for c in columns]
    )
    writes = spread_by_range(writes, [key], "valid_from", f"{work_path}/writes")
    held = nearest_values(writes, [key], "valid_from", {f"_held_{c}": c for c in columns} | {"_previous": "valid_from"})
    begins = F.col("_previous").isNull()
    for c in columns:
        begins = begins | (F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_held_{c}")))
    states = held.where(begins).select(key, "valid_from", PART, *[F.coalesce(c, f"_held_{c}").alias(c) for c in columns])
    states = write_table(states, f"{work_path}/states")
    periods = nearest_values(states, [key], "valid_from", {"valid_to": "valid_from"}, later=True)
    return write_table(periods.select(key, "valid_from", "valid_to", *columns), f"{work_path}/periods")
