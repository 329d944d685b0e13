"""Key lookups against a position log and existence gates.

A lookup semi-joins the resolved log with the requested keys. Where these
are small enough to broadcast, Spark moves the semi-join below the
resolution, so only requested keys are resolved. Otherwise it resolves
first: each task combines a key's writes before the shuffle, so a key that
is written very often costs no more than others. The requests then join
what was found, a row per key; adaptive execution splits a key that is
requested very often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.scans import key_starts_with
from ledgerflow.operators.versions import KEY, VALUE_COLUMNS, latest_values, snapshot


# Names of the two sides of a lookup join. Requests are often derived from
# the table they look up (a key manifest, say), so both sides are named and
# every column is taken by side, never by lineage.
_ASKED, _FOUND = "_asked", "_found"


def _asked(column: str):
    return F.col(f"`{_ASKED}`.`{column}`")


def _found(column: str):
    return F.col(f"`{_FOUND}`.`{column}`")


def _found_for(requests: DataFrame, resolved: DataFrame, request_key: str) -> DataFrame:
    """``requests`` left-joined with the row of ``resolved`` for each key."""
    wanted = requests.select(F.col(request_key).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    found = resolved.join(wanted, KEY, "left_semi").alias(_FOUND)
    # Spark splits a hot key only between two exchanges. The rows found are
    # partitioned by key already; comparing bytes gives them an exchange too.
    same = _asked(request_key).cast("binary") == _found(KEY).cast("binary")
    return requests.alias(_ASKED).join(found, same, "left")


def lookup_by_keys(log: DataFrame, requests: DataFrame, request_key: str = "rowKey") -> DataFrame:
    """One position per request row: requests keep their own columns and
    get ``num`` (always 1), ``acctKey``, ``balance``, ``date`` (the matched
    row key) and ``units``. Repeated requests repeat; misses, NULL and
    unknown keys get NULL fields."""
    return _found_for(requests, latest_values(log), request_key).select(
        *[_asked(c) for c in requests.columns],
        F.lit(1).cast("int").alias("num"),
        _found("accountKey").alias("acctKey"),
        _found("balance"),
        _found(KEY).alias("date"),
        _found("units"),
    )


def snapshot_lookup(
    log: DataFrame,
    requests: DataFrame,
    request_key: str = "rowKey",
    columns: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """The newest whole record for each requested key, or NULLs."""
    joined = _found_for(requests, snapshot(log, columns), request_key)
    return joined.select(*[_asked(c) for c in requests.columns], *[_found(c) for c in columns])


def gate_open(table: DataFrame, prefix: str, *, key: str = KEY) -> bool:
    """Whether ``table`` holds a key starting with ``prefix``.

    An existence check: the prefix is pushed into the scan, and Spark takes
    one partition, then a few more at a time, until it has a row.
    ``isEmpty`` would start a task for every partition of the table."""
    return bool(table.where(key_starts_with(prefix, key=key)).select(key).take(1))


def gate_on_existing(positions: DataFrame, table: DataFrame, prefix: str, *, key: str = KEY) -> DataFrame:
    """``positions`` unchanged if ``table`` holds a key under ``prefix``,
    otherwise no rows. Each position passes at most once, however many
    keys match."""
    return positions if gate_open(table, prefix, key=key) else positions.where(F.lit(False))
