"""Scans of a position log: key prefixes, column equality and key order.

Key predicates are applied to the log *before* resolution: they only
depend on the row key, so Spark pushes them into the Parquet scan and
row groups that cannot match are skipped. Value predicates must run
*after* resolution, or an overwritten value would come back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.keys import prefix_ranges
from ledgerflow.operators.ranking import number_rows
from ledgerflow.operators.versions import KEY, VALUE_COLUMNS, as_positions, latest_values


def key_starts_with(prefix: str, *, key: str = KEY) -> Column:
    """Literal, case-sensitive prefix test. ``'_'`` and ``'%'`` are ordinary
    characters (no LIKE pattern); the empty prefix matches every key."""
    return F.col(key).startswith(F.lit(prefix))


def key_is_account(account: str, *, key: str = KEY, separators: str = "_-") -> Column:
    """Keys of exactly this account: the key equals the account or the
    account is followed by a separator, so a longer account never matches."""
    cond = F.col(key) == F.lit(account)
    for sep in separators:
        cond = cond | key_starts_with(account + sep, key=key)
    return cond


def filter_key_prefix(
    log: DataFrame, prefix: str, columns: Sequence[str] = VALUE_COLUMNS, *, key: str = KEY
) -> DataFrame:
    """Current rows whose key starts with ``prefix``."""
    return latest_values(log.where(key_starts_with(prefix, key=key)), columns, key=key)


def in_key_ranges(prefix: str, *, key: str = KEY) -> Column:
    """The prefix test for a table laid out in folders by ``range_id``: only
    the ranges that can hold the prefix are read."""
    low, high = prefix_ranges(prefix)
    return F.col("range_id").between(low, high) & key_starts_with(prefix, key=key)


_LITERAL_TYPES = {str: T.StringType, int: T.LongType}


def equality_condition(
    df: DataFrame, conditions: Mapping[str, object], *, keep_missing: bool = True
) -> Column:
    """AND of ``column = literal`` tests over current values.

    Comparison is exact (byte for byte for text; ``'100'`` is not
    ``'100.00'``). With ``keep_missing`` a row whose current value is NULL
    passes, as a store filter that skips rows lacking the column does. A
    literal whose type differs from the column's raises instead of being
    cast silently.
    """
    cond = F.lit(True)
    types = {f.name: f.dataType for f in df.schema.fields}
    for name, value in conditions.items():
        if name not in types:
            raise KeyError(f"unknown column {name!r}")
        expected = _LITERAL_TYPES.get(type(value))
        if expected is None or not isinstance(types[name], expected):
            raise TypeError(
                f"literal {value!r} of type {type(value).__name__} cannot be compared "
                f"with column {name!r} of type {types[name].simpleString()}"
            )
        test = F.col(name) == F.lit(value)
        if keep_missing:
            test = test | F.col(name).isNull()
        cond = cond & test
    return cond


def filter_columns_equal(
    current: DataFrame,
    conditions: Mapping[str, object],
    columns: Sequence[str] | None = None,
    *,
    keep_missing: bool = True,
) -> DataFrame:
    """Current rows passing every equality condition; tested columns need
    not be among the returned ``columns``."""
    out = current.where(equality_condition(current, conditions, keep_missing=keep_missing))
    return out if columns is None else out.select(*columns)


def count_matches(current: DataFrame) -> DataFrame:
    """One row, ``matches``: the number of rows of a scan result."""
    return current.agg(F.count(F.lit(1)).cast("long").alias("matches"))


def scan_key_ordered(
    current: DataFrame, work_path: str, columns: Sequence[str] = ("balance",), *, key: str = KEY
) -> DataFrame:
    """Rows in ascending byte order of the key, numbered 1, 2, ... as ``ordinal``.

    String order in Spark is the unsigned order of UTF-8 bytes, which is the
    order a key-sorted store returns. The numbering is distributed (see
    :func:`ledgerflow.operators.ranking.number_rows`); no step moves all
    rows through one task.
    """
    numbered = number_rows(current.select(key, *columns), [F.col(key).asc()], work_path, name="ordinal")
    return numbered.select("ordinal", key, *columns)


def account_positions(
    log: DataFrame, account: str, *, exact: bool = False, key: str = KEY
) -> DataFrame:
    """Positions of an account by key prefix.

    The default prefix is open (account ``1`` also matches ``10...``), as a
    plain prefix scan behaves; ``exact=True`` requires the account to end at
    a separator or at the end of the key.
    """
    cond = key_is_account(account, key=key) if exact else key_starts_with(account, key=key)
    return as_positions(latest_values(log.where(cond), key=key), key=key)


def account_date_positions(log: DataFrame, account: str, date: str, *, sep: str = "_", key: str = KEY) -> DataFrame:
    """Positions under the prefix ``account + sep + date``: the plain key and
    any salted keys after it."""
    return as_positions(latest_values(log.where(key_starts_with(account + sep + date, key=key)), key=key), key=key)
