"""Row-key expressions: composite, hashed, salted and range-assigned keys.

All are built-in Spark expressions, so they run inside generated code
with no Python in the hot path.

Key design trades off two things. Natural keys (``account_date``) keep an
account's rows adjacent for prefix reads, but a busy account lands on one
key range. A hashed prefix spreads accounts over the key space while
keeping each account's rows together. A trailing salt keeps repeated
writes for the same account and date as separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations of position dates such as 07-Mar-16, in calendar order.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

ACCOUNT_PATTERN = r"[0-9]+(?:_INS[0-9]+)?"
DATE_PATTERN = r"[0-9]{2}-(?:" + "|".join(MONTH_ABBREVIATIONS) + r")-[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(account: Column | str, date: Column | str, sep: str = "_") -> Column:
    """``account + sep + date``. A NULL part is an error, never a shortened key."""
    a, d = _col(account), _col(date)
    return F.when(a.isNull() | d.isNull(), F.raise_error(F.lit("NULL part in composite key"))).otherwise(
        F.concat(a, F.lit(sep), d)
    )


def account_hash(account: Column | str) -> Column:
    """32-character upper-case hex MD5 of the account's UTF-8 bytes."""
    return F.upper(F.md5(_col(account).cast("binary")))


def hashed_key(account: Column | str, date: Column | str) -> Column:
    """``MD5(account)_account_date``: equal accounts share the first 33
    characters, so an account's rows stay adjacent while accounts spread
    evenly over the key space."""
    a = _col(account)
    return F.concat(account_hash(a), F.lit("_"), composite_key(a, date))


def hashed_prefix(account: Column | str) -> Column:
    """The prefix under which all hashed keys of an account start."""
    a = _col(account)
    return F.concat(account_hash(a), F.lit("_"), a, F.lit("_"))


def salt(seed: Column | str) -> Column:
    """Deterministic signed 32-bit salt: the first 8 hex digits of the MD5 of
    the seed's decimal text, as an unsigned number, minus 2**31.

    Deriving the salt from a unique write id (not a random number) makes a
    retried task produce the same keys.
    """
    first8 = F.substring(F.md5(_col(seed).cast("string")), 1, 8)
    return (F.conv(first8, 16, 10).cast("long") - F.lit(2147483648)).cast("int")


def salted_key(key: Column | str, seed: Column | str) -> Column:
    """``key + '_' + salt`` with the salt in decimal."""
    return F.concat(_col(key), F.lit("_"), salt(seed).cast("string"))


def _full_match(c: Column, pattern: str) -> Column:
    # \A ... \z: the whole value must match; a trailing newline does not slip through.
    return c.rlike(r"\A" + pattern + r"\z")


def key_layout(key: Column | str) -> Column:
    """Classify a row key: ``plain`` (ACCT_D), ``salted`` (ACCT_D_S),
    ``dash`` (ACCT-D) or ``invalid``."""
    k = _col(key)
    a, d = f"(?:{ACCOUNT_PATTERN})", f"(?:{DATE_PATTERN})"
    return (
        F.when(_full_match(k, f"{a}_{d}"), F.lit("plain"))
        .when(_full_match(k, f"{a}_{d}_-?[0-9]+"), F.lit("salted"))
        .when(_full_match(k, f"{a}-{d}"), F.lit("dash"))
        .otherwise(F.lit("invalid"))
    )


# A key in any valid layout, with its account as the first group.
_VALID_KEY = rf"\A({ACCOUNT_PATTERN})(?:_{DATE_PATTERN}(?:_-?[0-9]+)?|-{DATE_PATTERN})\z"
_DATE_LENGTH = 9


def key_account(key: Column | str) -> Column:
    """Account part of a valid key (NULL for an invalid one)."""
    return F.nullif(F.regexp_extract(_col(key), _VALID_KEY, 1), F.lit(""))


def key_date(key: Column | str) -> Column:
    """Date part of a valid key (NULL for an invalid one)."""
    return _col(key).substr(F.length(key_account(key)) + 2, F.lit(_DATE_LENGTH))


def rehashed_key(key: Column | str) -> Column:
    """The hashed key of a valid key in any layout: the hash and the account,
    then date and salt as they are. ``account_date`` and ``account-date``
    become one key. NULL for an invalid key."""
    k, account = _col(key), key_account(key)
    rest = k.substr(F.length(account) + 2, F.length(k))
    return F.concat(account_hash(account), F.lit("_"), account, F.lit("_"), rest)


# Twenty equal ranges of the 32-bit hex key space: boundary i (1..19) is
# i * 214748364 written as 8 upper-case hex digits.
RANGE_COUNT = 20
RANGE_WIDTH = 214748364


def range_boundaries(count: int = RANGE_COUNT, width: int = RANGE_WIDTH) -> list[str]:
    return [format(i * width, "08X") for i in range(1, count)]


def range_id(key: Column | str, boundaries: list[str] | None = None) -> Column:
    """Number of boundaries less than or equal to the key in binary string
    order: the key range (0 .. len(boundaries)) that holds the key."""
    k = _col(key)
    bounds = range_boundaries() if boundaries is None else boundaries
    return sum((F.lit(b) <= k).cast("int") for b in bounds).cast("int")


def prefix_ranges(prefix: str, boundaries: list[str] | None = None) -> tuple[int, int]:
    """The first and last key range that can hold keys with this prefix."""
    start = prefix.encode()
    bounds = [b.encode() for b in (range_boundaries() if boundaries is None else boundaries)]
    return sum(b <= start for b in bounds), sum(b <= start or b.startswith(start) for b in bounds)
