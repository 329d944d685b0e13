"""Balances by account and calendar day.

Row keys order an account's positions by text (``07-Mar-16`` before
``08-Jan-15``) and keep one position under several keys (plain, salted,
legacy). These operators bring them together as one position per account
and day and put them in the order of time.

Keys write their year with two digits, so an account has at most 36,525 days,
however often it is written. Once its writes are combined by day, a window
over one account is a small, bounded piece of work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.keys import key_account, key_date
from ledgerflow.functions.values import exact_amount, short_date
from ledgerflow.operators.neighbours import nearest_values, spread_by_range
from ledgerflow.operators.versions import KEY, newest_value, write_order

BALANCE = "decimal(38,6)"


def key_day(key: str = KEY) -> Column:
    """The calendar day in a row key; NULL if the key is invalid or there is
    no such day."""
    return short_date(key_date(key))


def stored_balances(log: DataFrame) -> DataFrame:
    """account, position_date and balance (text as written) of each account
    and day with a valid key: the newest balance written under any of its
    keys, NULL if none was. Combined within each task before the shuffle."""
    days = log.select(key_account(KEY).alias("account"), key_day().alias("position_date"), "version", "seq", "balance")
    return (
        days.where("account is not null and position_date is not null")
        .groupBy("account", "position_date")
        .agg(newest_value("balance", write_order()).alias("balance"))
    )


def exact_balances(stored: DataFrame) -> DataFrame:
    """The stored balances that are exact amounts (see
    :func:`~ledgerflow.functions.values.exact_amount`), as DECIMAL(38,6).
    Where the newest balance isn't one, no older one steps in."""
    return stored.withColumn("balance", exact_amount("balance").cast(BALANCE)).where("balance is not null")


def daily_balances(log: DataFrame) -> DataFrame:
    """account, position_date and balance of each account and day whose
    stored balance is an exact amount."""
    return exact_balances(stored_balances(log))


def balance_movements(log: DataFrame, work_path: str) -> DataFrame:
    """Each daily balance with the account's previous one: account,
    position_date, balance, previous_date and change, the last two NULL in an
    account's first row. A busy account is spread over many tasks."""
    days = spread_by_range(daily_balances(log), ["account"], "position_date", f"{work_path}/days")
    moved = nearest_values(days, ["account"], "position_date", {"_last": F.struct("position_date", "balance")})
    return moved.select(
        "account",
        "position_date",
        "balance",
        F.col("_last.position_date").alias("previous_date"),
        (F.col("balance") - F.col("_last.balance")).cast(BALANCE).alias("change"),
    )


def monthly_statements(log: DataFrame) -> DataFrame:
    """One row per account and calendar month, from the month of its first
    daily balance to that of its last: account, month (its first day),
    positions (days with a balance), opening and closing.

    A month without positions keeps the closing balance of the one before.
    opening is NULL in an account's first month.
    """
    months = (
        daily_balances(log)
        .groupBy("account", F.trunc("position_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("positions"), F.max_by("balance", "position_date").alias("closing"))
    )
    in_order = Window.partitionBy("account").orderBy("month")
    months = months.select(
        "*",
        F.lag("closing").over(in_order).alias("_before"),
        F.coalesce(F.add_months(F.lead("month").over(in_order), -1), "month").alias("_until"),
    )
    # Each month with positions also stands for the empty ones that follow it.
    spans = months.select("*", F.posexplode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("_i", "_month"))
    first = F.col("_i") == 0
    return spans.select(
        "account",
        F.col("_month").alias("month"),
        F.when(first, F.col("positions")).otherwise(0).alias("positions"),
        F.when(first, F.col("_before")).otherwise(F.col("closing")).alias("opening"),
        "closing",
    )


def balances_on_days(log: DataFrame, requests: DataFrame, request_key: str = "rowKey") -> DataFrame:
    """Each row of ``requests`` with the balance in force on the account and
    day that its row key names: position_date and balance of the account's
    latest daily balance on or before that day. Both are NULL where the key
    is NULL or invalid, its day doesn't exist or there is no such balance.

    Requested days are put between the account's own, each once, so a day
    that is asked for very often is answered once and then joined.
    """
    asked = requests.select(
        F.struct("*").alias("_request"), key_account(request_key).alias("account"), key_day(request_key).alias("_day")
    )
    days = asked.select("account", "_day").where("account is not null and _day is not null").distinct()
    # Few accounts are broadcast, and Spark then resolves only their writes.
    known = exact_balances(stored_balances(log).join(days.select("account").distinct(), "account", "left_semi"))
    both = known.select("account", F.col("position_date").alias("_day"), F.struct("position_date", "balance").alias("_held"))
    both = both.withColumn("_asked", F.lit(False)).unionByName(days.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    # The window's default frame includes a balance of the requested day itself.
    held = F.last("_held", ignorenulls=True).over(Window.partitionBy("account").orderBy("_day"))
    answers = both.withColumn("_held", held).where("_asked").select("account", "_day", "_held")
    return asked.join(answers, ["account", "_day"], "left").select("_request.*", "_held.position_date", "_held.balance")


def differing_balances(received: DataFrame, stored: DataFrame) -> DataFrame:
    """Where two tables of account, position_date and balance (text, one row
    per account and day) disagree: account, position_date, kind, received and
    stored.

    Balances agree if their texts are equal or both are exact amounts of the
    same value. kind is ``not_stored`` or ``not_received`` where a side has
    no balance, else ``different``.
    """
    key = ["account", "position_date"]
    both = received.where("balance is not null").select(*key, F.col("balance").alias("received")).join(
        stored.where("balance is not null").select(*key, F.col("balance").alias("stored")), key, "full"
    )
    kind = F.when(F.col("stored").isNull(), "not_stored").when(F.col("received").isNull(), "not_received").otherwise("different")
    agree = (F.col("received") == F.col("stored")) | (exact_amount("received") == exact_amount("stored"))
    return both.where(~F.coalesce(agree, F.lit(False))).select(*key, kind.alias("kind"), "received", "stored")
