"""Amounts and dates as text against Python's decimal and datetime modules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions.values import calendar_date, exact_amount

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def python_amount(text: str | None) -> Decimal | None:
    text = None if text is None else text.strip(" ").replace(",", "")
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?", text):
        return None
    sign, digits, exponent = Decimal(text).as_tuple()
    digits = "".join(map(str, digits)).lstrip("0")
    if not digits:
        return Decimal(0)
    exponent += len(digits) - len(digits.rstrip("0"))
    digits = digits.rstrip("0")
    if exponent < -6 or len(digits) + exponent > 14:
        return None
    return Decimal((sign, tuple(map(int, digits)), exponent))


def python_date(text: str | None) -> dt.date | None:
    if text is None:
        return None
    named = re.fullmatch(rf"([0-9]{{2}})-({'|'.join(MONTHS)})-([0-9]{{2}})", text)
    numbered = re.fullmatch(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", text)
    try:
        if named:
            return dt.date(2000 + int(named[3]), MONTHS.index(named[2]) + 1, int(named[1]))
        return dt.date(int(numbered[3]), int(numbered[2]), int(numbered[1])) if numbered else None
    except ValueError:
        return None


AMOUNTS = st.one_of(
    st.from_regex(r"\A {0,2}[+-]?[0-9,]{1,22}(\.[0-9]{1,9})?([Ee][+-]?[0-9]{1,3})? {0,2}\Z"),
    st.text("0123456789.,-+eE \n", max_size=8),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(AMOUNTS, min_size=50, max_size=200))
def test_amounts_are_exact(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", exact_amount("t")).collect()
    assert {t: v for t, v in rows} == {t: python_amount(t) for t in texts}


def test_amounts_at_the_limits(spark):
    want = {
        None: None, "": None, "0": 0, "-0.0000000": 0, "0E99999999999999999999": 0, "99999999999999.999999": "99999999999999.999999",
        "100000000000000": None, "0.0000001": None, "1.0000000": 1, "  1,250.00 ": 1250, "1.2500E+03": 1250, "1e": None, ".5": None,
        "5.": None, "\u0661": None, "1\n": None, "12e-6": "0.000012", "12e-7": None, "10e-7": "0.000001", "\t1": None,
        "1E+99999999999999999999": None, "0." + "0" * 500 + "1E501": 1,
    }
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", exact_amount("t")).collect()
    assert dict(map(tuple, rows)) == {t: None if v is None else Decimal(v) for t, v in want.items()}


def test_dates(spark):
    texts = [
        None, "", "07-Mar-16", "7-Mar-16", "07-mar-16", "31-Feb-16", "29-Feb-16", "29-Feb-17", "00-Jan-16", "7-3-2016", "07-03-2016",
        "31-4-2016", "3-13-2016", "1-1-0000", "1-1-0001", "1-1-16", "07-Mar-16 ", "07-Mar-16\n", "2016-03-07",
    ]
    texts += [f"{d:02d}-{m}-{y:02d}" for m in MONTHS for d in (1, 30, 31) for y in (0, 99)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", calendar_date("t")).collect()
    assert {t: v for t, v in rows} == {t: python_date(t) for t in texts}
