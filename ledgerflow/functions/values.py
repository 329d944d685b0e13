"""Amounts and dates as messages and the position store write them.

Both are text that writers fill as they like (``" 1,250.00 "``,
``"1.2500E+03"``; ``07-Mar-16`` or ``7-3-2016``). These expressions give the
exact typed value, or NULL where the text has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.keys import MONTH_ABBREVIATIONS

AMOUNT_PRECISION, AMOUNT_SCALE = 20, 6
# Any number, and one that fits as it is written.
_NUMBER = r"\A([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[Ee]([+-]?[0-9]+))?\z"
_PLAIN_NUMBER = rf"\A[+-]?0*[0-9]{{1,{AMOUNT_PRECISION - AMOUNT_SCALE}}}(?:\.[0-9]{{1,{AMOUNT_SCALE}}}0*)?\z"
_NAMED_MONTH = r"\A[0-9]{2}-(?:" + "|".join(MONTH_ABBREVIATIONS) + r")-[0-9]{2}\z"
_NUMBERED_MONTH = r"\A([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"


def exact_amount(text: Column | str) -> Column:
    """The DECIMAL(20,6) that ``text`` writes, or NULL.

    Outer spaces and then commas are dropped. What is left must be an
    optional sign, ASCII digits, optionally a point and digits, optionally an
    exponent. A value that DECIMAL(20,6) would have to round or can't hold is
    NULL: whether it fits is told from its significant digits and the power
    of ten of the last one, so nothing is rounded on the way.
    """
    number = F.translate(F.trim(F.col(text) if isinstance(text, str) else text), ",", "")
    sign, whole, fraction, exponent = (F.regexp_extract(number, _NUMBER, i) for i in range(1, 5))
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    significant = F.rtrim(digits, F.lit("0"))
    power = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("bigint"))
    last = power - F.length(fraction) + F.length(digits) - F.length(significant)
    fits = last.between(-AMOUNT_SCALE, AMOUNT_PRECISION) & (last + F.length(significant) <= AMOUNT_PRECISION - AMOUNT_SCALE)
    kind = f"decimal({AMOUNT_PRECISION},{AMOUNT_SCALE})"
    value = F.when(significant == "", F.lit(0).cast(kind)).when(
        fits, F.concat(sign, significant, F.lit("E"), last.cast("string")).try_cast(kind)
    )
    # Most amounts are plain and need none of the steps above.
    return F.when(number.rlike(_PLAIN_NUMBER), number.try_cast(kind)).when(number.rlike(_NUMBER), value)


def short_date(text: Column) -> Column:
    """The DATE of text known to have the form ``dd-Mon-yy``, year 20yy, or
    NULL if there is no such day."""
    place = F.instr(F.lit("".join(MONTH_ABBREVIATIONS)), text.substr(4, 3))
    month = F.floor((place + 2) / 3).cast("string")
    return F.concat(F.lit("20"), text.substr(8, 2), F.lit("-"), month, F.lit("-"), text.substr(1, 2)).try_cast("date")


def calendar_date(text: Column | str) -> Column:
    """The DATE of ``dd-Mon-yy`` (Jan to Dec as written, year 20yy) or
    ``d-m-yyyy`` (one or two digits for day and month), or NULL where the
    text is neither or there is no such day."""
    text = F.col(text) if isinstance(text, str) else text
    day, month, year = (F.regexp_extract(text, _NUMBERED_MONTH, i) for i in range(1, 4))
    numbered = F.when(year != "0000", F.concat_ws("-", year, month, day)).try_cast("date")
    return F.when(text.rlike(_NAMED_MONTH), short_date(text)).when(text.rlike(_NUMBERED_MONTH), numbered)
