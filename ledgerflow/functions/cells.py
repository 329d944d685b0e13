"""Binary cell encoding of a wide-column store.

Text values are stored as their UTF-8 bytes and 64-bit integers as 8
big-endian bytes in two's complement (1 is ``00..01``, -1 is ``FF..FF``).
Both directions are built-in expressions, so encoding and decoding stay in
generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def encode_text(c: Column) -> Column:
    """UTF-8 bytes of a string, unchanged."""
    return c.cast("binary")


def encode_long(c: Column) -> Column:
    """8-byte big-endian two's complement of a BIGINT. ``hex`` of a negative
    long already yields its 16 two's-complement digits."""
    return F.unhex(F.lpad(F.hex(c), 16, "0"))


def decode_text(c: Column) -> Column:
    return c.cast("string")


def decode_long(c: Column) -> Column:
    """BIGINT from 8 big-endian bytes; NULL when the cell is not 8 bytes
    (callers check the length and reject such rows)."""
    return F.when(F.length(c) == 8, F.conv(F.hex(c), 16, -10).cast("long"))


def encoder_for(data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return encode_text
    if isinstance(data_type, T.LongType):
        return encode_long
    raise TypeError(f"cells hold only STRING and BIGINT values, not {data_type.simpleString()}")


def decoder_for(data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return decode_text
    if isinstance(data_type, T.LongType):
        return decode_long
    raise TypeError(f"cells hold only STRING and BIGINT values, not {data_type.simpleString()}")
