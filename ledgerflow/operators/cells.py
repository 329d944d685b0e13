"""Wide rows <-> sparse binary cells.

``rows_to_cells`` unpivots a wide table into ``(row_key, family,
qualifier, value)`` cells, one per non-NULL field. ``cells_to_rows``
assembles typed rows back: per (row_key, qualifier) the cell with the
greatest version wins (on a tie, the greater value in unsigned byte
order), and all qualifiers are gathered in one ``groupBy(row_key)`` with a
conditional ``max_by`` per field, so the pivot costs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.cells import decoder_for, encoder_for
from ledgerflow.operators.versions import newest_value

FAMILY = "cf"


def rows_to_cells(wide: DataFrame, *, key: str = "row_key", family: str = FAMILY) -> DataFrame:
    """One cell per non-NULL field of every row. Field types other than
    STRING and BIGINT raise."""
    fields = [f for f in wide.schema.fields if f.name != key]
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(f.name).alias("qualifier"), encoder_for(f.dataType)(F.col(f.name)).alias("value"))
                for f in fields
            ]
        )
    )
    return (
        wide.select(key, cells.alias("_c"))
        .select(key, F.lit(family).alias("family"), F.col("_c.qualifier").alias("qualifier"), F.col("_c.value").alias("value"))
        .where(F.col("value").isNotNull())
    )


def assemble_cells(
    cells: DataFrame, schema: T.StructType, *, key: str = "row_key", family: str = FAMILY
) -> DataFrame:
    """Winning raw cell value per field, one row per key with any cell.

    Only ``family`` is read, NULL values count as absent and qualifiers not
    in ``schema`` are ignored (all filters reach the scan). Returns the key
    and one BINARY column per schema field.
    """
    names = [f.name for f in schema.fields]
    usable = cells.where(
        (F.col("family") == F.lit(family)) & F.col("value").isNotNull() & F.col("qualifier").isin(names)
    )
    order = F.struct(F.col("version"), F.col("value"))
    return usable.groupBy(key).agg(
        *[F.max_by(F.col("value"), F.when(F.col("qualifier") == F.lit(n), order)).alias(n) for n in names]
    )


def flag_malformed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Assembled raw rows with ``_bad``: a winning BIGINT cell that is not
    exactly 8 bytes."""
    bad = F.lit(False)
    for f in schema.fields:
        if isinstance(f.dataType, T.LongType):
            bad = bad | (F.col(f.name).isNotNull() & (F.length(F.col(f.name)) != 8))
    return raw.withColumn("_bad", bad)


def split_flagged(flagged: DataFrame, schema: T.StructType, *, key: str = "row_key") -> tuple[DataFrame, DataFrame]:
    """Typed rows from the rows not flagged, and one reject per malformed
    BIGINT cell (key, field and raw value) of the flagged ones."""
    long_fields = [f.name for f in schema.fields if isinstance(f.dataType, T.LongType)]
    rows = flagged.where(~F.col("_bad")).select(
        key, *[decoder_for(f.dataType)(F.col(f.name)).alias(f.name) for f in schema.fields]
    )
    rejects = flagged.where(F.col("_bad")).select(
        key,
        F.inline(
            F.filter(
                F.array(*[F.struct(F.lit(n).alias("qualifier"), F.col(n).alias("value")) for n in long_fields]),
                lambda s: s["value"].isNotNull() & (F.length(s["value"]) != 8),
            )
        ),
    )
    return rows, rejects


def cells_to_rows(
    cells: DataFrame, schema: T.StructType, *, key: str = "row_key", family: str = FAMILY
) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects.

    A row whose winning BIGINT cell is not exactly 8 bytes is rejected:
    it goes to the second frame (key, field and raw value) and is left out
    of the first. Both frames derive from one assembly; a caller that
    computes both should write the flagged assembly once
    (:func:`flag_malformed`) and split the written table.
    """
    flagged = flag_malformed(assemble_cells(cells, schema, key=key, family=family), schema)
    return split_flagged(flagged, schema, key=key)


def cells_to_writes(
    cells: DataFrame, schema: T.StructType, *, key: str = "row_key", family: str = FAMILY
) -> tuple[DataFrame, DataFrame]:
    """Every version of the cells as writes for the position log, and the
    cells that can't be read.

    A write has the values that the key's cells have at one version; where a
    cell has several there, the greatest in unsigned byte order. ``seq`` is
    NULL, which ranks a cell below every write of the log at its version.
    Cells of other families or qualifiers and NULL values are left out. Text
    that isn't UTF-8 and longs that aren't 8 bytes are rejected one by one.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    usable = cells.where((F.col("family") == family) & F.col("value").isNotNull() & F.col("qualifier").isin(list(fields)))
    longs = [name for name, kind in fields.items() if isinstance(kind, T.LongType)]
    readable = F.when(F.col("qualifier").isin(longs), F.length("value") == 8).otherwise(F.is_valid_utf8(F.col("value").cast("string")))
    values = usable.where(readable).groupBy(key, "version").agg(
        *[F.max(F.when(F.col("qualifier") == name, F.col("value"))).alias(name) for name in fields]
    )
    decoded = [decoder_for(kind)(F.col(name)).alias(name) for name, kind in fields.items()]
    writes = values.select(key, "version", F.lit(None).cast("long").alias("seq"), *decoded)
    return writes, usable.where(~readable).select(key, "qualifier", "version", "value")


def latest_typed_values(log: DataFrame, schema: T.StructType, *, key: str = "row_key") -> DataFrame:
    """Current table over a log that also holds loaded cells: per column the
    newest value; between cells of one version, from different loads, the
    greatest in unsigned byte order."""
    return log.groupBy(key).agg(
        *[newest_value(f.name, F.struct("version", "seq", encoder_for(f.dataType)(F.col(f.name)))).alias(f.name) for f in schema.fields]
    )
