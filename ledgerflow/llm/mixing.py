"""Mixing the sources of a corpus to target weights, by systematic sampling.

Each source is to give a number of words, so each of its documents has an
expected number of copies: the target over the source's size. Along a
source's documents these add up to a line from 0 to the number of copies to
take; one random offset shifts the line, and a document is taken once for
each whole number its piece of the line crosses. Documents lie in the order
of their size, so long and short ones are taken alike: a source's words miss
the target by less than its longest document.

Everything is DataFrame expressions; a source that holds most documents is
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import number_rows
from ledgerflow.sources.tables import read_table, write_table
from ledgerflow.workspace import run_dir

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], *, share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with ``place`` (1, 2, ... by code
    point, NULL last) and ``target``, the words to take from each source.

    Sources weigh ``weights`` in turn and share ``share`` times all words. A
    target stops at ``most`` times the source's size; others share the excess
    by weight, until none is above. In the order of the size per weight at
    which a source stops, those that stop come first, so running sums tell
    what is left for the others. The windows hold one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    placed = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    placed = placed.withColumns({"_weight": F.get(cycle, (F.col("place") - 1) % len(weights)), "_limit": F.col("source_size") * most})
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "place")
    stopped = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weighing = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    left = F.sum("source_size").over(Window.partitionBy()) * share - stopped
    # What a unit of weight gets if all before this source stop and it doesn't; the first for which that holds decides.
    unit = placed.withColumn("_unit", left / weighing).withColumn("_free", F.col("_unit") * F.col("_weight") <= F.col("_limit"))
    level = F.min_by("_unit", F.when(F.col("_free"), F.struct(F.col("_limit") / F.col("_weight"), "place"))).over(Window.partitionBy())
    target = F.least("_limit", F.coalesce(level * F.col("_weight"), F.col("_limit")))
    return unit.select("source", "source_size", "place", target.alias("target"))


def mix_sources(
    docs: DataFrame, work_path: str, *, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """doc_id, source, size (words), source_size, target and copies for each
    row of ``docs`` (doc_id, source, text): how often the mix takes it.

    A row is taken ``most`` times at most, rounded up. A NULL text has no
    words, NULL sources are one source, repeated rows are documents of their
    own. Other columns aren't read. The same rows and seed give the same mix.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = write_table(sized, f"{work_path}/sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share=share, most=most)
    targets = write_table(targets, f"{work_path}/targets").withColumnRenamed("source", "_source")
    placed = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    order = [F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    numbered = number_rows(placed, order, f"{work_path}/ordered", group=["place"], name="_nth")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(1 << 32)) / float(1 << 32)
    crossed = F.floor(expected * F.col("_nth") + offset) - F.floor(expected * (F.col("_nth") - 1) + offset)
    copies = F.least(crossed, F.ceil(expected)).cast("long")
    return numbered.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def take_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` (from
    :func:`mix_sources`) takes its doc_id, which must be unique."""
    taken = mix.where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy"))
    return docs.join(taken, "doc_id").select(*docs.columns)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), run_dir(spark, "mixed_sources"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
