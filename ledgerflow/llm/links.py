"""Links between rows that share a key, and the groups that links form."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.tables import write_table


def shared_keys(pairs: DataFrame, work_path: str, *, passes: int = 1) -> DataFrame:
    """The keys of ``pairs`` (key, value) that have two values or more, with
    the smallest as ``first``, written at ``work_path``.

    Keys are combined within each task before the exchange, so a very common
    key costs one row per task. Joining the written table, not the
    aggregate, lets adaptive execution split such a key's rows. With more
    ``passes``, ``pairs`` is read as often and each pass shuffles its share
    of the keys, so the shuffle takes that much less disk at a time.
    """
    written = []
    for i in range(passes):
        own = pairs.where(F.pmod(F.shiftright("key", 32), F.lit(passes)) == i) if passes > 1 else pairs
        ends = own.groupBy("key").agg(F.min("value").alias("first"), F.max("value").alias("last"))
        written.append(write_table(ends.where("first <> last").select("key", "first"), f"{work_path}/{i}"))
    return reduce(DataFrame.unionByName, written)


#: Size of a key filter: 8 MiB, however many keys there are.
FILTER_BITS = 1 << 26


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits that tell which keys may be in ``keys`` (column key, hashes).

    With it, rows whose keys are surely not there needn't be shuffled. The
    more keys, the more rows pass; a join must decide about those.
    """
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((FILTER_BITS // 32_768, 4096), np.uint8)
    for row in parts.collect():
        out[row["n"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (int64) the filter lets pass."""
    place = keys & (FILTER_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def connected_components(edges: DataFrame, work_path: str) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for each
    id of ``edges`` (a, b) that has a smaller one. NULLs are left out.

    Large-star and small-star steps (Kiveris et al., 2014) in turn hang every
    node on smaller ones until each hangs on its component's smallest. Each
    step is an aggregate that combines within tasks and a join that can split
    a hub's edges; its result is written, which cuts the lineage. The number
    of steps grows with the logarithm of the longest path.
    """
    a, b = F.col("a"), F.col("b")
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges = write_table(edges, f"{work_path}/0")
    size = None
    for step in range(1, 200):
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        # Large star: a node's larger neighbours move to its smallest one.
        least = write_table(both.groupBy("a").agg(F.min("b").alias("m")).where("m < a"), f"{work_path}/{step}-l")
        up = edges.select(b.alias("a"), a.alias("b"))  # a's larger neighbours
        moved = up.join(least, "a", "left").select(F.col("b").alias("a"), F.coalesce("m", "a").alias("b")).distinct()
        moved = write_table(moved, f"{work_path}/{step}-a")
        # Small star: a node and its smaller neighbours move to the smallest.
        least = write_table(moved.groupBy("a").agg(F.min("b").alias("m")), f"{work_path}/{step}-s")
        joined = moved.join(least, "a")
        edges = joined.where("b <> m").select(b.alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        edges = write_table(edges, f"{work_path}/{step}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == size:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        size = now
    raise RuntimeError("components did not settle")
