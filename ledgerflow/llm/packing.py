"""Packing documents into fixed-length training sequences.

Documents are tokenized and cut into pieces of at most one sequence. How the
pieces share sequences is decided on the histogram of their lengths alone,
which has one entry per length however many documents there are: patterns of
a few lengths that fill a sequence well are enumerated, non-negative least
squares finds how often each pattern repeats to use up the histogram, the
repeats are rounded down, and what is left is packed best-fit, longest
first. Spark then numbers the pieces of each length and each takes the slot
of its number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import load_tokenizer
from ledgerflow.sources.tables import read_table, write_table
from ledgerflow.workspace import run_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER = "byte_bpe_50k.json"


def token_pieces(docs: DataFrame, tokenizer_path: str, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's tokens and an end mark, cut into pieces of at most
    ``capacity``: doc_id, piece (from 0), start, length, ids_crc32.

    Only longer documents are cut, from their end, so that only the first
    piece may be shorter. A NULL text is empty and has its end mark alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4", copy=False)
                edges = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                for piece, (start, stop) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    rows.append((i, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    rows = docs.select("doc_id", "text")
    schema = docs.select("doc_id").schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    return rows.mapInArrow(cut, schema)


@dataclass
class Pattern:
    """``repeats`` sequences that each hold pieces of these lengths."""

    lengths: tuple[int, ...]
    repeats: int


def _fill(present: np.ndarray, lengths: list[int], room: int, most: int) -> tuple[int, ...]:
    """``lengths`` and, again and again, the longest that still fits."""
    while len(lengths) < most and (at := np.searchsorted(present, room, "right")):
        lengths.append(int(present[at - 1]))
        room -= lengths[-1]
    return tuple(lengths)


def candidate_patterns(present: np.ndarray, capacity: int, *, choices: int = 12, most: int = 6) -> list[tuple[int, ...]]:
    """For each length, patterns with each of the ``choices`` longest and as
    many evenly spread partners beside it, filled up to ``most`` pieces."""
    found = set()
    for length in present.tolist():
        room = capacity - length
        end = int(np.searchsorted(present, room, "right"))
        found.add((length,))
        partners = {*range(max(0, end - choices), end), *np.linspace(0, max(0, end - 1), choices).astype(int).tolist()} if end else ()
        for p in partners:
            found.add(tuple(sorted(_fill(present, [length, int(present[p])], room - int(present[p]), most), reverse=True)))
    return sorted(found)


def fit_repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray, capacity: int, *, steps: int = 400) -> np.ndarray:
    """Non-negative x that minimises the squared distance of the lengths
    that the patterns use from the histogram, by multiplicative updates. The
    start favours patterns that leave less room."""
    sizes = np.array([len(p) for p in patterns])
    owner, length = np.repeat(np.arange(len(patterns)), sizes), np.concatenate([np.array(p) for p in patterns])
    waste = 1 - np.bincount(owner, length) / capacity
    x = np.exp(-200 * waste)
    x *= histogram.sum() / max(1e-300, (x * sizes).sum())
    wanted = np.bincount(owner, histogram[length], len(patterns))
    for _ in range(steps):
        used = np.bincount(length, x[owner], len(histogram))
        x *= wanted / np.maximum(np.bincount(owner, used[length], len(patterns)), 1e-300)
    return x


def plan_packing(histogram: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Patterns that hold exactly ``histogram[n]`` pieces of each length n."""
    left = histogram.astype(np.int64).copy()
    plan: list[Pattern] = []

    def take(lengths: tuple[int, ...], most: int | None = None) -> None:
        kinds, times = np.unique(lengths, return_counts=True)
        repeats = int((left[kinds] // times).min())
        repeats = repeats if most is None else min(repeats, most)
        if repeats:
            left[kinds] -= repeats * times
            plan.append(Pattern(lengths, repeats))

    present = np.flatnonzero(left)
    if len(present):
        patterns = candidate_patterns(present, capacity)
        repeats = np.floor(fit_repeats(patterns, left.astype(np.float64), capacity) + 1e-6).astype(np.int64)
        rooms = [capacity - sum(p) for p in patterns]
        for i in sorted(np.flatnonzero(repeats), key=lambda i: rooms[i]):
            if rooms[i] <= capacity // 64:  # the rest does better in the best-fit pass
                take(patterns[i], int(repeats[i]))
    while len(present := np.flatnonzero(left)):
        longest = int(present[-1])
        lengths, room = [longest], capacity - longest
        left[longest] -= 1
        while len(fits := np.flatnonzero(left[1 : room + 1])):
            lengths.append(int(fits[-1]) + 1)
            room -= lengths[-1]
            left[lengths[-1]] -= 1
        np.add.at(left, lengths, 1)
        take(tuple(lengths))
    return plan


def _slots(plan: list[Pattern]) -> pd.DataFrame:
    """Which pieces of a length go where: those numbered ``first`` on, each
    ``times`` of them to one sequence from ``sequence`` on."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern in plan:
        offset = 0
        for length in sorted(set(pattern.lengths), reverse=True):
            times = pattern.lengths.count(length)
            first = taken.get(length, 0)
            taken[length] = first + times * pattern.repeats
            rows.append((length, first, times, sequence, offset))
            offset += times * length
        sequence += pattern.repeats
    return pd.DataFrame(rows, columns=["length", "first", "times", "sequence", "offset"]).sort_values(["length", "first"])


def pack_pieces(pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, such that each
    sequence is filled without gaps from 0 and holds ``capacity`` at most.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``) and should be
    a written table, as it is read twice. The driver gets the histogram, at
    most ``capacity`` numbers; the plan has a few entries for each length.
    Pieces are numbered within a length in many salted groups, so a length
    that a third of all pieces have is spread over tasks.
    """
    counts = pieces.groupBy("length").count().collect()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    slots = _slots(plan_packing(histogram, capacity))
    salts = 64 + int(histogram.sum()) // 1_000_000
    keys = (slots["length"].to_numpy() << 44) + slots["first"].to_numpy()
    first, times, sequence, offset = (slots[c].to_numpy() for c in ("first", "times", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 44) + number.to_numpy(), "right") - 1
        nth = number.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // times[at], "offset": offset[at] + nth % times[at] * length.to_numpy()})

    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = salted.groupBy("length", "_salt").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    own = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    numbered = salted.withColumn("_nth", F.row_number().over(own) - 1).join(groups, ["length", "_salt"])
    placed = numbered.withColumn("_place", place("length", (F.col("_before") + F.col("_nth")).cast("long")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document and its place in a training sequence.
    The default tokenizer is in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    spark = docs.sparkSession
    return pack_pieces(write_table(token_pieces(docs, path), run_dir(spark, "token_pieces")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed."""
    return pack_documents(read_table(spark, data_dir, "documents"))
