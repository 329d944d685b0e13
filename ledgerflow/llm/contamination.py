"""Benchmark items inside training documents.

A window as long as an item (in a power of two of words) slides over each
document by words. A window's SimHash has, bit by bit, the majority of its
words' hashes. Item fingerprints are indexed by each of four 16-bit blocks:
fingerprints that differ in three bits or fewer agree in one block, so all
within that radius are found. An edit of a few words can flip more bits of a
long window, so items are also indexed by short windows side by side: edits in
all of them would change more n-grams than a similar passage may lack, so one
is unedited and has the same fingerprint. Each find is verified on the passage
that lines up with the item, by the weighted Jaccard similarity of word
n-grams, a n-gram weighing as much as it has letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import SYMBOLS, Words, find_words, mix, text_blocks
from ledgerflow.sources.tables import read_table

BLOCKS, RADIUS = 4, 3
LONGEST_WINDOW, SHORT_WINDOW = 128, 8
#: Benchmark items searched in one pass over the documents.
ITEMS_AT_ONCE = 50_000

_ONES = np.uint64(0x0101010101010101)
# The bits of a byte, each in a byte of its own.
_SPREAD = (np.arange(256, dtype=np.uint64)[:, None] >> np.arange(8, dtype=np.uint64) & np.uint64(1)) << (np.arange(8, dtype=np.uint64) * np.uint64(8))
_SPREAD = _SPREAD.sum(1, dtype=np.uint64)


def simhashes(hashes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """The fingerprints of all windows of each size (ascending powers of
    two, ``LONGEST_WINDOW`` at most) over a sequence of word hashes."""
    # Eight counters to a 64-bit number: sums of 2, 4, 8 ... words by doubling.
    sums = [_SPREAD[(hashes >> np.uint64(8 * k)).astype(np.uint8)] for k in range(8)]
    width = 1
    for size in sizes:
        while width < size:
            sums = [s[:-width] + s[width:] for s in sums]
            width *= 2
        if len(sums[0]) == 0:
            return
        out = np.zeros(len(sums[0]), np.uint64)
        for k, s in enumerate(sums):  # a counter's top bit says whether it is over half
            top = ((s + _ONES * np.uint64(127 - size // 2)) >> np.uint64(7)) & _ONES
            out |= (top * np.uint64(0x0102040810204080) >> np.uint64(56)) << np.uint64(8 * k)
        yield size, out


@dataclass
class BenchmarkIndex:
    """``windows`` maps a window size to its fingerprints, their items and
    places in the items, and for each block: which of the fingerprints, in
    order of the block's value, and where each value's begin."""

    ids: list
    words: list[np.ndarray]
    letters: list[np.ndarray]
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + n])
    return out


def build_index(ids: list, texts: list[str | None]) -> BenchmarkIndex:
    """Items are indexed by the first and the last window of their own length
    and by all windows of ``SHORT_WINDOW`` words, one after the other; items
    without words can't be found and are left out."""
    words, letters, kept = [], [], []
    for block in text_blocks(pa.array(texts, pa.string())):
        found = find_words(block, SYMBOLS)
        for i in range(len(block)):
            own = slice(found.doc[i], found.doc[i + 1])
            if own.start < own.stop:
                kept.append(ids[block.first + i])
                words.append(found.hash[own])
                letters.append((found.end - found.start)[own])
    entries: dict[int, list[tuple[int, int, int]]] = {}
    for item, hashes in enumerate(words):
        longest = min(LONGEST_WINDOW, 1 << (len(hashes).bit_length() - 1))
        for width, prints in simhashes(hashes, sorted({min(SHORT_WINDOW, longest), longest})):
            places = {*range(0, len(prints), SHORT_WINDOW), len(prints) - 1} if width <= SHORT_WINDOW else {0, len(prints) - 1}
            entries.setdefault(width, []).extend((int(prints[at]), item, at) for at in places)
    windows = {}
    for width, rows in sorted(entries.items()):
        prints = np.array([r[0] for r in rows], np.uint64)
        item, at = np.array([r[1:] for r in rows], np.int64).T
        blocks = []
        for b in range(BLOCKS):
            value = (prints >> np.uint64(16 * b)).astype(np.uint16)
            order = np.argsort(value, kind="stable")
            blocks.append((order, np.searchsorted(value[order], np.arange(65_537))))
        windows[width] = (prints, item, at, blocks)
    return BenchmarkIndex(kept, words, letters, windows)


def _matches(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``hashes`` and in ``known`` (ascending) of all equal pairs."""
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.searchsorted(known, hashes)
    places = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == hashes)
    first = first[places]
    times = np.searchsorted(known, hashes[places], "right") - first
    return np.repeat(places, times), np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - first, times)


def _candidates(index: BenchmarkIndex, words: Words) -> np.ndarray:
    """Distinct (document of the block, item, first word) that line up."""
    found = [np.empty((0, 3), np.int64)]
    for size, prints in simhashes(words.hash, list(index.windows)):
        known, item, at, blocks = index.windows[size]
        for b, (order, begins) in enumerate(blocks):
            value = (prints >> np.uint64(16 * b)).astype(np.uint16)
            some = np.diff(begins) > 0
            places = np.flatnonzero(some[value])
            first = begins[value[places]]
            times = begins[value[places].astype(np.int64) + 1] - first
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            entry, places = order[np.repeat(first, times) + nth], np.repeat(places, times)
            near = np.bitwise_count(known[entry] ^ prints[places]) <= RADIUS
            entry, places = entry[near], places[near]
            doc = np.searchsorted(words.doc, places, "right") - 1
            inside = places + size <= words.doc[doc + 1]
            start = np.maximum(places - at[entry], words.doc[doc])
            found.append(np.stack([doc, item[entry], start], 1)[inside])
    return np.unique(np.concatenate(found), axis=0)


def _ngrams(words: np.ndarray, letters: np.ndarray, size: int) -> dict[bytes, int]:
    """Word n-grams, or the whole sequence if it is shorter, and their letters."""
    size = min(size, len(words))
    return {words[i : i + size].tobytes(): int(letters[i : i + size].sum()) for i in range(len(words) - size + 1)}


def _line_up(words: np.ndarray, start: int, low: int, high: int, item: np.ndarray, size: int) -> tuple[int, int, int]:
    """The passage near ``start``, within ``low:high``, from the first to the
    last n-gram that the item has too, and where the item's first word would
    be. Added or missing words make it longer or shorter than the item."""
    n = len(item)
    slack = n // 4 + 1  # a similar passage isn't longer or shorter by more
    begin = max(low, start - slack)
    own = gram_hashes(item, size)
    order = np.argsort(own, kind="stable")
    place, entry = _matches(own[order], gram_hashes(words[begin : min(high, start + n + slack)], size))
    place, at = place + begin, order[entry]
    near = np.abs(place - at - start) <= slack
    if not near.any():
        return start, min(start + n, high), start
    place, at = place[near], at[near]
    return int(place[0]), int(place[-1]) + size, max(int(place[0] - at[0]), low)


def similarity(a: dict[bytes, int], b: dict[bytes, int]) -> float:
    shared = sum(weight for gram, weight in a.items() if gram in b)
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


def find_items(docs: DataFrame, benchmark: DataFrame, *, size: int = 5, least: float = 0.8) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, first_word
    (where the passage begins, in words from 0) and similarity.

    A document has a row for each item and passage. Words are runs of letters
    and digits in lower case, so marks and capitals don't matter. NULL and
    empty texts and items hold nothing; repeated rows are found as often as
    they occur. The index of ``ITEMS_AT_ONCE`` items is sent to all tasks;
    a larger benchmark is searched in several passes over the documents.
    """
    passes = benchmark.count() // ITEMS_AT_ONCE + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    spark = docs.sparkSession
    schema = docs.select("doc_id").schema.add(benchmark.schema["item_id"]).add("first_word", "long").add("similarity", "double")

    def searched(questions: pa.Table) -> DataFrame:
        shared = spark.sparkContext.broadcast(build_index(questions["item_id"].to_pylist(), questions["text"].to_pylist()))
        id_type = questions.schema.field("item_id").type

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            item_grams: dict[int, dict[bytes, int]] = {}
            for batch in batches:
                rows = []
                for block in text_blocks(batch.column(1)):
                    words = find_words(block, SYMBOLS)
                    letters = words.end - words.start
                    for doc, item, start in _candidates(index, words).tolist():
                        if item not in item_grams:
                            item_grams[item] = _ngrams(index.words[item], index.letters[item], size)
                        low, high = int(words.doc[doc]), int(words.doc[doc + 1])
                        passages = {(start, min(start + len(index.words[item]), high), start), _line_up(words.hash, start, low, high, index.words[item], size)}
                        alike, start = max(
                            (similarity(_ngrams(words.hash[a:b], letters[a:b], size), item_grams[item]), first) for a, b, first in passages
                        )
                        if alike < least:
                            continue
                        row = (block.first + doc, item, start - int(words.doc[doc]), alike)
                        if rows and rows[-1][:2] == row[:2] and row[2] < rows[-1][2] + len(index.words[item]):
                            rows[-1] = max(rows[-1], row, key=lambda r: r[3])  # the same passage, lined up otherwise
                        else:
                            rows.append(row)
                row, items, first, alike = zip(*rows, strict=True) if rows else ((), (), (), ())
                columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array([index.ids[i] for i in items], id_type)]
                columns += [pa.array(first, pa.int64()), pa.array(alike, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

        return docs.select("doc_id", F.lower("text")).mapInArrow(search, schema)

    found = None
    for i in range(passes):
        part_found = searched(benchmark.where(part == i).select("item_id", F.lower("text").alias("text")).toArrow())
        found = part_found if found is None else found.unionByName(part_found)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(find_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item in every document."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
