"""How far the sources of each language differ in their terms.

For each language, the counts of its terms in its sources are a matrix, most
of it zero. A divergence of two sources sums a price over all terms, zeros
included. The matrix is kept as a K-squared tree: a square is split into four
as long as it holds a count, down to single cells; an all-zero square is a
leaf. Two sources' rows are followed down the tree together: where both are
in all-zero squares, every term there has the same price, which is
multiplied instead of summed; only cells with a count are priced one by one.

Terms are cut into blocks of bounded work, so a language that holds most of
the corpus is spread over tasks. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import find_words, mix, text_blocks
from ledgerflow.sources.tables import read_table, write_table
from ledgerflow.workspace import run_dir

#: Bytes that end a term: all of ASCII but letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256)], np.uint8)

SCALE_DIGITS = 9  # shares are in billionths
#: Pairs of cells that one task prices, about, and sources whose rows it follows at a time.
TASK_CELLS, TASK_SOURCES = 4_000_000, 256
#: Squares of the tree that are looked at together.
STEP = 1 << 17


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, count and docs (how many rows of ``docs`` hold
    it), combined within blocks of text and then summed. NULLs are empty
    strings. Each lang and source also has a row with an empty term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.StructArray.from_arrays(batch.columns[1:], names=["lang", "source"])
            known = sorted({(g["lang"], g["source"]) for g in groups.to_pylist()})
            number = {group: i for i, group in enumerate(known)}
            row_group = np.array([number[g["lang"], g["source"]] for g in groups.to_pylist()], np.int64)
            for block in text_blocks(batch.column(0)):
                words = find_words(block, NO_LETTER)
                doc = np.repeat(np.arange(len(block)), np.diff(words.doc))
                own = row_group[block.first : block.first + len(block)]
                keys = mix(words.hash + mix(own[doc].astype(np.uint64)))
                _, first, place, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                holders = np.bincount(np.unique(place * len(block) + doc) // len(block), minlength=len(first))
                size = words.end[first] - words.start[first]
                offsets = np.concatenate([[0], np.cumsum(size)])
                letters = _LOWER[block.data[np.arange(offsets[-1]) + np.repeat(words.start[first] - offsets[:-1], size)]]
                terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
                there = np.unique(own)
                group = np.concatenate([own[doc[first]], there])
                none = np.zeros(len(there), np.int64)
                columns = [
                    pa.array([k[i] for k in known]).take(pa.array(group)) for i in (0, 1)
                ] + [
                    pa.concat_arrays([terms.cast(pa.large_string()).cast(pa.string()), pa.array([""] * len(there), pa.string())]),
                    pa.array(np.concatenate([times, none])), pa.array(np.concatenate([holders, none])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    found = docs.select("text", *named).mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(10**9 * (counts + 1) / totals), by long division, as the
    product may not fit 64 bits."""
    rest, out = counts.astype(np.int64) + 1, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(SCALE_DIGITS // 3):
        whole, rest = np.divmod(rest * 1000, totals)
        out = out * 1000 + whole
    return out + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


@dataclass
class CountTree:
    """The K-squared tree of a matrix: for each level, from single cells up,
    the numbers of the squares that hold a count, ascending."""

    row: np.ndarray
    column: np.ndarray
    count: np.ndarray
    columns: int

    def __post_init__(self) -> None:
        order = np.lexsort((self.column, self.row))
        self.row, self.column, self.count = self.row[order], self.column[order], self.count[order]
        self.height = max(int(self.row.max(initial=0)), self.columns - 1, 1).bit_length()
        self.levels = [np.unique(self.number(self.row >> k, self.column >> k)) for k in range(self.height + 1)]

    @staticmethod
    def number(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return (row << 32) + column

    def find(self, level: int, row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether these squares hold a count, and their places."""
        squares, wanted = self.levels[level], self.number(row, column)
        place = np.minimum(np.searchsorted(squares, wanted), len(squares) - 1)
        return squares[place] == wanted, place


def divergences(tree: CountTree, totals: np.ndarray, first: int, last: int) -> np.ndarray:
    """The summed prices of sources first to last - 1 (rows) against each
    source (columns) over the tree's terms; ``totals`` has each source's
    divisor of :func:`shares`."""
    n = len(totals)
    out = np.zeros((last - first, n), np.int64)
    # How many terms two sources both lack, as differences along both axes.
    lacking = np.zeros((last - first + 1, n + 1), np.int64)
    todo = [(tree.height, np.zeros((3, 1), np.int64))]  # row squares of both sources, column square
    while todo:
        level, squares = todo.pop()
        if squares.shape[1] > STEP:
            todo += [(level, part) for part in np.array_split(squares, squares.shape[1] // STEP + 1, axis=1)]
            continue
        a, b, column = squares
        (held, i), (other_held, j) = tree.find(level, a, column), tree.find(level, b, column)
        some = held | other_held
        x, y, z = squares[:, ~some] << level
        width = np.minimum(z + (1 << level), tree.columns) - z
        top, bottom = np.maximum(x, first) - first, np.minimum(x + (1 << level), last) - first
        right = np.minimum(y + (1 << level), n)
        for rows, columns, sign in ((top, y, 1), (bottom, y, -1), (top, right, -1), (bottom, right, 1)):
            np.add.at(lacking, (rows, columns), sign * width)
        if level == 0:
            a, b = a[some], b[some]
            p, q = (shares(np.where(h, tree.count[k], 0)[some], totals[s]) for h, k, s in ((held, i, a), (other_held, j, b)))
            np.add.at(out, (a - first, b), price(p, q))
            continue
        parts = np.stack(np.meshgrid([0, 1], [0, 1], [0, 1], indexing="ij")).reshape(3, 1, 8)
        below = (squares[:, some, None] * 2 + parts).reshape(3, -1)
        a, b, column = below << (level - 1)
        inside = (a < last) & (a + (1 << (level - 1)) > first) & (b < n) & (column < tree.columns)
        todo.append((level - 1, below[:, inside]))
    unseen = shares(np.zeros(n, np.int64), totals)
    return out + lacking.cumsum(0).cumsum(1)[:-1, :-1] * price(unseen[first:last, None], unseen)


def _largest(group: np.ndarray, value: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` largest values of each group, earlier ones first
    where values are equal."""
    order = np.lexsort((np.arange(len(value)), -value, group))
    nth = np.arange(len(order)) - np.searchsorted(group[order], group[order])
    return order[nth < top]


def divergence_parts(counts: DataFrame, work_path: str, *, least_docs: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank from :func:`term_counts`.

    A language keeps the terms of ``least_docs`` documents or more. The share
    of a term is its count plus one in the total, in billionths plus one. Part
    ``pair`` has each other source of the language and the divergence from
    it: the sum over all kept terms of (p - q)**2 / q, rounded down, for the
    shares p here and q there. Part ``term`` has the ``top`` terms that the
    source uses more than its language does, by the same price. Ranks are by
    value, then item.
    """
    counts = write_table(counts, f"{work_path}/counts")
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    kept = write_table(kept.select("lang", "term"), f"{work_path}/terms")
    cells = write_table(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "count"), f"{work_path}/cells")
    # Each source's number in its language, and what shares divide by. One row per source.
    sources = counts.where("term = ''").select("lang", "source").join(
        cells.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("cells")), ["lang", "source"], "left"
    )
    language, by_name = Window.partitionBy("lang"), Window.partitionBy("lang").orderBy("source")
    sources = sources.join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").select(
        "lang", "source", (F.row_number().over(by_name) - 1).alias("number"), F.count(F.lit(1)).over(language).alias("sources"),
        (F.coalesce("total", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("divisor"),
        F.coalesce(F.sum("cells").over(language), F.lit(0)).alias("cells"),
        (F.coalesce(F.sum("total").over(language), F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("language_divisor"),
    )
    write_table(sources, f"{work_path}/sources")
    # Blocks of terms, each compared for up to TASK_SOURCES sources at a time.
    blocks = F.greatest(F.lit(1), F.ceil(F.col("cells") * F.least("sources", F.lit(TASK_SOURCES)) / TASK_CELLS)).cast("int")
    slices = F.ceil(F.col("sources") / TASK_SOURCES).cast("int")
    own, everyone = (
        # Read apart, as Spark can't tell the columns of one table's two uses from each other.
        cells.sparkSession.read.parquet(f"{work_path}/sources")
        .withColumn("blocks", blocks)
        .withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1)))
        for _ in range(2)
    )
    own = cells.join(own.select("lang", "source", "number", "blocks", "slice"), ["lang", "source"])
    own = own.select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "slice", "number", "term", "count")
    everyone = everyone.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    everyone = everyone.select("lang", "block", "slice", "number", "source", "divisor", "language_divisor")

    def compare(key: tuple[pa.Scalar, ...], cells: pa.Table, everyone: pa.Table) -> pa.Table:
        everyone = everyone.sort_by("number")
        names, totals = everyone["source"].combine_chunks(), np.asarray(everyone["divisor"])
        first = key[2].as_py() * TASK_SOURCES
        last = min(first + TASK_SOURCES, len(totals))
        sums = np.zeros((last - first, len(totals)), np.int64)
        found = []

        def add(part: str, source: np.ndarray, items: pa.Array, values: np.ndarray) -> None:
            columns = [pa.repeat(key[0], len(values)), names.take(pa.array(source)), pa.repeat(part, len(values)), items, pa.array(values)]
            found.append(pa.table(columns, ["lang", "source", "part", "item", "value"]))

        if len(cells):
            encoded = cells["term"].combine_chunks().dictionary_encode()
            order = pc.sort_indices(encoded.dictionary)  # by UTF-8 bytes
            place = np.empty(len(order), np.int64)
            place[np.asarray(order)] = np.arange(len(order))
            number = np.asarray(cells["number"]).astype(np.int64)
            tree = CountTree(number, place[np.asarray(encoded.indices)], np.asarray(cells["count"]), len(order))
            sums = divergences(tree, totals, first, last)
            language = np.zeros(len(order), np.int64)  # the sum of its sources' rows
            np.add.at(language, tree.column, tree.count)
            p = shares(tree.count, totals[tree.row])
            q = shares(language, np.asarray(everyone["language_divisor"])[0])[tree.column]
            more = np.flatnonzero((p > q) & (tree.row >= first) & (tree.row < last))
            value = price(p[more], q[more])
            best = _largest(tree.row[more], value, top)
            add("term", tree.row[more][best], encoded.dictionary.take(order).take(pa.array(tree.column[more][best])), value[best])
        a, b = np.divmod(np.arange(sums.size), len(totals))
        other = a + first != b
        add("pair", (a + first)[other], names.take(pa.array(b[other])), sums.ravel()[other])
        return pa.concat_tables(found)

    keys = ["lang", "block", "slice"]
    schema = "lang string, source string, part string, item string, value long"
    values = own.groupBy(keys).cogroup(everyone.groupBy(keys)).applyInArrow(compare, schema)
    values = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return values.withColumn("rank", F.row_number().over(ranks)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of each language's sources, and what each is rich in."""
    return divergence_parts(term_counts(read_table(spark, data_dir, "documents")), run_dir(spark, "source_divergence"))
