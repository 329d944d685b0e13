"""Aligning two tokenizers over a corpus.

Both cut a text's bytes into tokens. Where both end a token, a group ends;
within groups, tokens whose bytes overlap are linked. A link is worth how
often its pair of ids is linked in the whole corpus.

Counting goes through sorted runs. Each task sorts the links of a few
megabytes of text by pair, B's id first, and spills them as compressed runs,
one for each of some slices of B's ids. A slice's runs are merged from a
heap, which counts each pair; as a B id's pairs lie side by side, its most
frequent partner is known too. The runs then pass by their slice's counts,
and each document gets what its links are worth. Nothing but runs and counts
moves between tasks, and a pair that every document has costs a few bytes
per document.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.llm.tokens import byte_level_tokens, load_tokenizer
from ledgerflow.sources.tables import read_table, write_table
from ledgerflow.workspace import run_dir

TOKENIZER_A, TOKENIZER_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Slices of B's ids. Counts of a slice must fit a task: distinct pairs / SLICES.
SLICES = 16
#: Bytes of text whose links are sorted together; a longer text is on its own.
RUN_BYTES = 1 << 22
#: Runs merged at a time, distinct pairs that a task gathers before it passes them on, and runs valued by one task.
MERGE_RUNS, TASK_PAIRS, TASK_RUNS = 16, 4_000_000, 256


def pack(values: np.ndarray) -> bytes:
    """Non-negative numbers, compressed. Bytes of like weight lie together,
    so the high ones, mostly zero, take next to nothing."""
    planes = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)
    return zstandard.compress(planes[:, : max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)].T.tobytes(), 3)


def unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(-1, size) if size else np.zeros((1, 0), np.uint8)
    out = np.zeros((size, 8), np.uint8)
    out[:, : len(planes)] = planes.T
    return out.view("<i8").ravel()


class Pieces:
    """Ids and bytes by a sentencepiece model, which puts a blank before a text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [
            bytes([int(piece[1:-1], 16)]) if self.model.IsByte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))
        ]

    def encode(self, text: str) -> tuple[np.ndarray, bytes]:
        """The ids of a text and the bytes that they stand for."""
        ids = self.model.encode(text)
        return np.array(ids, np.int64), b"".join(map(self.bytes.__getitem__, ids))


def _written_ids(size: int, mark: str) -> np.ndarray:
    """``mark`` and the decimal digits of each id below ``size``, as a row of
    bytes, zeros after the end."""
    ids = np.array([f"{mark}{i}" for i in range(size)], "S")
    return ids.view(np.uint8).reshape(size, -1)


@dataclass
class Alignment:
    """Links and groups of consecutive documents. Arrays per document have
    one entry for each; ``a``, ``b`` and ``doc`` one for each link."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    a: np.ndarray
    b: np.ndarray
    doc: np.ndarray


class Aligner:
    def __init__(self, path_a: str, path_b: str):
        self.encode_a, self.pieces = load_tokenizer(path_a, special=False), Pieces(path_b)
        tokens = byte_level_tokens(path_a)
        self.size_a, self.size_b = max(tokens) + 1, len(self.pieces.bytes)
        self.length_a = np.array([len(tokens.get(i, b"")) for i in range(self.size_a)])
        self.length_b = np.array([len(p) for p in self.pieces.bytes])
        size = max(self.size_a, self.size_b)
        self.written = {mark: _written_ids(size, mark) for mark in ";,|"}

    def align(self, texts: list[str | None]) -> Alignment:
        """All documents' bytes are one line, on which both tokenizers end at
        each document's end; so one pass finds groups and links of all."""
        none = np.empty(0, np.int64)
        ids_a, ids_b, ends = [], [], []
        for text in texts:
            a, b, size = none, none, 0
            if text:
                data = b" " + text.encode()
                a = self.encode_a(" " + text).astype(np.int64)
                b, joined = self.pieces.encode(text)
                size = len(data)
                if joined != data or self.length_a[a].sum() != size:
                    a, b, size = none, none, 0
            ids_a.append(a)
            ids_b.append(b)
            ends.append(size)
        n_a, n_b = (np.array([len(x) for x in ids]) for ids in (ids_a, ids_b))
        a, b, ends = np.concatenate(ids_a), np.concatenate(ids_b), np.cumsum(ends)
        ended = np.zeros(int(ends[-1]) + 1, np.uint8)
        ended[np.cumsum(self.length_a[a])] |= 1
        ended[np.cumsum(self.length_b[b])] |= 2
        places = np.flatnonzero(ended)
        ended = ended[places]
        by_a, by_b, both = ended & 1, ended >> 1, ended == 3
        # The bytes before each place belong to the tokens that no earlier place has ended.
        done_a, done_b, done = (np.cumsum(x, dtype=np.int64) for x in (by_a, by_b, both))
        link_a, link_b = done_a - by_a, done_b - by_b
        before = np.concatenate([[0], np.searchsorted(places, ends, "right")])
        n_links = np.diff(before)
        n_groups = np.diff(np.concatenate([[0], done])[before])
        groups = self._write_groups(a, b, done_a[both], done_b[both], (done - both)[by_a > 0], (done - both)[by_b > 0], n_a + n_b)
        return Alignment(n_a, n_b, n_groups, n_links, groups, a[link_a], b[link_b], np.repeat(np.arange(len(texts)), n_links))

    def _write_groups(
        self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, sizes: np.ndarray
    ) -> list[str]:
        """SHA-256 of ``a1,a2|b1;a3|b2,b3`` for each document, '' if it has no
        tokens. ``end_a`` and ``end_b`` count the tokens up to each group's
        end, ``group_a`` and ``group_b`` are the tokens' groups."""
        begin_a, begin_b = (np.concatenate([[0], x[:-1]]).astype(np.int64) for x in (end_a, end_b))
        nth_a, nth_b = np.arange(len(a)), np.arange(len(b))
        text = np.zeros((len(a) + len(b), self.written[","].shape[1]), np.uint8)
        for ids, nth, first, mark, place in (
            (a, nth_a, nth_a == begin_a[group_a], ";", nth_a + begin_b[group_a]),
            (b, nth_b, nth_b == begin_b[group_b], "|", nth_b + end_a[group_b]),
        ):
            text[place] = self.written[","][ids]
            text[place[first]] = self.written[mark][ids[first]]
        letters = np.concatenate([[0], np.cumsum((text != 0).sum(1))])[np.concatenate([[0], np.cumsum(sizes)])]
        data = text[text != 0].tobytes()
        # Each document's text begins with a mark too many.
        return [hashlib.sha256(data[i + 1 : j]).hexdigest() if j > i else "" for i, j in zip(letters[:-1], letters[1:], strict=True)]


_RUN = "radix int, n_pairs long, pairs binary, totals binary"
_ALIGNED = "doc_id long, block long, nth int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_LINKS = "n_entries long, sizes binary, docs binary, times binary"


def _sum_runs(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal pairs as one, ascending, with their counts added."""
    order = np.argsort(pairs, kind="stable")  # finds the runs that are sorted already
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """A row for each document and, with ``radix`` set, one for each run."""

    def spill(aligned: Alignment, size_a: int, size_b: int, block: int) -> Iterator[dict]:
        width = -(-size_b // SLICES)
        # Slices take B's ids in turn, as frequent ones lie together.
        pair = (aligned.b % SLICES * width + aligned.b // SLICES) * size_a + aligned.a
        entries = pair * len(aligned.n_a) + aligned.doc
        entries.sort()
        first = np.flatnonzero(np.diff(entries, prepend=-1))
        times = np.diff(first, append=len(entries))
        pair, doc = np.divmod(entries[first], len(aligned.n_a))
        edges = np.searchsorted(pair, np.arange(SLICES + 1) * width * size_a)
        for radix, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if i < j:
                begin = np.flatnonzero(np.diff(pair[i:j], prepend=-1))
                pairs, sizes = pair[i:j][begin], np.diff(begin, append=j - i)
                gaps = np.diff(doc[i:j], prepend=0)
                gaps[begin] = doc[i:j][begin]
                yield {
                    "block": block, "radix": radix, "n_pairs": len(pairs), "pairs": pack(np.diff(pairs, prepend=0)),
                    "totals": pack(np.add.reduceat(times[i:j], begin)), "n_entries": int(j - i), "sizes": pack(sizes), "docs": pack(gaps), "times": pack(times[i:j]),
                }

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            begin = 0
            while begin < batch.num_rows:
                before = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, before + RUN_BYTES, "right")))
                part = batch.slice(begin, end - begin)
                aligned = aligner.align(part.column(1).to_pylist())
                n = part.num_rows
                rows = {
                    "doc_id": part.column(0), "block": [block] * n, "nth": np.arange(n), "n_a": aligned.n_a, "n_b": aligned.n_b,
                    "n_groups": aligned.n_groups, "n_links": aligned.n_links, "groups_sha256": aligned.groups,
                }
                none = {f.name: pa.nulls(n, f.type) for f in schema if f.name not in rows}
                yield pa.RecordBatch.from_arrays([none[f.name] if f.name in none else pa.array(rows[f.name], f.type) for f in schema], schema=schema)
                yield pa.RecordBatch.from_pylist(list(spill(aligned, aligner.size_a, aligner.size_b, block)), schema)
                block, begin = block + 1, end

    ddl = f"{_ALIGNED}, {_RUN}, {_LINKS}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ddl)


@dataclass
class RunHeap:
    """Runs to be merged, shortest first. When there are many, the shortest
    become one, so what is held stays near the number of distinct pairs."""

    runs: list[tuple[int, int, np.ndarray, np.ndarray]] = field(default_factory=list)
    pushed: int = 0

    def push(self, pairs: np.ndarray, counts: np.ndarray) -> None:
        self.pushed += 1
        heapq.heappush(self.runs, (len(pairs), self.pushed, pairs, counts))
        if len(self.runs) > MERGE_RUNS:
            self.push(*self._merge(MERGE_RUNS))

    def _merge(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        runs = [heapq.heappop(self.runs) for _ in range(k)]
        return _sum_runs(np.concatenate([r[2] for r in runs]), np.concatenate([r[3] for r in runs]))

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        return self._merge(len(self.runs))

    def __len__(self) -> int:
        return sum(r[0] for r in self.runs)


def merge_runs(runs: DataFrame, *, whole: bool) -> DataFrame:
    """``runs`` merged by slice: with ``whole``, to a single run for each,
    else as far as the tasks that hold them can, without moving any."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, RunHeap] = {}

        def flush() -> pa.RecordBatch:
            rows = []
            for radix in sorted(heaps):
                pairs, totals = heaps.pop(radix).merged()
                rows.append({"radix": radix, "n_pairs": len(pairs), "pairs": pack(np.diff(pairs, prepend=0)), "totals": pack(totals)})
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for i in range(batch.num_rows):
                radix, n, pairs, totals = (column[i].as_py() for column in batch.columns)
                if (whole and heaps and radix not in heaps) or (not whole and sum(map(len, heaps.values())) > TASK_PAIRS):
                    yield flush()
                heaps.setdefault(radix, RunHeap()).push(unpack(pairs, n).cumsum(), unpack(totals, n))
        yield flush()

    schema = to_arrow_schema(StructType.fromDDL(_RUN))
    runs = runs.select("radix", "n_pairs", "pairs", "totals")
    return (runs.repartition("radix").sortWithinPartitions("radix") if whole else runs).mapInArrow(merge, _RUN)


def value_links(runs: DataFrame, counts: DataFrame, size_a: int) -> DataFrame:
    """block, nth, n_best and count_sum: what the links of each document in
    each run are worth. ``counts`` has one merged run for each slice."""

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worth = best = np.empty(0, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                n = row["n_pairs"]
                pairs = unpack(row["pairs"], n).cumsum()
                if row["docs"] is None:  # a slice's counts come before its runs
                    known, worth = pairs, unpack(row["totals"], n)
                    first = np.flatnonzero(np.diff(known // size_a, prepend=-1))
                    most = np.repeat(np.maximum.reduceat(worth, first), np.diff(first, append=n))
                    best = (worth == most).astype(np.int64)
                    continue
                at = np.searchsorted(known, pairs)
                sizes, gaps, times = (unpack(row[c], m) for c, m in (("sizes", n), ("docs", row["n_entries"]), ("times", row["n_entries"])))
                # Documents are written as gaps within each pair.
                sums = gaps.cumsum()
                begin = sizes.cumsum() - sizes
                doc = sums - np.repeat(sums[begin] - gaps[begin], sizes)
                out = np.zeros((2, int(doc.max()) + 1), np.int64)
                for total, each in zip(out, (best, worth), strict=True):
                    np.add.at(total, doc, times * np.repeat(each[at], sizes))
                nth = np.unique(doc)
                columns = [np.full(len(nth), row["block"]), nth.astype(np.int32), out[0][nth], out[1][nth]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "nth", "n_best", "count_sum"])

    sides = 1 + runs.select("block").distinct().count() // TASK_RUNS
    columns = ["radix", "side", "block", "n_pairs", "pairs", "totals", "n_entries", "sizes", "docs", "times"]
    runs = runs.withColumn("side", F.pmod(F.xxhash64("block"), F.lit(sides)).cast("int")).withColumn("totals", F.lit(None).cast("binary"))
    counts = counts.withColumn("side", F.explode(F.sequence(F.lit(0), F.lit(sides - 1))))
    both = runs.select(*columns).unionByName(counts, allowMissingColumns=True)
    dealt = both.repartition("radix", "side").sortWithinPartitions("radix", "side", F.col("block").asc_nulls_first())
    return dealt.mapInArrow(value, "block long, nth int, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, work_path: str, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair
    is the most frequent of its B id, ties included), count_sum (over links,
    how often the corpus links their pair) and groups_sha256.

    A is a byte-level vocabulary and gets a blank before the text; B is a
    sentencepiece model, which adds it. By default both are in the folder
    that TOKENIZER_DIR names. Strings of special tokens are ordinary text.
    Texts that are NULL or empty, or whose tokens don't give back the text,
    have no tokens. Repeated rows are documents of their own. Other columns
    aren't read.
    """
    path_a = path_a or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_A)
    path_b = path_b or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_B)
    aligned = write_table(align_documents(docs, path_a, path_b), f"{work_path}/aligned")
    runs = aligned.where("radix is not null")
    counts = write_table(merge_runs(merge_runs(runs, whole=False), whole=True), f"{work_path}/counts")
    values = value_links(runs, counts, max(byte_level_tokens(path_a)) + 1)
    values = values.groupBy("block", "nth").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = aligned.where("radix is null").join(values, ["block", "nth"], "left")
    worth = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *worth, "groups_sha256")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two tokenizers align on each document."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), run_dir(spark, "aligned_tokenizers"))
