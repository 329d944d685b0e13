"""Removal of passages that documents share.

Texts are cut into chunks of a few words where a gear rolling hash of the
bytes before a word says so. Such cuts depend on the text around them alone,
so a passage is cut alike wherever it stands and an insertion moves no cut
but its own. Neighbouring chunks are taken together in windows that are long
enough to count, and these are compared by digest across all documents: what
an earlier document's windows cover is removed. Single chunks say little, as
common phrases of many documents add up to text that none of them holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.links import key_filter, may_hold, shared_keys
from ledgerflow.llm.words import Texts, find_words, mix, text_blocks
from ledgerflow.sources.tables import read_table
from ledgerflow.workspace import run_dir

#: One word in so many begins a chunk.
CHUNK_WORDS = 4
#: A chunk is cut again after so many words without a cut, as in a word repeated on and on.
MOST_CHUNK_WORDS = 16
#: Shorter runs stay. The ends of a shared passage are in chunks with other
#: text, so this is half of the 50 words from which passages count.
LEAST_WORDS = 25

# A random odd multiplier for a chunk's place in a window, and its inverse.
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)

_GEAR = np.random.default_rng(20160622).integers(0, 2**32, 256, np.uint32)


def chunk_texts(block: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each chunk of a block begins and how many words it has, its
    digest, and where each document's chunks begin. Chunks begin at words;
    text without words is in no chunk."""
    words = find_words(block, fold=False)
    rolling = _GEAR[block.data]
    for step in (1, 2, 4, 8):  # the sum of _GEAR[byte i back] << i over 16 bytes
        rolling[step:] += rolling[:-step] << np.uint32(step)
    cut = np.zeros(len(words.start), bool)
    inner = words.start > 0
    cut[inner] = (rolling[words.start[inner] - 1] >> np.uint32(16)) % CHUNK_WORDS == 0
    firsts = words.doc[:-1]
    cut[firsts[firsts < words.doc[1:]]] = True
    first = np.flatnonzero(cut)
    into = np.arange(len(cut)) - np.repeat(first, np.diff(np.append(first, len(cut))))
    first = np.flatnonzero(into % MOST_CHUNK_WORDS == 0)
    docs = np.searchsorted(first, words.doc)
    last = np.append(first[1:], len(cut)) - 1
    digest = words.hash_spans(words.start[first], words.end[last]).view(np.int64) if len(first) else np.empty(0, np.int64)
    return words.start[first], last - first + 1, digest, docs


def chunk_windows(words: np.ndarray, digest: np.ndarray, docs: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First chunk, end and digest of the windows of each document's chunks.

    For each chunk there is the shortest window of ``least_words`` or more
    that begins with it and the shortest that ends with it, so the windows
    inside a run of chunks of that length cover it wholly.
    """
    n = len(words)
    before = np.concatenate([[0], np.cumsum(words)])
    doc = np.repeat(np.arange(len(docs) - 1), np.diff(docs))
    ends = np.searchsorted(before, before[:-1] + least_words)
    begins = np.searchsorted(before, before[1:] - least_words, "right") - 1
    forward = np.flatnonzero(ends <= docs[doc + 1])
    backward = np.flatnonzero(begins >= docs[doc])
    backward = backward[ends[begins[backward]] != backward + 1]  # the others are there already
    begin, end = np.concatenate([forward, begins[backward]]), np.concatenate([ends[forward], backward + 1])
    power, inverse = (np.multiply.accumulate(np.full(n, base, np.uint64)) for base in (_BASE, _UNBASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digest.view(np.uint64) * power)])
    return begin, end, mix((sums[end] - sums[begin]) * inverse[begin]).view(np.int64)


def _window_pairs(docs: DataFrame, least_words: int, bits: np.ndarray | None = None) -> DataFrame:
    """The distinct windows of each document: key (digest), value (doc_id).
    With ``bits``, those that pass this key filter."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for block in text_blocks(batch.column(1)):
                _, words, digest, docs = chunk_texts(block)
                begin, _, key = chunk_windows(words, digest, docs, least_words)
                own = ids[block.first + np.searchsorted(docs, begin, "right") - 1]
                if shared.value is not None:
                    kept = may_hold(shared.value, key)
                    key, own = key[kept], own[kept]
                order = np.lexsort((own, key))
                key, own = key[order], own[order]
                new = np.ones(len(own), bool)
                new[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(key[new]), pa.array(own[new])], ["key", "value"])

    return docs.select("_id", "text").mapInArrow(pairs, "key long, value long")


def repeated_runs(block: Texts, repeated: dict[int, np.ndarray], least_words: int) -> dict[int, list[tuple[int, int]]]:
    """For each document of a block with repeated windows (digests): the
    byte ranges that these cover."""
    starts, words, digest, docs = chunk_texts(block)
    begin, end, key = chunk_windows(words, digest, docs, least_words)
    order = np.argsort(begin, kind="stable")
    begin, end, key = begin[order], end[order], key[order]
    bounds = np.searchsorted(begin, docs)
    found: dict[int, list[tuple[int, int]]] = {}
    for doc, held in repeated.items():
        own = slice(bounds[doc], bounds[doc + 1])
        same = np.isin(key[own], held)
        n = docs[doc + 1] - docs[doc]
        opened = np.bincount(begin[own][same] - docs[doc], minlength=n + 1)
        closed = np.bincount(end[own][same] - docs[doc], minlength=n + 1)
        covered = (np.cumsum(opened - closed)[:n] > 0).astype(np.int8)
        turns = np.flatnonzero(np.diff(covered, prepend=0, append=0))
        edges = np.append(starts[docs[doc] : docs[doc + 1]], block.offsets[doc + 1])
        runs = [(int(edges[a]), int(edges[b])) for a, b in turns.reshape(-1, 2)]
        if runs:
            found[doc] = runs
    return found


def remove_repeats(docs: DataFrame, work_path: str, *, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the passages that a document
    with a smaller doc_id has too, and ``removed_chars``, their length.
    A passage is ``least_words`` or more that stand together in both.

    Only whole runs of chunks go, so a few words of a shared passage may stay
    at either end. Rows with the same doc_id (or none) count as one document,
    and what repeats within a document stays. NULL texts stay NULL. No row is
    dropped; a column named removed_chars is replaced.
    """
    docs = docs.drop("removed_chars").withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    shared = shared_keys(_window_pairs(docs, least_words), f"{work_path}/shared")
    later = _window_pairs(docs, least_words, key_filter(shared)).join(shared, "key").where(F.col("value") != F.col("first"))
    lists = later.groupBy(F.col("value").alias("_id")).agg(F.collect_list("key").alias("_repeated"))
    joined = docs.join(lists, "_id", "left").drop("_id")
    schema = docs.drop("_id").schema.add("removed_chars", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts, lists = batch.column(at), batch.column(batch.num_columns - 1)
            removed = np.zeros(len(texts), np.int64)
            changed: dict[int, str] = {}
            held = np.flatnonzero(np.asarray(lists.is_valid()))
            for block in text_blocks(texts) if len(held) else ():
                own = held[(held >= block.first) & (held < block.first + len(block))] - block.first
                repeated = {int(i): np.asarray(lists[int(i) + block.first].values) for i in own}
                for doc, runs in repeated_runs(block, repeated, least_words).items() if repeated else ():
                    begin, end = block.offsets[doc], block.offsets[doc + 1]
                    edges = [begin, *(x for run in runs for x in run), end]
                    kept = b"".join(block.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
                    row = block.first + doc
                    changed[row] = kept
                    removed[row] = len(block.data[begin:end].tobytes().decode()) - len(kept)
            if changed:
                texts = pa.array([changed.get(i, text) for i, text in enumerate(texts.to_pylist())], texts.type)
            columns = batch.columns[:-1]
            columns[at] = texts
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], schema.names)

    return joined.mapInArrow(cut, schema)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages of earlier documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, run_dir(spark, "repeats"))
