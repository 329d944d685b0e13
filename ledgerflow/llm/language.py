"""Language identification by prediction by partial matching.

One context tree per language predicts a text's next byte from up to
``max_order`` bytes before it. A context that has not seen the byte escapes
to the next shorter one, which then excludes what the longer one has seen;
below the empty context all bytes are alike. The counts are frozen after
training, so the code length in bits of each byte after each context is a
table, and a text's code length is a sum of table entries. The language
whose tree codes the text in the fewest bits is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import text_blocks
from ledgerflow.sources.tables import read_table

UNDETERMINED = "und"

# Symbols: 0 for ASCII bytes that are no letters, A-Z as a-z, others as they are.
_SYMBOL = np.arange(256)
_SYMBOL[:128] = 0
_SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOL[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
_SYMBOL = _SYMBOL.astype(np.int32)
_SYMBOLS = 155


@dataclass
class ContextTrees:
    """Frozen trees of all languages over shared nodes.

    ``child[node * symbols + s]`` is the node whose context has one more
    symbol, s, before; nodes from ``len(bits) / symbols`` on are ends that
    lead to themselves. ``bits[node * symbols + s]`` has each language's
    code length of s after that context.
    """

    languages: list[str]
    max_order: int
    child: np.ndarray
    bits: np.ndarray


def _before(symbols: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """The symbol k places before each one; 0 before a document's begin."""
    out = np.zeros_like(symbols)
    out[k:] = symbols[:-k]
    for i in range(k):
        at = offsets[:-1] + i
        out[at[at < offsets[1:]]] = 0
    return out


def train(samples: list[tuple[str, bytes]], max_order: int = 4, min_count: int = 150) -> ContextTrees:
    """Trees from (language, text) pairs; contexts seen fewer than
    ``min_count`` times in all languages together are left out."""
    languages = sorted({lang for lang, _ in samples})
    offsets = np.cumsum([0, *(len(text) for _, text in samples)])
    symbols = _SYMBOL[np.frombuffer(b"".join(text for _, text in samples), np.uint8)]
    language = np.repeat([languages.index(lang) for lang, _ in samples], np.diff(offsets))
    width = len(languages) * _SYMBOLS

    node = np.zeros(len(symbols), np.int64)  # each place's longest context so far
    place = np.arange(len(symbols))
    parent, edges, counts = [np.array([-1])], [], []
    nodes = 1
    for order in range(max_order + 1):
        if order:
            key = node[place] * _SYMBOLS + _before(symbols, offsets, order)[place]
            found, which, seen = np.unique(key, return_inverse=True, return_counts=True)
            kept = seen >= min_count
            ids = np.where(kept, nodes + np.cumsum(kept) - 1, -1)
            edges.append((found[kept], ids[kept]))
            parent.append(found[kept] // _SYMBOLS)
            place, which = place[kept[which]], which[kept[which]]
            node[place] = ids[which]
        first, nodes = (nodes, nodes + int(kept.sum())) if order else (0, 1)
        at = (node[place] - first) * width + language[place] * _SYMBOLS + symbols[place]
        counts.append(np.bincount(at, minlength=(nodes - first) * width).reshape(-1, len(languages), _SYMBOLS))
    parent, count = np.concatenate(parent), np.concatenate(counts).astype(np.float64)

    # after[n]: probabilities in n; escaped[n]: those below n, without what n has seen.
    after, escaped = np.empty_like(count), np.empty_like(count)
    escaped[0] = 1 / np.maximum(1, 256 - (count[0] > 0).sum(-1, keepdims=True))
    begin = 0
    for level in counts:
        ids = np.arange(begin, begin + len(level))
        begin += len(level)
        seen = count[ids] > 0
        if ids[0]:
            up = parent[ids]
            left = np.where(seen, 0, count[up])
            total, kinds = left.sum(-1, keepdims=True), (left > 0).sum(-1, keepdims=True)
            escape = np.where(kinds > 0, kinds / np.maximum(1, total + kinds), 1)
            escaped[ids] = np.where(left > 0, left / np.maximum(1, total + kinds), escape * escaped[up])
        total, kinds = count[ids].sum(-1, keepdims=True), seen.sum(-1, keepdims=True)
        escape = np.where(kinds > 0, kinds / np.maximum(1, total + kinds), 1)
        after[ids] = np.where(seen, count[ids] / np.maximum(1, total + kinds), escape * escaped[ids])
    child = np.repeat(np.arange(2 * nodes, dtype=np.int32), _SYMBOLS)
    child[: nodes * _SYMBOLS] += nodes
    for keys, ids in edges:
        child[keys] = ids
    bits = -np.log2(after).transpose(0, 2, 1).reshape(nodes * _SYMBOLS, len(languages))
    return ContextTrees(languages, max_order, child, np.ascontiguousarray(bits, np.float32))


def code_lengths(trees: ContextTrees, texts: pa.Array) -> np.ndarray:
    """Bits that each language's tree takes for each text."""
    out = np.zeros((len(texts), len(trees.languages)))
    table = len(trees.bits)
    for block in text_blocks(texts):
        symbols = _SYMBOL[block.data]
        node = np.zeros(len(symbols), np.int32)
        for k in range(1, trees.max_order + 1):
            node = trees.child[node * _SYMBOLS + _before(symbols, block.offsets, k)]
        at = node * _SYMBOLS + symbols
        at -= np.where(at >= table, np.int32(table), np.int32(0))
        filled = np.flatnonzero(np.diff(block.offsets))
        if len(filled):
            out[block.first + filled] = np.add.reduceat(trees.bits[at], block.offsets[filled], axis=0, dtype=np.float64)
    return out


def training_sample(labelled: DataFrame, per_language: int, max_bytes: int) -> list[tuple[str, bytes]]:
    """Up to about ``per_language`` texts of each language, whole, none over
    ``max_bytes``, picked by a hash of doc_id and text, so that copies of a
    text are picked one by one. Collected: its size is at most about
    languages x per_language x max_bytes."""
    usable = labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") <= max_bytes))
    rows = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not rows:
        return []
    # The hash decides, not a sort, so no language's texts meet in one task.
    share = F.lit(0.0)
    for lang, count in rows.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / count)).otherwise(share)
    picked = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000
    return [(r["lang"], r["text"].encode()) for r in usable.where(picked).select("lang", "text").collect()]


def identify(docs: DataFrame, trees: ContextTrees | None, *keep: Column) -> DataFrame:
    """``keep`` of each document with ``lang_pred`` and ``score``.

    The score is the predicted language's share of the probabilities that the
    trees give the text. Texts that are NULL or without a letter, and all
    texts when there are no trees, are ``und`` with score 0. Ties go to the
    first language by name.
    """
    rows = docs.select(*keep, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("_text"))
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            known = np.asarray(texts.is_valid()) & bool(trees)
            if trees:
                bits = code_lengths(trees, texts)
                best = bits.argmin(1)
                score = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
            names = pa.array(trees.languages if trees else [UNDETERMINED])
            named = names.take(pa.array(best, mask=~known)).fill_null(UNDETERMINED)
            columns = [*batch.columns[:-1], named, pa.array(np.where(known, score, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(predict, schema)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    sample = training_sample(docs.where(~held_out), per_language=250, max_bytes=1 << 15)
    return identify(docs, train(sample) if sample else None, F.col("doc_id"), held_out.alias("held_out"))
