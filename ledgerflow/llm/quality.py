"""Text quality: random-indexing word vectors and a two-layer network.

Every token has a fixed random vector of few non-zero values. A token's
word vector is the sum of the random vectors of the tokens next to it in the
training texts, at unit length: tokens used alike get similar vectors. A
document is the mean of its tokens' word vectors, and a small numpy network
turns that into a probability, calibrated by a temperature fitted on texts
that the network was not trained on.

Each word counts twice: as itself, if it is common enough in the training
texts to have a vector, and as its shape (letter cases, digits, symbols, and
whether it repeats the word before), which every word has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.samples import labelled_texts
from ledgerflow.llm.words import find_words, text_blocks
from ledgerflow.sources.tables import read_table

DIMENSIONS = 48
_NON_ZERO = 6
_AT_ONCE = 128  # documents whose word counts are a matrix at a time
SHAPES = 3 * 2 * 2 * 4 * 2

# A byte's place in a 64-bit count of four kinds: upper case, lower case, digits, symbols.
_KIND = np.zeros(256, np.uint64)
for _byte in range(256):
    _char = chr(_byte)
    _lane = 0 if _byte < 128 and _char.isupper() else 16 if _byte >= 128 or _char.islower() else 32 if _char.isdigit() else 48
    _KIND[_byte] = 1 << _lane


@dataclass
class QualityModel:
    """``vocabulary`` has ascending word hashes; ``vectors`` those words'
    vectors, ``shapes`` those of the shapes."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    shapes: np.ndarray
    layers: list[np.ndarray]
    temperature: float


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row of a block, where its documents' words begin, and each
    word's hash and shape."""
    for block in text_blocks(texts):
        words = find_words(block)
        sums = np.zeros(len(block.data) + 1, np.uint64)
        np.cumsum(_KIND[block.data], out=sums[1:])
        kinds = sums[words.end] - sums[words.start]
        upper, lower, digits, symbols = ((kinds >> np.uint64(16 * i)).astype(np.int64) & 0xFFFF for i in range(4))
        again = np.zeros(len(words.hash), np.int64)
        again[1:] = words.hash[1:] == words.hash[:-1]
        again[words.doc[:-1][np.diff(words.doc) > 0]] = 0
        shape = np.minimum(upper, 2) * 2 + (lower > 0)
        shape = ((shape * 2 + (digits > 0)) * 4 + np.minimum(symbols, 3)) * 2 + again
        yield block.first, words.doc, words.hash, shape


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x**2).sum(-1, keepdims=True)), 1e-9)


def word_vectors(texts: pa.Array, *, min_count: int = 20, max_words: int = 4096, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary (ascending hashes) and vectors of words and shapes."""
    _, docs, hashes, shapes = zip(*_tokens(texts), strict=True)
    starts = np.concatenate([d[:-1] + before for d, before in zip(docs, np.cumsum([0, *map(len, hashes)]), strict=False)])
    words, shape = np.concatenate(hashes), np.concatenate(shapes)
    kinds, which, seen = np.unique(words, return_inverse=True, return_counts=True)
    common = np.sort(np.argsort(-seen, kind="stable")[: min(max_words, np.count_nonzero(seen >= min_count))])
    place = np.full(len(kinds), -1)
    place[common] = SHAPES + np.arange(len(common))
    word = place[which]

    random = np.random.default_rng(seed)
    index = np.zeros((SHAPES + len(common), DIMENSIONS), np.float32)
    at = random.permuted(np.tile(np.arange(DIMENSIONS), (len(index), 1)), axis=1)[:, :_NON_ZERO]
    np.put_along_axis(index, at, random.choice(np.float32([-1, 1]), at.shape), 1)
    # What stands next to what, counted once for each pair of tokens.
    inside = np.ones(len(word), bool)
    inside[starts[starts < len(word)]] = False
    right = np.flatnonzero(inside)
    sums = np.zeros_like(index)
    for a in (word, shape):
        for b in (word, shape):
            for of, near in ((a[right], b[right - 1]), (a[right - 1], b[right])):
                both = (of >= 0) & (near >= 0)
                pairs, times = np.unique(of[both] * len(index) + near[both], return_counts=True)
                np.add.at(sums, pairs // len(index), index[pairs % len(index)] * np.log1p(times)[:, None].astype(np.float32))
    # A shape's vector also holds its own random vector, so that no two shapes are alike.
    vectors = _unit(sums) + np.concatenate([index[:SHAPES], 0 * index[SHAPES:]]) / np.sqrt(_NON_ZERO)
    return kinds[common], _unit(vectors[SHAPES:]), _unit(vectors[:SHAPES])


def document_vectors(texts: pa.Array, vocabulary: np.ndarray, vectors: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """The mean word vector, the mean shape vector and the logarithm of the
    word count of each text; zeros for a text without words."""
    out = np.zeros((len(texts), 2 * DIMENSIONS + 1), np.float32)
    maybe = np.zeros(1 << 20, bool)
    maybe[vocabulary >> np.uint64(44)] = True
    for first, doc, hashes, shape in _tokens(texts):
        n = np.diff(doc)
        row = np.repeat(np.arange(len(n)), n)
        counts = np.bincount(row * SHAPES + shape, minlength=len(n) * SHAPES).reshape(-1, SHAPES)
        here = slice(first, first + len(n))
        scale = 1 / np.maximum(n, 1)[:, None]
        out[here, DIMENSIONS:-1] = counts @ shapes * scale
        out[here, -1] = np.log1p(n) / 10
        some = np.flatnonzero(maybe[hashes >> np.uint64(44)])
        if len(some):
            at = np.minimum(np.searchsorted(vocabulary, hashes[some]), len(vocabulary) - 1)
            hit = vocabulary[at] == hashes[some]
            at, row = at[hit], row[some[hit]]
            size, bounds = len(vocabulary), np.searchsorted(row, np.arange(0, len(n) + _AT_ONCE, _AT_ONCE))
            for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                docs = min(_AT_ONCE, len(n) - i * _AT_ONCE)
                held = np.bincount((row[lo:hi] - i * _AT_ONCE) * size + at[lo:hi], minlength=docs * size)
                begin = first + i * _AT_ONCE
                out[begin : begin + docs, :DIMENSIONS] = held.reshape(docs, size).astype(np.float32) @ vectors
            out[here, :DIMENSIONS] *= scale
    return out


def _logit(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def fit(texts: pa.Array, good: np.ndarray, *, hidden: int = 24, steps: int = 1500, seed: int = 7) -> QualityModel | None:
    """A model of P(good), or None where all texts have the same label.
    Every fifth text sets the temperature instead of the weights."""
    if good.all() or not good.any():
        return None
    parts = word_vectors(texts)
    x, y = document_vectors(texts, *parts), good.astype(np.float64)
    random = np.random.default_rng(seed)
    aside = random.permutation(len(x)) % 5 == 0
    if len(set(good[~aside])) < 2:
        aside[:] = False
    width = x.shape[1]
    layers = [random.normal(0, width**-0.5, (width, hidden)) * 3, np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    means, squares = [0 * v for v in layers], [0 * v for v in layers]
    a, b = x[~aside].astype(np.float64), y[~aside]
    for step in range(1, steps + 1):  # Adam on the log loss
        h, z = _logit(layers, a)
        d = (0.5 * (1 + np.tanh(z / 2)) - b) / len(b)
        back = np.outer(d, layers[2]) * (1 - h**2)
        gradient = [a.T @ back + 1e-4 * layers[0], back.sum(0), h.T @ d + 1e-4 * layers[2], d.sum(keepdims=True)]
        for i, g in enumerate(gradient):
            means[i], squares[i] = 0.9 * means[i] + 0.1 * g, 0.99 * squares[i] + 0.01 * g**2
            layers[i] = layers[i] - 0.01 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    held = aside if aside.any() else ~aside
    _, z = _logit(layers, x[held])
    choices = np.geomspace(0.25, 16, 61)
    loss = [np.logaddexp(0, -z / t * (2 * y[held] - 1)).mean() for t in choices]
    return QualityModel(*parts, layers, float(choices[int(np.argmin(loss))]))


def probabilities(model: QualityModel, texts: pa.Array) -> np.ndarray:
    x = document_vectors(texts, model.vocabulary, model.vectors, model.shapes)
    return 0.5 * (1 + np.tanh(_logit(model.layers, x)[1] / model.temperature / 2))


def score_quality(docs: DataFrame, model: QualityModel | None, *keep: Column, threshold: float = 0.3) -> DataFrame:
    """``keep`` of each document with ``score``, the probability of good
    quality, and ``predicted``: 1 if it is ``threshold`` or more.

    NULL and empty texts get the score of a text without words; all texts
    get 0.5 when there is no model.
    """
    rows = docs.select(*keep, F.col("text").alias("_text"))
    schema = rows.drop("_text").schema.add("score", "double").add("predicted", "integer")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            p = probabilities(model, texts) if model else np.full(len(texts), 0.5)
            added = [pa.array(p), pa.array((p >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], schema.names)

    return rows.mapInArrow(score, schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    sample = labelled_texts(docs, labels.where(~held_out), "quality")
    model = fit(sample["text"].combine_chunks(), np.asarray(sample["label"]) == 1) if len(sample) else None
    return score_quality(docs, model, F.col("doc_id"), held_out.alias("held_out"))
