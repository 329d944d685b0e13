"""Toxicity as a severity grade, by cumulative-link ordinal regression.

Grades 0 (clean) to K are cut from one latent score: a sparse weighted sum
over the words, and beginnings of words, that a text holds. P(grade >= k) = logistic(score - cut_k)
with the same weights for every k and ascending cuts. The expected severity
is the sum of these probabilities over k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.samples import labelled_texts
from ledgerflow.llm.words import SYMBOLS, find_words, text_blocks
from ledgerflow.sources.tables import read_table

#: Severity grades of texts labelled toxic: light, marked, severe.
TOXIC_GRADES = 3


@dataclass
class SeverityModel:
    """``words``: ascending hashes of the words and beginnings with a weight."""

    words: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


#: Bytes of the word beginnings that are features beside the whole words.
BEGINNINGS = (5, 6, 7)
#: A feature's value grows with its share of a text's words up to this share.
FULL_SHARE = 0.02


def _features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, feature and value (0 to 1) for the features of some texts at a
    time: the words and their beginnings, by hash. ``wanted`` (ascending)
    keeps the others out, and features are then places in it."""
    if wanted is not None:
        maybe = np.zeros(1 << 16, bool)  # by a hash's first bits: is there such a feature?
        maybe[wanted >> np.uint64(48)] = True
    for block in text_blocks(texts):
        words = find_words(block, SYMBOLS)
        n = np.diff(words.doc)
        row = np.repeat(np.arange(len(n)), n)
        rows, keys = [], []
        for length in (None, *BEGINNINGS):
            longer = slice(None) if length is None else np.flatnonzero(words.end - words.start > length)
            start = words.start[longer]
            key = words.hash if length is None else ~words.hash_spans(start, start + length)
            at = row[longer]
            if wanted is not None:
                some = np.flatnonzero(maybe[key >> np.uint64(48)])
                place = np.minimum(np.searchsorted(wanted, key[some]), len(wanted) - 1)
                hit = wanted[place] == key[some]
                at, key = at[some[hit]], place[hit].astype(np.uint64)
            rows.append(at)
            keys.append(key)
        at, key = np.concatenate(rows), np.concatenate(keys)
        order = np.lexsort((key, at))
        at, key = at[order], key[order]
        first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (key[1:] != key[:-1])])) if len(at) else order
        count = np.diff(np.append(first, len(at)))
        at = at[first]
        yield block.first + at, key[first], np.minimum(1, count / (FULL_SHARE * n[at]))


def _telling(rows: np.ndarray, keys: np.ndarray, values: np.ndarray, toxic: np.ndarray, least_z: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features, each entry's place among them, and how clearly each
    one's mean is higher (or, below 0, lower) in toxic texts: z, or 0 where
    it is under ``least_z`` or the feature is in fewer than 3 texts."""
    kinds, which, seen = np.unique(keys, return_inverse=True, return_counts=True)
    bad, all_ = np.bincount(which, values * toxic[rows], len(kinds)), np.bincount(which, values, len(kinds))
    square = np.bincount(which, values**2, len(kinds)) / len(toxic)
    spread = np.sqrt(np.maximum(square - (all_ / len(toxic)) ** 2, 1e-12) * (1 / toxic.sum() + 1 / (~toxic).sum()))
    z = (bad / toxic.sum() - (all_ - bad) / (~toxic).sum()) / spread
    return kinds, which, np.where((np.abs(z) >= least_z) & (seen >= 3), z, 0)


def severity_grades(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Grades for texts that are only labelled toxic or not: a toxic one has
    grade 1, 2 or 3 by the third it falls in when toxic texts are ordered by
    how much they hold of what is clearly commoner in toxic ones."""
    grades = np.zeros(len(texts), np.int64)
    if not toxic.any() or toxic.all():
        return grades + toxic
    rows, keys, values = (np.concatenate(x) for x in zip(*_features(texts), strict=True))
    _, which, z = _telling(rows, keys, values, toxic, 5)
    held = np.bincount(rows, values * (z > 0)[which], len(texts))
    order = np.flatnonzero(toxic)[np.argsort(held[toxic], kind="stable")]
    grades[order] = 1 + np.arange(len(order)) * TOXIC_GRADES // len(order)
    return grades


def fit(texts: pa.Array, grades: np.ndarray, *, max_features: int = 4096, steps: int = 400) -> SeverityModel | None:
    """A model of ``grades`` (0 to K), or None where no text or every text
    has grade 0. Features are those that differ clearly between grade 0 and
    the rest, the ``max_features`` clearest at most."""
    top, toxic = int(grades.max(initial=0)), grades > 0
    if not toxic.any() or toxic.all():
        return None
    rows, keys, values = (np.concatenate(x) for x in zip(*_features(texts), strict=True))
    kinds, which, z = _telling(rows, keys, values, toxic, 5)
    kept = np.sort(np.argsort(-np.abs(z), kind="stable")[: min(max_features, np.count_nonzero(z))])
    column = np.full(len(kinds), -1)
    column[kept] = np.arange(len(kept))
    column = column[which]
    row, value, column = rows[column >= 0], values[column >= 0], column[column >= 0]

    # Gradient ascent with momentum; cuts stay ascending as a first cut and gaps.
    weights, cut, gaps = np.zeros(len(kept)), 0.0, np.zeros(top - 1)
    speed = [np.zeros(len(kept)), 0.0, np.zeros(top - 1)]
    balance = np.where(toxic, len(texts) / (2 * toxic.sum()), len(texts) / (2 * (~toxic).sum()))[:, None]
    for _ in range(steps):
        score = np.bincount(row, value * weights[column], len(texts))
        cuts = cut + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        p = _sigmoid(score[:, None] - cuts)
        # d log P(grade) / d (score - cut_k): only the two cuts around the grade count.
        inner = np.concatenate([np.ones((len(p), 1)), p, np.zeros((len(p), 1))], 1)
        own = np.maximum(np.take_along_axis(inner, grades[:, None], 1) - np.take_along_axis(inner, grades[:, None] + 1, 1), 1e-9)
        slope = p * (1 - p) / own * balance
        at = np.arange(1, top + 1)
        slope = np.where(at == grades[:, None], slope, np.where(at == grades[:, None] + 1, -slope, 0.0))
        by_cut = slope.sum(0) / len(texts)
        gradient = [
            np.bincount(column, value * slope.sum(1)[row], len(kept)) / len(texts) - 1e-4 * weights,
            -by_cut.sum(),
            -np.array([by_cut[k:].sum() for k in range(1, top)]) * np.exp(gaps),
        ]
        speed = [0.9 * s + rate * g for s, g, rate in zip(speed, gradient, (2.0, 2.0, 0.2), strict=True)]
        weights, cut, gaps = weights + speed[0], cut + speed[1], np.clip(gaps + speed[2], -4, 3)
    return SeverityModel(kinds[kept], weights, cut + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]))


def exceedance(model: SeverityModel, texts: pa.Array) -> np.ndarray:
    """P(grade >= k) of each text, a column for each k from 1."""
    score = np.zeros(len(texts))
    if len(model.words):
        for rows, places, values in _features(texts, model.words):
            score += np.bincount(rows, values * model.weights[places.astype(np.int64)], len(texts))
    return _sigmoid(score[:, None] - model.cuts)


def grade_texts(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """``docs`` with ``severity`` (expected grade), ``grade`` (the highest k
    with P(grade >= k) of a half or more) and ``toxic`` (P(grade >= 1)).

    NULL and empty texts score as a text with none of the model's words;
    without a model, all scores are 0. Columns of these names are replaced.
    """
    kept = docs.drop("severity", "grade", "toxic")
    schema = StructType([*kept.schema.fields]).add("severity", "double").add("grade", "integer").add("toxic", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            p = exceedance(model, texts) if model else np.zeros((len(texts), 1))
            added = [pa.array(p.sum(1)), pa.array((p >= 0.5).sum(1).astype(np.int32)), pa.array(p[:, 0].copy())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    return kept.mapInArrow(score, schema)


def severity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel | None:
    """A model fitted on a bounded sample of the labelled documents."""
    sample = labelled_texts(docs, labels, "toxic")
    if not len(sample):
        return None
    texts = sample["text"].combine_chunks()
    return fit(texts, severity_grades(texts, np.asarray(sample["label"]) == 1))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected severity and grade."""
    docs = read_table(spark, data_dir, "documents")
    model = severity_model(docs, read_table(spark, data_dir, "labels"))
    return grade_texts(docs.select("doc_id", "text"), model).drop("text")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are likelier clean than toxic, with all their
    columns, also those named like a score."""
    own = {c: f"_own_{c}" for c in ("severity", "grade", "toxic") if c in docs.columns}
    clean = grade_texts(docs.withColumnsRenamed(own), severity_model(docs, labels)).where(F.col("grade") == 0)
    return clean.drop("severity", "grade", "toxic").withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)
