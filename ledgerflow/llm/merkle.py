"""Merkle fingerprints of documents.

A document is a tree: sections (up to a blank line, or 16 paragraphs),
paragraphs (lines), and in each paragraph runs of words that get longer
towards its end. Every node's digest covers its children's, so equal roots
mean equal texts, and where two trees differ the branches lead to the edit.

A fingerprint is one line of text, ``root:shape:leaves``: the root's digest,
the number of leaves of each paragraph (``,`` between paragraphs, ``;``
between sections) and four characters of each leaf's digest.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator, Mapping
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.words import find_words, text_blocks

SECTION_PARAGRAPHS = 16
_ROWS = 500
_ROOT = 16  # bytes of a node's digest

# A paragraph's leaves begin at its words 0, 1, 2, 3, 4, 6, 8, 12, 16, 24, ...
_BEGINS = sorted({b << k for k in range(40) for b in (2, 3)} | {0, 1})
_SPANS = np.diff(_BEGINS).astype(np.float64)


def _digest(data: bytes | memoryview) -> bytes:
    return blake2b(data, digest_size=_ROOT).digest()


def _leaf_begins(data: np.ndarray, offsets: np.ndarray, word_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a block's leaves begin, and which of them begin a paragraph.
    Every byte is in a leaf."""
    lines = np.flatnonzero(data == 0x0A) + 1
    paragraphs = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], lines[lines < len(data)]]))
    of = np.searchsorted(paragraphs, word_start, "right") - 1
    before = np.searchsorted(word_start, paragraphs)
    nth = np.arange(len(word_start)) - before[of]
    cuts = word_start[np.isin(nth, _BEGINS[1:])]
    begins = np.union1d(paragraphs, cuts)
    return begins, np.isin(begins, paragraphs)


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; NULL counts as empty."""
    out: list[str] = []
    for block in text_blocks(texts):
        begins, opens = _leaf_begins(block.data, block.offsets, find_words(block).start)
        data = memoryview(block.data)
        edges = [*begins.tolist(), len(data)]
        leaves = [_digest(data[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        paragraphs = [*np.flatnonzero(opens).tolist(), len(leaves)]
        blank = [edges[a + 1] - edges[a] == 1 and data[edges[a]] == 0x0A for a in paragraphs[:-1]]
        bounds = np.searchsorted(begins[opens], block.offsets).tolist()
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            sections, shape, held, counts = [], [], [], []
            for p in range(first, last):
                own = leaves[paragraphs[p] : paragraphs[p + 1]]
                held.append(_digest(b"".join(own)))
                counts.append(str(len(own)))
                if blank[p] or len(held) == SECTION_PARAGRAPHS or p == last - 1:
                    sections.append(_digest(b"".join(held)))
                    shape.append(",".join(counts))
                    held, counts = [], []
            marks = b"".join([leaf[:3] for leaf in leaves[paragraphs[first] : paragraphs[last]]])
            out.append(f"{_digest(b''.join(sections)).hex()}:{';'.join(shape)}:{b64encode(marks).decode()}")
    return out


def _leaves(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Marks and sizes, in words, of a fingerprint's leaves."""
    _, shape, marks = fingerprint.split(":")
    counts = np.array(shape.replace(";", ",").split(",") if shape else [], np.int64)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.frombuffer(marks.encode(), "<u4"), _SPANS[nth]


def likeness(a: str, b: str) -> float:
    """The share of the larger text that lies in leaves both have: 1 for
    equal roots, 0 when no leaf is shared."""
    if a[: 2 * _ROOT] == b[: 2 * _ROOT]:
        return 1.0
    (marks_a, size_a), (marks_b, size_b) = _leaves(a), _leaves(b)
    shared = min(size_a[np.isin(marks_a, marks_b)].sum(), size_b[np.isin(marks_b, marks_a)].sum())
    return float(shared / max(size_a.sum(), size_b.sum(), 1.0))


def differing_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """Section and paragraph (from 0) of a's paragraphs that b has not."""

    def paragraphs(fingerprint: str) -> Iterator[tuple[int, int, str]]:
        _, shape, marks = fingerprint.split(":")
        at = 0
        for s, section in enumerate(shape.split(";") if shape else []):
            for p, count in enumerate(section.split(",")):
                yield s, p, marks[at : at + 4 * int(count)]
                at += 4 * int(count)

    if a[: 2 * _ROOT] == b[: 2 * _ROOT]:
        return []
    there = {marks for _, _, marks in paragraphs(b)}
    return [(s, p) for s, p, marks in paragraphs(a) if marks not in there]


def fingerprint_texts(df: DataFrame, texts: Mapping[str, str], alike: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """``df`` with a fingerprint column in place of each text column.

    ``texts`` maps text columns to the names of their fingerprints; ``alike``
    maps names of further columns to the two fingerprints whose likeness they
    hold. NULL texts count as empty; rows and other columns stay as they are,
    columns with the new names are replaced. One pass without a shuffle; a
    text that a batch holds repeatedly is hashed once.
    """
    alike = alike or {}
    new = [*texts.values(), *alike]
    kept = [c for c in df.columns if c not in texts and c not in new]
    schema = df.select(*kept).schema
    for name in new:
        schema = schema.add(name, "double" if name in alike else "string")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few rows at a time: a batch may hold thousands of texts several times over.
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
            columns = [batch.column(len(kept) + i).cast(pa.large_binary()).fill_null(b"") for i in range(len(texts))]
            coded = pa.concat_arrays(columns).dictionary_encode()
            prints = np.array([*fingerprints(coded.dictionary), ""], object)
            codes = np.asarray(coded.indices).reshape(len(texts), -1)
            found = {name: prints[code] for name, code in zip(texts.values(), codes, strict=True)}
            near = {name: [likeness(x, y) for x, y in zip(found[a], found[b], strict=True)] for name, (a, b) in alike.items()}
            added = [pa.array(found[n], pa.string()) for n in found] + [pa.array(near[n], pa.float64()) for n in near]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *added], schema.names)

    return df.select(*kept, *texts).mapInArrow(compute, schema)
