"""Words of Arrow text columns as numpy arrays.

Text reaches a task as Arrow batches. These helpers work on the UTF-8 bytes
of many documents at once, so no Python code runs per word. A word is a run
of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. NULL texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; a longer document is handled on its own.
BLOCK_BYTES = 1 << 20

#: Bytes between words: white space, or every ASCII byte but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
SYMBOLS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Each byte's random 64-bit value, and a random odd multiplier for its place.
_EXACT = np.random.default_rng(20180307).integers(0, 2**64, 256, np.uint64)
_FOLDED = _EXACT[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)


@dataclass
class Texts:
    """Consecutive documents: document i has the bytes
    ``data[offsets[i]:offsets[i + 1]]``; ``first`` is the first one's row."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word j has the bytes ``start[j]:end[j]``; document i has the words
    ``doc[i]:doc[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    _sums: np.ndarray

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the bytes start:end of the block; those of a
        word's whole span equal its ``hash``."""
        hashes = (self._sums[end] - self._sums[start]) * _power(_UNBASE, len(self._sums))[start]
        return mix(hashes + (end - start).astype(np.uint64))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The documents of a text column, in order, in blocks of about
    ``block_bytes``; every row is in one block."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers = {_BASE: np.ones(1, np.uint64), _UNBASE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n modulo 2**64; the usual block's are kept."""
    have = _powers[base]
    if len(have) <= n:
        have = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= BLOCK_BYTES:
            _powers[base] = have
    return have[: n + 1]


def find_words(texts: Texts, between: np.ndarray = SPACE, *, fold: bool = True) -> Words:
    """The words of a block and a 64-bit hash of each one's bytes; with
    ``fold``, A-Z hash as a-z."""
    data, offsets = texts.data, texts.offsets
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    inside = ~between[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins[offsets[filled]] = inside[offsets[filled]]
    stops[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * _power(_BASE, len(data))[:-1], out=sums[1:])
    words = Words(start, end, start, np.searchsorted(start, offsets), sums)
    words.hash = words.hash_spans(start, end)
    return words


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's distinct runs of ``size`` words, ascending,
    and where each document's begin (one more than documents). A document
    of fewer words has one: its whole sequence; without words it has none."""
    n = np.diff(words.doc)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(n)), counts)
    begin = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + words.doc[doc]
    short = (n < size)[doc]
    out = np.zeros(len(doc), np.uint64)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    for k in range(size):
        word = padded[begin + k]
        word = np.where(short & (k >= n[doc]), np.uint64(k + 1), word)
        out = mix(out * np.uint64(_BASE) + word)
    order = np.lexsort((out, doc))
    out = out[order]  # doc is ascending already
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (doc[1:] != doc[:-1])
    return out[new], np.searchsorted(doc[new], np.arange(len(n) + 1))
