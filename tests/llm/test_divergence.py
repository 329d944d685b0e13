"""Source divergence against the same sums in plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm import divergence
from ledgerflow.llm.divergence import CountTree, divergence_parts, divergences, price, shares, source_divergence, term_counts
from ledgerflow.workspace import run_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_parts(rows: list[tuple]) -> set[tuple]:
    """``rows`` are (text, lang, source)."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        sources = sorted(s for other, s in counts if other == lang)

        def share(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // total for t in kept}

        p = {s: share(counts[lang, s]) for s in sources}
        whole = share(sum((counts[lang, s] for s in sources), Counter()))

        def ranked(source, part, values, top):
            order = sorted(values.items(), key=lambda kv: (-kv[1], kv[0].encode()))
            out.update((lang, source, part, item, value, i) for i, (item, value) in enumerate(order[:top], 1))

        for s in sources:
            ranked(s, "pair", {o: sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in sources if o != s}, None)
            ranked(s, "term", {t: (p[s][t] - whole[t]) ** 2 // whole[t] for t in kept if counts[lang, s][t] and p[s][t] > whole[t]}, 200)
    return out


@pytest.mark.parametrize("cells, sources", [(4_000_000, 256), (3_000, 7)])
def test_divergence_of_the_documents(spark, medium, monkeypatch, cells, sources):
    monkeypatch.setattr(divergence, "TASK_CELLS", cells)
    monkeypatch.setattr(divergence, "TASK_SOURCES", sources)
    rows = spark.read.parquet(os.path.join(medium, "documents.parquet")).select("text", "lang", "source").collect()
    got = [tuple(r) for r in source_divergence(spark, medium).collect()]
    want = brute_parts(rows)
    assert len(got) == len(want) and set(got) == want


def test_odd_rows(spark):
    rows = [
        ("One two Ünï x1y", "aa", "s"), ("one TWO", "aa", "s"), ("one two", "aa", None), ("one ünï", "aa", "t"), (None, "aa", "u"), ("", None, None),
        ("1234 --", None, "v"), ("a b", "bb", "s"), ("a b", "bb", "s"), ("b " * 50_000, "bb", "t"), ("É é", "cc", "only"), ("É é", "cc", "only"), ("É", "cc", "only"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string")
    got = [tuple(r) for r in divergence_parts(term_counts(docs), run_dir(spark, "test")).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_parts(rows)
    assert divergence_parts(term_counts(docs.limit(0)), run_dir(spark, "test")).count() == 0


def test_tree_sums_equal_dense_sums():
    random = np.random.default_rng(3)
    for sources, terms in ((1, 1), (5, 300), (40, 9), (17, 64)):
        dense = random.integers(0, 2**40, (sources, terms)) * (random.random((sources, terms)) < 0.1)
        dense[0, 0] = 1
        totals = dense.sum(1) + terms
        row, column = np.nonzero(dense)
        p = shares(dense, totals[:, None])
        want = np.array([[price(a, b).sum() for b in p] for a in p])
        tree = CountTree(row, column, dense[row, column], terms)
        assert (divergences(tree, totals, 0, sources) == want).all()
        assert (divergences(tree, totals, sources // 2, sources) == want[sources // 2 :]).all()


def test_shares_are_exact():
    counts, total = np.array([0, 1, 10**15 - 1, 7 * 10**14]), 10**15
    assert shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
