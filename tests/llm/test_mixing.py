"""Mixing sources: targets against plain Python, words taken against targets."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.mixing import mix_sources, mixed_sources, source_targets, take_copies
from ledgerflow.workspace import run_dir

DOCS = "doc_id long, source string, text string, copies string"


def brute_targets(sizes: list[float], weights: list[float], share: float, most: float) -> list[float]:
    """Shares by weight; what is above a limit is shared again among the rest."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        unit = left / sum(weights[i] for i in free)
        above = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in above or free:
            targets[i] = most * sizes[i] if above else unit * weights[i]
        left -= sum(targets[i] for i in above)
        free = free - above if above else set()
    return targets


@pytest.mark.parametrize("sizes", [[5], [0, 0], [100, 100, 100], [1, 1000, 10, 0, 50, 7], [1000, 1, 1, 1], list(range(40))])
def test_targets(spark, sizes):
    rows = spark.createDataFrame([(f"s{i:03d}", s) for i, s in enumerate(sizes)], "source string, source_size long")
    got = [r["target"] for r in source_targets(rows, (3, 1, 2), share=1.5, most=2.0).orderBy("source").collect()]
    assert got == pytest.approx(brute_targets(sizes, [(3, 1, 2)[i % 3] for i in range(len(sizes))], 1.5, 2.0))


def test_sources_come_near_their_targets(spark, medium):
    rows = mixed_sources(spark, medium).collect()
    docs = {r["doc_id"]: r for r in spark.read.parquet(os.path.join(medium, "documents.parquet")).collect()}
    assert len(rows) == len(docs)
    words = {doc: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for doc, r in docs.items()}
    sources = sorted({r["source"] for r in docs.values()}, key=lambda s: (s is None, s or ""))
    sizes = [sum(words[d] for d, r in docs.items() if r["source"] == s) for s in sources]
    targets = dict(zip(sources, brute_targets(sizes, [(3, 1, 2)[i % 3] for i in range(len(sizes))], 1.5, 2.0), strict=True))
    taken: dict = {}
    for r in rows:
        source = docs[r["doc_id"]]["source"]
        assert r["size"] == words[r["doc_id"]] and r["taken"] in (0, r["size"], 2 * r["size"])
        assert r["target"] == pytest.approx(targets[source])
        taken[source] = taken.get(source, 0) + r["taken"]
    for source in sources:
        longest = max(words[d] for d, r in docs.items() if r["source"] == source)
        assert abs(taken[source] - targets[source]) <= longest
    assert sorted(map(tuple, mixed_sources(spark, medium).collect())) == sorted(map(tuple, rows))


def test_odd_rows_and_a_large_source(spark):
    rows = [(1, None, "a b", "x"), (1, None, "a b", "x"), (2, None, None, None), (None, "s", "", None), (3, "s", "one", None), (4, "t", " \t\n", None)]
    many = spark.range(10, 5010).select("id", F.lit("s"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")), F.lit(None).cast("string"))
    docs = spark.createDataFrame(rows, DOCS).union(many)
    mix = mix_sources(docs, run_dir(spark, "test")).cache()
    assert mix.count() == docs.count() and mix.where("copies not between 0 and 2").count() == 0
    total = mix.where("source = 's'").agg(F.sum(F.col("copies") * F.col("size")), F.first("target")).first()
    assert abs(total[0] - total[1]) <= 8
    unique = docs.where("doc_id > 9")
    assert take_copies(unique, mix).count() == mix.where("doc_id > 9").agg(F.sum("copies")).first()[0]


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], DOCS), run_dir(spark, "test")).count() == 0


def test_no_python_in_the_plan(spark, small):
    plan = mixed_sources(spark, small)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
