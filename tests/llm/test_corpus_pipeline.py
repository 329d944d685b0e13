"""Each stage of the corpus pipeline on rows made up for the test, and the
whole pipeline on a folder of tables."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long, grade string, key long"
WORDS = ("grobnak", "vilthor", "snarzit")  # stand for toxic words


@pytest.fixture(scope="module")
def tables(spark):
    """A folder with documents, labels and benchmark."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    passage, item, copy = prose(1, 60), prose(2, 70), prose(3, 300)
    rows = {i: prose(100 + i, 80) + (" " + " ".join(WORDS) * 3 if i % 4 == 0 else "") for i in range(1, 200)}
    rows |= {
        1001: copy, 1002: copy.replace(copy.split()[150], "other"), 1003: copy, 1010: f"{prose(4, 90)} {passage} {prose(5, 90)}",
        1011: f"{prose(6, 90)} {passage} {prose(7, 90)}", 1020: f"{prose(8, 90)} {item} {prose(9, 90)}", 1030: None, 1031: "", 1032: " \n",
    }
    documents = [(i, t, None, "s", None if t is None else len(t), f"g{i}", i) for i, t in rows.items()]
    spark.createDataFrame(documents, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(i % 4 == 0)) for i in range(1, 150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stage(spark, tables, name: str, docs=None):
    docs = spark.read.parquet(f"{tables}/documents.parquet") if docs is None else docs
    return docs, dict(corpus_pipeline.STAGES)[name](spark, docs, tables)


def test_filters_take_what_they_should_and_keep_all_columns(spark, tables):
    toxic = {i for i in range(1, 200) if i % 4 == 0}
    for name, gone in (("toxicity", toxic), ("near duplicates", {1002, 1003}), ("benchmark decontamination", {1020})):
        docs, kept = stage(spark, tables, name)
        before, after = ({r["doc_id"]: r for r in df.collect()} for df in (docs, kept))
        assert kept.columns == docs.columns and set(before) - set(after) == gone
        assert all(before[i] == row for i, row in after.items())


def test_repeated_passages_go_from_later_documents(spark, tables):
    docs, cut = stage(spark, tables, "repeated passages")
    before, after = ({r["doc_id"]: r["text"] for r in df.collect()} for df in (docs, cut))
    assert cut.columns == docs.columns and after[1010] == before[1010] and after[1001] == before[1001]
    assert 180 <= len(after[1011].split()) < 200 and 1003 not in after
    assert {i for i in before if i < 1000} <= set(after) and all(after[i] == before[i] for i in before if i < 1000)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_no_documents(spark, tables, name):
    none = spark.createDataFrame([], DOCS)
    assert stage(spark, tables, name, none)[1].count() == 0


def test_the_pipeline_packs_what_is_left(spark, tables):
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, tables).collect()}
    assert packed == {i for i in range(1, 200) if i % 4} | {1001, 1010, 1011, 1030, 1031, 1032}
