"""A corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, one document of each group of near duplicates stays,
passages of earlier documents are cut out, documents that hold benchmark
items go, and the rest is packed. Each stage works on what the one before it
has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.contamination import without_benchmark
from ledgerflow.llm.near_duplicates import one_of_each_group
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.llm.toxicity import without_toxic
from ledgerflow.sources.tables import read_table, write_table
from ledgerflow.workspace import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs, run_dir(spark, "near_duplicates"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A document of which nothing but white space is left goes too."""
    cut = remove_repeats(docs, run_dir(spark, "repeats"))
    changed = F.col("removed_chars") > 0
    cut = cut.where(~changed | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_benchmark_holders(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_holders),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents that the stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    root = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{root}/{i}")
    return docs
