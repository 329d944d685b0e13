"""Bounded samples of labelled texts, for fitting classifiers on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, *, per_class: int = 3000, max_bytes: int = 1 << 15
) -> pa.Table:
    """About ``per_class`` whole texts of each value of ``labels[label]``,
    as columns ``text`` and ``label``, in the order of the text.

    Labels are picked by a hash of their doc_id before the texts are joined,
    so the broadcast side has at most about classes x ``per_class`` rows,
    and texts over ``max_bytes`` are not used for fitting: that bounds what
    the driver gets. Rows with a NULL label or doc_id are not used.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col(label).isNotNull()).dropDuplicates(["doc_id"])
    share = F.lit(0.0)
    for value, count in known.groupBy("label").count().collect():
        share = F.when(F.col("label") == value, min(1.0, per_class / count)).otherwise(share)
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= max_bytes)
    found = texts.join(F.broadcast(picked), "doc_id").select("text", "label").toArrow()
    return found.sort_by([("text", "ascending"), ("label", "ascending")]).combine_chunks()
