"""Logs that a streaming query writes batch by batch, and their compaction.

Every output of a micro-batch goes to a folder named by the batch id,
written in overwrite mode: when Spark replays a batch after a failure it
rewrites the same folders, so a message applied twice leaves no trace, and
the checkpoint makes a restarted query resume after the last committed batch.

Compaction folds committed batches into a base that gives the same answers
from fewer rows. Reads take the newest base and the batches after it, so
their cost follows the size of the table rather than the stream's history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.messages import message_order
from ledgerflow.sources.tables import read_written

_COMMIT_SCHEMA = "through bigint, attempt string, previous string"


def newest_per_key(rows: DataFrame, *key: str) -> DataFrame:
    """Per ``key``, the whole row of the newest message (greatest
    timestamp, partition, offset), ordering columns kept."""
    return (
        rows.groupBy(*key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in rows.columns]), message_order()).alias("_w"))
        .select("_w.*")
    )


@dataclass
class StreamLogs:
    """Folders of one streaming query: its checkpoint and its logs.

    A subclass names its logs: their schemas, and how a base folds the rows
    of each. A log without a fold is only ever added to: each compaction
    writes the rows that are new, and reads take those of all compactions.
    """

    root: str
    topic: str = "ledger.accounts"
    # Compact every this many batches while the stream runs (None: only
    # when :meth:`compact` is called).
    compact_every: int | None = field(default=None, kw_only=True)
    _last_batch: int | None = field(default=None, init=False, repr=False, compare=False)

    schemas: ClassVar[Mapping[str, str]] = {}
    folds: ClassVar[Mapping[str, Callable[[DataFrame], DataFrame]]] = {}

    @property
    def last_batch(self) -> int | None:
        """The last batch this object wrote in its latest run, or None when
        the run had nothing to process. Once an available-now run has
        returned, that batch and every earlier one are committed."""
        return self._last_batch

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/base/commits"

    def log_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id}"

    def base_path(self, attempt: str, name: str) -> str:
        return f"{self.root}/base/data/{attempt}/{name}"

    def _bases(self, spark: SparkSession) -> list[tuple[str, int]]:
        """The newest committed compaction and those it builds on, newest
        first: attempt folder and last batch held. One row per compaction
        reaches the driver.

        A base counts only once its commit row is written, after its data;
        a base left behind by a compaction that stopped part way has no
        commit row and is never read.
        """
        rows = read_written(spark, self.commits_path, _COMMIT_SCHEMA).collect()
        commits = {row["attempt"]: row for row in rows}
        attempt = min(commits, key=lambda a: (-commits[a]["through"], a), default=None)
        chain = []
        while attempt is not None:
            chain.append((attempt, commits[attempt]["through"]))
            attempt = commits[attempt]["previous"]
        return chain

    def latest_base(self, spark: SparkSession) -> tuple[str | None, int | None]:
        """The newest committed compaction: its attempt folder and the last
        batch it holds, or ``(None, None)`` before the first one."""
        return next(iter(self._bases(spark)), (None, None))

    def _held(self, spark: SparkSession, name: str, bases: list[tuple[str, int]]) -> list[str]:
        """Folders in which compactions keep log ``name``."""
        return [self.base_path(attempt, name) for attempt, _ in (bases[:1] if name in self.folds else bases)]

    def _batches(self, spark: SparkSession, name: str, after: int | None, through: int | None) -> DataFrame:
        """A log's batches in (``after``, ``through``]: the bounds prune
        batch folders. Before the first batch, no rows."""
        log = read_written(spark, self.log_path(name), f"{self.schemas[name]}, batch int")
        if after is not None:
            log = log.where(F.col("batch") > F.lit(after))
        if through is not None:
            log = log.where(F.col("batch") <= F.lit(through))
        return log.drop("batch")

    def read_log(self, spark: SparkSession, name: str, *, through_batch: int | None = None) -> DataFrame:
        """The rows that answer any question about log ``name``: what
        compactions keep of it and the batches after them, optionally only up
        to ``through_batch``, which no compaction may have passed yet."""
        bases = self._bases(spark)
        newer = self._batches(spark, name, bases[0][1] if bases else None, through_batch)
        held = self._held(spark, name, bases)
        return spark.read.schema(self.schemas[name]).parquet(*held).unionByName(newer) if held else newer

    def compact(self, spark: SparkSession, through_batch: int) -> bool:
        """Fold the batches up to ``through_batch``, which must be committed,
        into new bases of every log.

        Each compaction starts from the newest earlier base and adds only
        the batches after it. Bases are written to a new attempt folder and
        then committed with one appended row; nothing is overwritten or
        deleted, and batch folders stay as they are. Returns False when the
        newest base already holds ``through_batch``.
        """
        previous, through = self.latest_base(spark)
        if through is not None and through >= through_batch:
            return False
        attempt = uuid.uuid4().hex
        for name in self.schemas:
            if name in self.folds:
                rows = self.folds[name](self.read_log(spark, name, through_batch=through_batch))
            else:
                rows = self._batches(spark, name, through, through_batch)
            rows.write.parquet(self.base_path(attempt, name))
        commit = spark.createDataFrame([(through_batch, attempt, previous)], _COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
        return True

    def write_batch(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self.batch_path(name, batch_id))

    def run(self, records: DataFrame, process: Callable[[DataFrame, int], None], *, available_now: bool = True):
        """Start the checkpointed query that hands each micro-batch of
        ``records`` to ``process``.

        With ``available_now`` the query processes everything available and
        stops; otherwise it keeps running and the handle is returned.
        Running again with the same folder resumes where the last run
        stopped.
        """

        def handle(batch: DataFrame, batch_id: int) -> None:
            process(batch, batch_id)
            self._last_batch = batch_id
            if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
                # Batches commit in order, so the one before this is committed.
                self.compact(batch.sparkSession, batch_id - 1)

        self._last_batch = None
        writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", self.checkpoint)
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
        if available_now:
            query.awaitTermination()
        return query
