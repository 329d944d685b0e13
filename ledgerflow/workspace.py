"""Where jobs write the tables they produce.

Jobs never write next to their inputs. Each run gets a fresh folder under
the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``,
so a rerun never overwrites an earlier result and a lost executor can
recompute from files every executor can see.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or, failing
    that, the checkpoint folder set on the SparkContext).

    Raises when the setting is missing: writing job output to a folder only
    one machine sees would lose it when that machine goes away.
    """
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not base:
        base = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder all executors share"
        )
    return base.rstrip("/")


def has_shared_dir(spark: SparkSession) -> bool:
    try:
        shared_dir(spark)
    except RuntimeError:
        return False
    return True


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_dir(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for tables that ``job`` needs only until the block ends;
    it is made here and removed at the end."""
    path = run_dir(spark, job)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(folder) or not files.mkdirs(folder):
        raise RuntimeError(f"could not make {path}")
    try:
        yield path
    finally:
        files.delete(folder, True)
