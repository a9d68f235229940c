"""Writers and the shared working folder.

All writers take a target folder and a save mode:

* ``"errorifexists"`` -- create; fail when the folder already exists.
* ``"overwrite"``     -- replace the whole folder.  Spark's output committer
  only publishes complete files, so rerunning a stopped job leaves exactly one
  complete copy.
* ``"append"``        -- add files next to the existing ones.

Errors propagate to the caller; nothing is swallowed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MODES = ("errorifexists", "overwrite", "append", "ignore")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` to the folder ``path`` as ``fmt`` (parquet or json)."""
    if mode not in MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {MODES}")
    df.write.mode(mode).format(fmt).save(path)


def write_text(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> None:
    """Write one text line per row from a single string column."""
    df.select(column).write.mode(mode).text(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local-mode session without that setting gets a private temporary
    folder, which is then registered as its checkpoint folder; on a cluster
    the setting is required, since every executor must reach the folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="venuelens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder,
    for outputs and streaming checkpoints of one run."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/venuelens/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """While the block runs, Spark deletes what a query shuffled as soon as that query ends.

    This is for results that are stored or collected once; a query run again would
    have to shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@contextmanager
def temporary_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """The rows of ``df`` stored under the shared checkpoint folder, for as long as the block runs."""
    spark, folder = df.sparkSession, work_dir(df.sparkSession, label)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local folder can be used with ``os``."""
    return path[5:] if path.startswith("file:") else path


__all__ = ["MODES", "checkpoint_dir", "local_path", "released_shuffles", "temporary_table", "work_dir", "write_table", "write_text"]
