"""Scratch folders for staged inputs, job outputs and lineage cuts.

On a cluster every executor must see the folder, so it is made under the session's shared
``spark.checkpoint.dir``. Only a local-mode session without that setting falls back to a fresh
folder under the machine's temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a new local temporary folder only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="widerow-")
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, unique to this call, under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can reach."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder when it has no checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return a reader of it.

    For plans that use one costly input in several branches (self-joins of per-key summaries):
    the branches read the stored rows instead of each recomputing them, and a lost executor
    re-reads files instead of recomputing the whole lineage.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Rounds:
    """Stored results of an iteration, of which only the latest is kept.

    A round is written whole before the one it was made from is deleted, so a lost executor never needs a deleted folder, and the disk holds two
    rounds at most however many there are. Only folders that this object wrote are deleted.
    """

    def __init__(self, label: str) -> None:
        self.label = label
        self.path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        path, last = new_folder(spark, self.label), self.path
        df.write.parquet(path)
        self.path = path
        if last is not None:
            jvm_path = spark._jvm.org.apache.hadoop.fs.Path(last)
            jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
        return spark.read.parquet(path)
