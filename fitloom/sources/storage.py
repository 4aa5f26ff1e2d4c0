"""Shared working folders.

Intermediate tables (stand-in files, checkpoints of long lineages, reports of
a job run) must live where every executor can read them. The cluster names
that place in ``spark.checkpoint.dir``; this module only reads the setting.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session in local mode that names none gets a new temporary folder, as all its
    tasks run on this machine. On a cluster that would lose data, so there a
    missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder "
                               "that every executor can reach")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The table, computed once and kept in the shared folder, without its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The table, computed once, written to a new shared folder and read back."""
    path = fresh_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder path below the shared root (not created here)."""
    return "/".join([shared_root(spark), "fitloom", *parts, uuid.uuid4().hex])


def stable_folder(spark: SparkSession, *parts: str) -> str:
    """A folder path below the shared root that is the same on every call."""
    return "/".join([shared_root(spark), "fitloom", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
