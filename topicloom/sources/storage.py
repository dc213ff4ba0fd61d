"""Where jobs write their tables.

Jobs that materialise a store, a report or a checkpoint write under the shared
folder the session names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting (tests, a laptop) gets a fresh private folder, which is then
also set as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created for local sessions if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="topicloom-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique (not yet existing) folder path under the shared root."""
    root = shared_root(spark)
    return root.rstrip("/") + "/" + f"{name}-{uuid.uuid4().hex[:12]}"


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one new file through the Hadoop file system API, so that ``path`` may lie in any store Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Used where a job reads an expensive intermediate (the labelled corpus,
    TF-IDF features) in several branches: the data is computed exactly once
    (a reliable ``checkpoint()`` of an uncached plan would compute it twice),
    later branches read only the columns they need, and a lost executor
    re-reads the files instead of recomputing the text pipeline.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
