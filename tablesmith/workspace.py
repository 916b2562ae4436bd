"""The shared folder that jobs write tables to and checkpoint in.

On a cluster every executor must see the same folder, so the location is the
one the cluster names in ``spark.checkpoint.dir``.  Only a local session with
no such setting (tests, a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A checkpoint directory set on the SparkContext in code counts as well.
    If neither is set and the session is local, a new folder is made and
    registered as the checkpoint directory.  On a cluster an absent setting is
    an error: a machine-local folder would not be visible to the executors
    and would not survive losing one.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_KEY, None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir(d) checkpoints into d/<uuid>; d is the shared folder.
            base = current.rstrip("/").rsplit("/", 1)[0]
        elif _is_local(spark):
            base = tempfile.mkdtemp(prefix="tablesmith-")
            sc.setCheckpointDir(os.path.join(base, "checkpoints"))
        else:
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage: the rows are written as a
    Parquet table in the shared folder and read back.  Later jobs read fixed
    rows even if an executor is lost, and nondeterministic steps (sampled
    range bounds, row positions) are never recomputed differently.  Parquet
    is written and read column-wise, which is cheaper than an RDD
    checkpoint of the same rows."""
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "materialized", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _path(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that hold a completely written table."""
    fs, jpath = _path(spark, path)
    if not fs.exists(jpath):
        return []
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return sorted(n for n in names if fs.exists(hadoop(os.path.join(path, n), "_SUCCESS")))
