"""Intermediate tables written to the cluster's shared checkpoint folder.

A plan that reads the same nondeterministic stage twice (for example a
range exchange whose bounds come from a sample) can see two different
results.  Writing that stage once and reading the written table in every
branch cuts the lineage, fixes the result, and survives lost executors,
because the files live in shared storage rather than on one machine.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def _shared_root(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A folder for intermediate tables under the cluster's shared checkpoint folder.

    The folder is named by ``spark.checkpoint.dir``; there is no local
    fallback, because executors on other machines must see it too.
    """
    root = _shared_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
    return os.path.join(root, name)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for what a job writes when its caller names none: shared storage, else the warehouse."""
    root = _shared_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that every reader sees identically.

    With a shared checkpoint folder the rows are written there as Parquet
    and read back.  Without one they are persisted in Spark's own storage
    (memory, spilling to disk) and materialized once; a lost partition is
    then recomputed from the same shuffle dependency, so it comes back
    with the same rows.
    """
    spark = df.sparkSession
    if _shared_root(spark):
        path = scratch_folder(spark, f"{name}-{uuid.uuid4().hex}")
        df.write.parquet(path)
        return spark.read.parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
