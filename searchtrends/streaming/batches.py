"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

A streaming query's checkpoint assigns every input file to exactly one
batch id, and a batch that is retried after a failure keeps its id.
Writing each batch's rows to ``<root>/batch_id=<id>`` with overwrite
therefore makes a retried batch replace its own earlier attempt: no row is
lost or doubled, whatever the stops and restarts.  Readers union the batch
folders (one directory listing, no driver-side loop over data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrends.sources.staging import path_exists


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{root.rstrip('/')}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows written by ``write_batch`` under ``root`` (empty, with ``schema``, before the first batch)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(root)
    return rows if "batch_id" in schema else rows.drop("batch_id")




def listed_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the finished ``column=value`` folders directly under ``path`` (none when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hadoop_path) if st.isDirectory()]
    return [n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=") and path_exists(spark, f"{path}/{n}/_SUCCESS")]


def write_latest(rows: DataFrame, root: str, keys: list[str], batch_id: int, full_every: int = 50) -> None:
    """Write one micro-batch's new rows of a table that holds the latest row for each of ``keys``.

    Every ``full_every`` batches the whole table is written anew, so a reader
    never needs more than one full copy and the changes of that many batches.
    """
    write_batch(rows, f"{root}/changes", batch_id)
    if batch_id % full_every == full_every - 1:
        full = latest_rows(rows.sparkSession, root, rows.schema, keys, batch_id)
        write_batch(full, f"{root}/full", batch_id)


def latest_rows(spark: SparkSession, root: str, schema, keys: list[str], batch_id: int | None = None) -> DataFrame:
    """The table written by ``write_latest``, or as it was after the changes of ``batch_id``."""
    if not path_exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], schema)
    copies = [int(v) for v in listed_values(spark, f"{root}/full", "batch_id")]
    start = max((v for v in copies if batch_id is None or v < batch_id), default=-1)
    rows = spark.read.schema(schema).parquet(f"{root}/changes").where(F.col("batch_id") > start)
    if batch_id is not None:
        rows = rows.where(F.col("batch_id") <= batch_id)
    if start >= 0:
        full = spark.read.schema(schema).parquet(f"{root}/full/batch_id={start}")
        rows = rows.unionByName(full.withColumn("batch_id", F.lit(start)))
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest")).select(*keys, "latest.*")
