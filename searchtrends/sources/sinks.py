"""Writers: stamped stage snapshots, the text report and keyed merges."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrends.sources.staging import path_exists

SERIES_SNAPSHOT = "distinct-query-and-coords"
MEANS_SNAPSHOT = "distinct-query-and-means"
SLOPES_SNAPSHOT = "slope-query"


def _num(col) -> F.Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def series_lines(series: DataFrame) -> DataFrame:
    """``(key,[(x,y),...])`` per key, or ``(key,null)`` for a single-instant key."""
    pairs = F.transform(
        F.col("points"), lambda p: F.concat(F.lit("("), p["x"].cast("string"), F.lit(","), p["y"].cast("string"), F.lit(")"))
    )
    body = F.coalesce(F.concat(F.lit("["), F.array_join(pairs, ","), F.lit("]")), F.lit("null"))
    return series.select(F.concat(F.lit("("), F.col("key"), F.lit(","), body, F.lit(")")).alias("value"))


def means_lines(means: DataFrame) -> DataFrame:
    """``(key,(mean_x,mean_y))`` per key."""
    return means.select(
        F.concat(F.lit("("), F.col("key"), F.lit(",("), _num(F.col("mean_x")), F.lit(","), _num(F.col("mean_y")), F.lit("))")).alias(
            "value"
        )
    )


def slopes_lines(slopes: DataFrame) -> DataFrame:
    """``(slope,key)`` per key."""
    return slopes.select(F.concat(F.lit("("), _num(F.col("slope")), F.lit(","), F.col("key"), F.lit(")")).alias("value"))


def save_snapshot(lines: DataFrame, root: str, name: str, stamp_ms: int | None = None) -> str:
    """Write text lines to a new folder ``<root>/<name><epoch ms>``; never overwrites.

    Part files are written by the tasks in parallel; an existing folder of
    the same name fails the write.
    """
    stamp = int(time.time() * 1000) if stamp_ms is None else int(stamp_ms)
    path = f"{root.rstrip('/')}/{name}{stamp}"
    lines.write.mode("errorifexists").text(path)
    return path


def write_report(report: DataFrame, path: str) -> str:
    """Write report lines as one CRLF text file in ``line_no`` order, replacing an earlier report.

    The report has a few dozen lines, so a single output partition is
    bounded by the ranking size.
    """
    (
        report.repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite")
        .option("lineSep", "\r\n")
        .text(path)
    )
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written report, ``(line_no, line)``, without their line ends."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split("value", "\r\n")).alias("pos", "line"), F.size(F.split("value", "\r\n")).alias("n"))
    return lines.where("pos < n - 1").select((F.col("pos") + 1).alias("line_no"), "line")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return it as read back; an existing folder fails the write."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_new_rows(updates: DataFrame, path: str, key: str, day: Column) -> DataFrame:
    """Add the rows whose ``key`` isn't in the table at ``path`` yet, and return the table.

    For redelivered rows, which equal their original in every column.  The
    table is laid out by ``day``, a date that copies share, so only the days
    of the updates are read.  Nothing is rewritten: a rerun adds no row.
    """
    spark = updates.sparkSession
    fresh = updates.dropDuplicates([key]).withColumn("stored_day", F.coalesce(day.cast("string"), F.lit("none")))
    table = spark.read.schema(fresh.schema)
    if path_exists(spark, path):
        # At most one value for each calendar day of the updates.
        days = [r[0] for r in fresh.select("stored_day").distinct().collect()]
        known = table.parquet(path).where(F.col("stored_day").isin(days)).select(F.col(key).alias("_known"))
        fresh = fresh.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")
    fresh.write.mode("append").partitionBy("stored_day").parquet(path)
    return table.parquet(path).drop("stored_day")


def merge_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert: rows of ``updates`` replace target rows with the same key; one row per key.

    Merging the same updates again, or in any split into batches, gives the
    same table, because copies of a key are identical and replaced whole.
    """
    fresh = updates.dropDuplicates([key])
    kept = target.join(fresh.select(key), key, "left_anti")
    return kept.unionByName(fresh)
