"""Typed click tables and the search events derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrends.functions.expressions import normalize_key, ntz_millis


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def normalized_queries(clicks: DataFrame) -> DataFrame:
    """``click_id, query, key`` for every click with a search string, repeats kept."""
    return clicks.where(F.col("query").isNotNull()).select("click_id", "query", normalize_key("query").alias("key"))


def events_from(df: DataFrame, key, time_col: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Search events ``(key, ts_ms)`` of any table with a key and a ``timestamp_ntz`` column.

    Rows with a null key or time are dropped; every other row is one hit.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return (
        df.where(F.col(time_col).isNotNull())
        .select(*extra, key_col.alias("key"), ntz_millis(time_col).alias("ts_ms"))
        .where(F.col("key").isNotNull())
    )


def click_search_events(
    clicks: DataFrame, time_col: str = "query_time", with_id: bool = False, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Events of the typed click table: normalized search string and search time in ms.

    Every row counts, redelivered copies included, because each click is a
    hit.  ``time_col="click_time"`` measures clicks instead of searches.
    """
    carried = (("click_id",) if with_id else ()) + tuple(extra)
    return events_from(clicks.where(F.col("query").isNotNull()), normalize_key("query"), time_col, carried)


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """One row per click id; redelivered copies are identical to their original."""
    return clicks.dropDuplicates(["click_id"])
