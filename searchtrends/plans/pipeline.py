"""Composed jobs: any table of search events to slopes and rankings.

Every function here takes DataFrames and returns a DataFrame; reading
and writing is left to the callers in ``click_jobs``, ``log_jobs`` and
``searchtrends.sources.sinks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.operators.moments import slopes_from_events
from searchtrends.operators.series import DEFAULT_BUCKET_MS
from searchtrends.operators.trend import ranked_trends


def slopes_of(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Events ``(key, ts_ms)`` to one slope per key with at least one rate point.

    Computed from per-(key, bucket) regression moments, so the plan
    shuffles the events once and then only the bucket table.
    """
    return slopes_from_events(events.select("key", "ts_ms"), bucket_ms)


def search_trends(events: DataFrame, k: int = 10, min_points: int = 1, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """The ten fastest growing and ten fastest declining keys of an event table.

    Plan: one shuffle of the events on (key, bucket) -> per-bucket moments
    -> merge per key -> both rankings with a partial group limit.
    """
    return ranked_trends(slopes_of(events, bucket_ms), k, min_points)


def slopes_in_range(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Slopes over only the events with ``start_ms <= ts_ms < end_ms``."""
    kept = events.where((F.col("ts_ms") >= F.lit(start_ms)) & (F.col("ts_ms") < F.lit(end_ms)))
    return slopes_of(kept)


def slopes_per_group(events: DataFrame, group_col: str) -> DataFrame:
    """Slopes of each (key, group) on its own; points never span two groups.

    The pair is carried as one struct key through the series operators, so
    the same skew-safe ordering applies.  The group is a period (week,
    month) or a slice of the data such as a country or a department.
    """
    composite = events.select(F.struct("key", group_col).alias("key"), "ts_ms")
    return slopes_of(composite).select(
        F.col("key.key").alias("key"), F.col(f"key.{group_col}").alias(group_col), "n", "slope"
    )


def slopes_per_period(events: DataFrame, period_col: str) -> DataFrame:
    """Slopes of each (key, period) on its own; points never span two periods."""
    return slopes_per_group(events, period_col)
