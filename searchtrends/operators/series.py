"""From search events to each key's series of interval rates.

Events are rows ``(key, ts_ms)``; every row is one hit.  A key's series is
built on its *instants*, the distinct milliseconds at which it was
searched:

* ``hits_per_instant``  -- count events per (key, ts_ms);
* ``ordered_instants``  -- position of each instant in its key's time
  order, with the next instant of the same key;
* ``interval_rates``    -- the scaled search rate over each gap;
* ``rate_points``       -- those rates numbered ``x = 0, 1, ...``.

Ordering a key's instants is the step that does not scale naively: a
window over the whole key puts a hot key (one search string may hold a
large share of all clicks) into a single task.  ``ordered_instants``
therefore orders instants inside (key, ten-minute bucket) groups, whose size is
bounded by the bucket width in milliseconds however much data there is,
and stitches the buckets together through a per-bucket summary table that
holds one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtrends.functions.expressions import RATE_SCALE
from searchtrends.sources.staging import stage

# Width of the time buckets that bound the size of one ordering task:
# a (key, bucket) group holds at most this many distinct milliseconds.
DEFAULT_BUCKET_MS = 600_000


def hits_per_instant(events: DataFrame) -> DataFrame:
    """One row per distinct (key, ts_ms) with ``hits``, its number of events.

    A partial aggregation runs before the shuffle, so bursts of equal
    timestamps shrink on the map side.
    """
    return events.groupBy("key", "ts_ms").agg(F.count(F.lit(1)).alias("hits"))


def _bucket(df: DataFrame, bucket_ms: int) -> DataFrame:
    return df.withColumn("bucket", F.floor(F.col("ts_ms") / F.lit(bucket_ms)).cast("long"))


def bucketed_instants(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS, combine: bool = False) -> DataFrame:
    """Instants ``(key, bucket, ts_ms, hits)`` hash-partitioned on (key, bucket).

    A (key, bucket) group holds at most ``bucket_ms`` distinct instants.

    Events are shuffled once, on (key, bucket), and counted there; the
    buckets split a hot key.  With ``combine`` they are first counted per
    (key, bucket, ts_ms) before a shuffle of their own, which pays only for
    data whose instants repeat very often within a map task.
    """
    bucketed = _bucket(events.select("key", "ts_ms"), bucket_ms)
    if combine:
        counted = bucketed.groupBy("key", "bucket", "ts_ms").agg(F.count(F.lit(1)).alias("hits"))
        return counted.repartition("key", "bucket")
    return bucketed.repartition("key", "bucket").groupBy("key", "bucket", "ts_ms").agg(
        F.count(F.lit(1)).alias("hits")
    )


def _bucketed_hot_keys(events: DataFrame, bucket_ms: int) -> DataFrame:
    """Instants as in ``bucketed_instants``, but only hot keys have time buckets; other keys have one bucket each.

    A key is hot if it has more events than a quarter of an average shuffle
    partition, so no whole series makes a task much larger, and there are at
    most four hot keys per partition, which are safe to broadcast.
    """
    events = stage(events.select("key", "ts_ms"), "search-events")
    share = events.count() / (4 * int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hot = events.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > share).select(F.col("key").alias("hot_key"), F.lit(True).alias("hot"))
    bucketed = _bucket(events.join(F.broadcast(hot), F.col("key").eqNullSafe(F.col("hot_key")), "left"), bucket_ms)
    bucketed = bucketed.select("key", "ts_ms", F.when(F.col("hot"), F.col("bucket")).otherwise(F.lit(0)).alias("bucket"))
    return bucketed.repartition("key", "bucket").groupBy("key", "bucket", "ts_ms").agg(F.count(F.lit(1)).alias("hits"))


def ordered_instants(instants: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Number each key's instants in time order and attach the next instant.

    Input ``(key, ts_ms, hits)`` with distinct (key, ts_ms).  Output adds

    * ``idx``            -- 0-based position of the instant within its key;
    * ``events_before``  -- sum of hits of the key's earlier instants;
    * ``next_ts_ms``, ``next_hits`` -- the key's next later instant, null
      for the last one.
    """
    bucketed = _bucket(instants.select("key", "ts_ms", "hits"), bucket_ms).repartition("key", "bucket")
    return _order_buckets(bucketed)


def _order_buckets(bucketed: DataFrame) -> DataFrame:
    """Ordering of instants already hash-partitioned on (key, bucket)."""
    in_bucket = Window.partitionBy("key", "bucket").orderBy("ts_ms")
    local = bucketed.select(
        "key",
        "bucket",
        "ts_ms",
        "hits",
        (F.row_number().over(in_bucket) - 1).cast("long").alias("local_idx"),
        F.coalesce(
            F.sum("hits").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("long").alias("local_before"),
        F.lead("ts_ms").over(in_bucket).alias("local_next_ts"),
        F.lead("hits").over(in_bucket).alias("local_next_hits"),
    )

    # One row per (key, bucket): how many instants and hits it holds and its first instant.
    summary = bucketed.groupBy("key", "bucket").agg(
        F.count(F.lit(1)).alias("n_instants"),
        F.sum("hits").alias("n_hits"),
        F.min("ts_ms").alias("first_ts"),
        F.min_by("hits", "ts_ms").alias("first_hits"),
    )
    across = Window.partitionBy("key").orderBy("bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        F.col("key").alias("o_key"),
        F.col("bucket").alias("o_bucket"),
        F.coalesce(F.sum("n_instants").over(before), F.lit(0)).cast("long").alias("idx_offset"),
        F.coalesce(F.sum("n_hits").over(before), F.lit(0)).cast("long").alias("hits_offset"),
        F.lead("first_ts").over(across).alias("bucket_next_ts"),
        F.lead("first_hits").over(across).alias("bucket_next_hits"),
    )

    # Null-safe keys: the optimizer then infers no extra null filters on
    # either side, so both sides keep the same partitioned subtree and the
    # events are scanned and shuffled once.
    on = F.col("key").eqNullSafe(F.col("o_key")) & F.col("bucket").eqNullSafe(F.col("o_bucket"))
    return local.join(offsets, on, "inner").select(
        "key",
        "ts_ms",
        "hits",
        (F.col("idx_offset") + F.col("local_idx")).alias("idx"),
        (F.col("hits_offset") + F.col("local_before")).alias("events_before"),
        F.coalesce("local_next_ts", "bucket_next_ts").alias("next_ts_ms"),
        F.coalesce("local_next_hits", "bucket_next_hits").alias("next_hits"),
    )


def ordered_events(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """``ordered_instants`` straight from events, counted map-side before the shuffle."""
    return _order_buckets(bucketed_instants(events, bucket_ms))


def adjacent_instants(instants: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each instant paired with the next later instant of its key; a key's last instant starts no pair."""
    return (
        ordered_instants(instants, bucket_ms)
        .where(F.col("next_ts_ms").isNotNull())
        .select("key", "ts_ms", "hits", "next_ts_ms", "next_hits", "idx")
    )


def rate_expr(scale: float = RATE_SCALE):
    """``scale * ((hits + next_hits) / 2) / (next_ts_ms - ts_ms)`` as a double."""
    half = (F.col("hits") + F.col("next_hits")) / F.lit(2)
    return F.lit(scale) * half / (F.col("next_ts_ms") - F.col("ts_ms"))


def interval_rates(pairs: DataFrame, scale: float = RATE_SCALE) -> DataFrame:
    """The scaled search rate over the gap of each pair of adjacent instants."""
    return pairs.withColumn("y", rate_expr(scale))


def rate_points(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS, scale: float = RATE_SCALE, split_all: bool = True) -> DataFrame:
    """Events to points ``(key, x, y)``: x is the interval's index, y its rate.

    Without ``split_all``, only the series of hot keys are cut into time buckets.  The events are then written
    once and counted per key first, which pays where most keys have few events in a bucket.
    """
    ordered = ordered_events(events, bucket_ms) if split_all else _order_buckets(_bucketed_hot_keys(events, bucket_ms))
    pairs = ordered.where(F.col("next_ts_ms").isNotNull())
    return pairs.select("key", F.col("idx").alias("x"), rate_expr(scale).alias("y"))


def rate_series(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per key with its points in x order; null (not empty) for a key with one instant.

    An export for inspection: the array holds a key's whole series, so for
    very long series prefer the flat ``rate_points``.
    """
    return series_from_points(rate_points(events, bucket_ms), events.select("key").distinct())


def series_from_points(points: DataFrame, keys: DataFrame) -> DataFrame:
    """Nest flat points per key; keys without points get ``n_points = 0`` and a null series."""
    series = points.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sort_array(F.collect_list(F.struct(F.col("x"), F.col("y")))).alias("points"),
    )
    return keys.join(series, "key", "left").select(
        "key", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"), "points"
    )


def query_timelines(events: DataFrame) -> DataFrame:
    """One row per key with every event time in ascending order, duplicates kept.

    Built from the per-instant counts, so equal times are expanded once
    per event only after the shuffle.
    """
    counted = hits_per_instant(events)
    ordered = F.sort_array(F.collect_list(F.struct("ts_ms", "hits")))
    expanded = F.transform(ordered, lambda s: F.array_repeat(s["ts_ms"], s["hits"].cast("int")))
    return counted.groupBy("key").agg(F.flatten(expanded).alias("times"))
