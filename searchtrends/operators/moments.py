"""Least-squares slopes from per-(key, time bucket) regression moments.

A key's rate points are split by the time bucket of their first instant.
For each (key, bucket) the *local* statistics depend only on the events in
that bucket:

* instant and hit counts, first and last instant with their hits;
* ``m`` interior points (pairs of instants inside the bucket), their rate
  sum and their centred co-moment ``c = sum((x - mean_x)(y - mean_y))``
  with local indices ``x = 0..m-1`` (a co-moment does not change when x is
  shifted, so local indices are enough).

``slopes_from_bucket_stats`` then adds each bucket's boundary point (its
last instant paired with the next bucket's first instant) by a one-point
update, shifts each bucket by the number of instants before it, and merges
the buckets of a key with the pairwise co-moment formula
``C = sum(c_b) + sum(m_b (mean_x_b - mean_x)(mean_y_b - mean_y))`` --
the numerically stable merge that distributed regression aggregates use.
With ``x = 0..n-1`` the x variance is exact: ``n (n^2 - 1) / 12``.

The bucket table has at most one row per key per bucket, so a key's merge
is bounded by its time span, not its volume; and a new day of data only
changes the statistics of the buckets it falls into, which is what makes
the incremental refresh cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtrends.functions.expressions import RATE_SCALE
from searchtrends.operators.series import DEFAULT_BUCKET_MS, bucketed_instants
from searchtrends.operators.trend import zero_rule

BUCKET_STATS_SCHEMA = (
    "key string, bucket bigint, n_instants bigint, n_hits bigint, first_ts bigint, first_hits bigint, "
    "last_ts bigint, last_hits bigint, m bigint, sum_y double, c double"
)


def _rate(hits, next_hits, ts, next_ts, scale: float):
    return F.lit(scale) * ((hits + next_hits) / F.lit(2)) / (next_ts - ts)


def bucket_stats(bucketed: DataFrame, scale: float = RATE_SCALE) -> DataFrame:
    """Local statistics per (key, bucket) of instants hash-partitioned on (key, bucket)."""
    in_bucket = Window.partitionBy("key", "bucket").orderBy("ts_ms")
    local = bucketed.select(
        "key",
        "bucket",
        "ts_ms",
        "hits",
        (F.row_number().over(in_bucket) - 1).cast("double").alias("lx"),
        F.lead("ts_ms").over(in_bucket).alias("next_ts"),
        F.lead("hits").over(in_bucket).alias("next_hits"),
    ).withColumn("y", _rate(F.col("hits"), F.col("next_hits"), F.col("ts_ms"), F.col("next_ts"), scale))
    stats = local.groupBy("key", "bucket").agg(
        F.count(F.lit(1)).alias("n_instants"),
        F.sum("hits").cast("long").alias("n_hits"),
        F.min("ts_ms").alias("first_ts"),
        F.min_by("hits", "ts_ms").alias("first_hits"),
        F.max("ts_ms").alias("last_ts"),
        F.max_by("hits", "ts_ms").alias("last_hits"),
        F.count("y").alias("m"),
        F.coalesce(F.sum("y"), F.lit(0.0)).alias("sum_y"),
        F.coalesce(F.covar_pop("y", "lx") * F.count("y"), F.lit(0.0)).alias("c"),
    )
    return stats


def _merge_terms(stats: DataFrame, series: list[str], scale: float) -> DataFrame:
    """What each bucket adds to the moments of its series: points ``mb``, rate sum ``sb`` and co-moment ``term``.

    The point between a bucket's last instant and the first one of the next bucket counts for the earlier bucket.
    """
    across = Window.partitionBy(*series).orderBy("bucket")
    with_next = stats.select(
        "*",
        F.coalesce(F.sum("n_instants").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "offset"
        ),
        F.lead("first_ts").over(across).alias("nb_ts"),
        F.lead("first_hits").over(across).alias("nb_hits"),
    )
    has_next = F.col("nb_ts").isNotNull()
    m = F.col("m").cast("double")
    y_b = _rate(F.col("last_hits"), F.col("nb_hits"), F.col("last_ts"), F.col("nb_ts"), scale)
    # Add the boundary point at local index m by a one-point update of (count, means, co-moment).
    m2 = F.when(has_next, m + 1).otherwise(m)
    sum2 = F.when(has_next, F.col("sum_y") + y_b).otherwise(F.col("sum_y"))
    c2 = F.when(has_next, F.col("c") + ((m + 1) / 2) * (y_b - sum2 / m2)).otherwise(F.col("c"))
    # Global mean index of the bucket's points: its first instant's index plus the local mean.
    mean_x2 = F.col("offset").cast("double") + (m2 - 1) / 2
    buckets = with_next.select(*stats.columns, m2.alias("mb"), sum2.alias("sb"), c2.alias("cb"), mean_x2.alias("xb"))

    per_series = Window.partitionBy(*series)
    n = F.sum("mb").over(per_series)
    mean_y = F.sum("sb").over(per_series) / n
    term = F.col("cb") + F.col("mb") * (F.col("xb") - (n - 1) / 2) * (F.col("sb") / F.col("mb") - mean_y)
    return buckets.withColumn("term", F.when(F.col("mb") > 0, term).otherwise(F.lit(0.0)))


def merge_stats(stats: DataFrame, series: list[str], scale: float = RATE_SCALE) -> DataFrame:
    """Statistics of neighbouring buckets merged to one row for each ``series`` (columns, the key among them).

    The result has the columns of its input but ``bucket``, and can be merged
    again: merging in any steps gives the statistics of the whole time span.
    """
    return _merge_terms(stats, series, scale).groupBy(*series).agg(
        F.sum("n_instants").alias("n_instants"),
        F.sum("n_hits").alias("n_hits"),
        F.min("first_ts").alias("first_ts"),
        F.min_by("first_hits", "first_ts").alias("first_hits"),
        F.max("last_ts").alias("last_ts"),
        F.max_by("last_hits", "last_ts").alias("last_hits"),
        F.sum("mb").cast("long").alias("m"),
        F.sum("sb").alias("sum_y"),
        F.sum("term").alias("c"),
    )


def slopes_from_bucket_stats(stats: DataFrame, scale: float = RATE_SCALE, series: tuple[str, ...] = ("key",)) -> DataFrame:
    """One row ``key, n, slope`` per key with at least one rate point, zero rule included."""
    terms = _merge_terms(stats, list(series), scale).where(F.col("mb") > 0)
    fitted = terms.groupBy(*series).agg(
        F.sum("mb").cast("long").alias("n"),
        (F.sum("sb") / F.sum("mb")).alias("mean_y"),
        F.sum("term").alias("co_moment"),
    )
    nd = F.col("n").cast("double")
    raw = F.when(F.col("n") > 1, F.col("co_moment") / (nd * (nd * nd - 1) / 12))
    return fitted.select(*series, "n", zero_rule(raw, F.col("n"), F.col("mean_y")).alias("slope"))


def slopes_from_events(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS, scale: float = RATE_SCALE) -> DataFrame:
    """Events ``(key, ts_ms)`` to slopes via bucket moments: one shuffle of the events, one of the bucket table."""
    return slopes_from_bucket_stats(bucket_stats(bucketed_instants(events, bucket_ms), scale), scale)
