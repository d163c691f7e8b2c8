"""Per-key activity tables, data-quality checks and cheap approximate summaries.

These answer the questions asked before or beside a trend run: how is
interest spread over keys (skew), what does normalization merge, which
clicks carry unknown categories, and how do keys move per day or week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtrends.functions.expressions import MS_PER_DAY, normalize_key
from searchtrends.operators.series import DEFAULT_BUCKET_MS, hits_per_instant


def key_activity_summary(events: DataFrame) -> DataFrame:
    """Per key: events, distinct instants, first and last time, and whether it can carry a trend."""
    return (
        hits_per_instant(events)
        .groupBy("key")
        .agg(
            F.sum("hits").cast("long").alias("events"),
            F.count(F.lit(1)).alias("instants"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
        .withColumn("rankable", F.col("instants") >= 3)
    )


def series_length_histogram(events: DataFrame) -> DataFrame:
    """How many keys (and events) have each number of distinct instants."""
    per_key = hits_per_instant(events).groupBy("key").agg(
        F.count(F.lit(1)).alias("instants"), F.sum("hits").alias("events")
    )
    return per_key.groupBy("instants").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("events").cast("long").alias("events")
    )


def day_of(ts_ms_col: str = "ts_ms"):
    """Calendar date of an epoch-ms wall-clock time, without any zone shift."""
    return F.date_from_unix_date(F.floor(F.col(ts_ms_col) / F.lit(MS_PER_DAY)).cast("int"))


def daily_key_hits(events: DataFrame) -> DataFrame:
    """Searches per key and calendar day: ``hits`` (events) and ``instants`` (distinct ms)."""
    return (
        hits_per_instant(events)
        .withColumn("day", day_of())
        .groupBy("key", "day")
        .agg(F.sum("hits").cast("long").alias("hits"), F.count(F.lit(1)).alias("instants"))
    )


def hot_search_keys(events: DataFrame, k: int = 20) -> DataFrame:
    """The k keys with most events, their share of all events and distinct instants."""
    total = events.select(F.count(F.lit(1))).scalar()
    per_key = hits_per_instant(events).groupBy("key").agg(
        F.sum("hits").cast("long").alias("events"), F.count(F.lit(1)).alias("instants")
    )
    order = [F.col("events").desc(), F.col("key").asc()]
    top = per_key.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "key",
        "events",
        (F.col("events") / total).alias("share"),
        "instants",
    )


def query_surface_forms(clicks: DataFrame) -> DataFrame:
    """Each raw spelling with the key it folds into, its clicks and the key's clicks."""
    forms = (
        clicks.where(F.col("query").isNotNull())
        .groupBy("query")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .withColumn("key", normalize_key("query"))
    )
    per_key = forms.groupBy("key").agg(F.sum("clicks").cast("long").alias("key_clicks"))
    return forms.join(per_key, "key", "inner").select("key", "query", "clicks", "key_clicks")


def empty_key_queries(clicks: DataFrame) -> DataFrame:
    """Raw search strings that normalize to the empty key, with clicks and timed clicks."""
    return (
        clicks.where(F.col("query").isNotNull())
        .groupBy("query")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count("query_time").alias("timed"),
        )
        .where(normalize_key("query") == F.lit(""))
    )


def unknown_category_clicks(clicks: DataFrame, categories: DataFrame) -> DataFrame:
    """Category values of clicks that match no category code, with counts and click-time span.

    Clicks are aggregated per category before the anti-join, so only one
    row per distinct category meets the category list.
    """
    per_category = clicks.groupBy("category").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
    )
    codes = categories.select(F.col("category_code").alias("category"))
    return per_category.join(codes, "category", "left_anti")


def flag_unknown_categories(clicks: DataFrame, categories: DataFrame) -> DataFrame:
    """Clicks with a boolean ``known_category``, for routing unknown codes to a quarantine table."""
    codes = categories.select(F.col("category_code").alias("category"), F.lit(True).alias("known_category")).distinct()
    return clicks.join(codes, "category", "left").withColumn(
        "known_category", F.coalesce("known_category", F.lit(False))
    )


def approx_distinct_keys(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys and distinct (key, ms) instants, and the exact event count."""
    return events.agg(
        F.approx_count_distinct("key", rsd).alias("keys"),
        F.approx_count_distinct(F.struct("key", "ts_ms"), rsd).alias("instants"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_instants_per_key(events: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per key: exact events and an estimate of distinct instants, never above the events.

    The sketch lists its values while they are few, so short series are
    counted exactly and take little memory; ``log2_size`` is the logarithm
    of the size that it grows to.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("ts_ms", log2_size))
    per_key = events.groupBy("key").agg(F.count(F.lit(1)).alias("events"), sketch.alias("estimate"))
    return per_key.select("key", "events", F.least("estimate", "events").alias("instants"))


def approx_hot_keys(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all events, with their event counts.

    Per-key counts are combined map-side before the shuffle, so each task
    ships at most one row per key it has seen; the total is a scalar
    subquery.
    """
    total = events.select(F.count(F.lit(1))).scalar()
    per_key = events.groupBy("key").agg(F.count(F.lit(1)).alias("events"))
    return per_key.where(F.col("events") >= F.lit(share) * total)


def approx_rate_quantiles(points: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per key: exact point count and approximate median and 90th percentile of the rates."""
    q = F.percentile_approx("y", [0.5, 0.9], accuracy)
    return points.groupBy("key").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "key", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def ordering_task_load(events: DataFrame, bucket_ms: int | None = None) -> DataFrame:
    """Per key: instants, time buckets and the largest bucket, the size of its biggest ordering task.

    The series operators order a key's instants inside time buckets; this
    shows how large those groups get, to choose the bucket width.
    """
    width = bucket_ms or DEFAULT_BUCKET_MS
    per_bucket = (
        hits_per_instant(events)
        .withColumn("bucket", F.floor(F.col("ts_ms") / F.lit(width)).cast("long"))
        .groupBy("key", "bucket")
        .agg(F.count(F.lit(1)).alias("instants"))
    )
    return per_bucket.groupBy("key").agg(
        F.sum("instants").cast("long").alias("instants"),
        F.count(F.lit(1)).alias("buckets"),
        F.max("instants").alias("largest_bucket"),
    )
