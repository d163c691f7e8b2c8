"""Summaries stored once per key and span of days, from which any range or set of days is answered without the events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.functions.expressions import MS_PER_DAY
from searchtrends.operators.moments import bucket_stats, merge_stats, slopes_from_bucket_stats
from searchtrends.operators.series import DEFAULT_BUCKET_MS, bucketed_instants, ordered_events, rate_expr
from searchtrends.sources.staging import stage

EPOCH = dt.date(1970, 1, 1)
#: Size parameter of the stored rate sketches: the larger, the smaller the rank error (about 0.4 % at 800).
SKETCH_K = 800


def day_number(ts_ms="ts_ms"):
    """Days since 1970-01-01 of a time in ms."""
    return F.floor(F.col(ts_ms) / F.lit(MS_PER_DAY))


def span_summaries(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Regression moments of each key over spans of 1, 2, 4, ... days: ``key, level, span`` and the columns of ``bucket_stats``.

    Span ``s`` of level ``l`` covers the days from ``s * 2**l`` on.  Moments are built up from ten-minute buckets,
    which must divide the day, then from days, so no task sees more of a hot key than one bucket's instants
    or its list of days.  A key has one row per level for each span with a search.
    """
    buckets = bucket_stats(bucketed_instants(events, bucket_ms)).withColumn("day", day_number("first_ts"))
    days = stage(merge_stats(buckets, ["key", "day"]).withColumnRenamed("day", "bucket"), "day-summaries")
    ends = days.agg(F.min("bucket").alias("first"), F.max("bucket").alias("last")).first()
    levels = (ends["first"] ^ ends["last"]).bit_length() if ends["first"] is not None else 0
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    placed = days.select("*", level).withColumn("span", F.expr("shiftright(bucket, level)"))
    return merge_stats(placed, ["key", "level", "span"])


def spans_of(start: dt.date, end: dt.date, levels: int) -> list[tuple[int, int]]:
    """The fewest spans ``(level, span)`` that cover the days from ``start`` up to but without ``end``."""
    at, stop, found = (start - EPOCH).days, (end - EPOCH).days, []
    while at < stop:
        level = 0
        while level < levels and at % (2 << level) == 0 and at + (2 << level) <= stop:
            level += 1
        found.append((level, at >> level))
        at += 1 << level
    return found


def slopes_of_ranges(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Slopes of each range of days as though no other searches existed: ``range_start, range_end, key, n, slope``.

    A range reads at most two spans of each level per key.
    """
    levels = summaries.agg(F.max("level")).first()[0] or 0
    wanted = [(start, end, level, span) for start, end in dict.fromkeys(ranges) for level, span in spans_of(start, end, levels)]
    spans = summaries.sparkSession.createDataFrame(wanted, "range_start date, range_end date, level int, span long")
    parts = summaries.join(F.broadcast(spans), ["level", "span"]).withColumn("bucket", F.col("first_ts"))
    series = ("range_start", "range_end", "key")
    return slopes_from_bucket_stats(parts, series=series)


def rate_sketches(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """A quantile sketch of each key's rates for each day on which their gaps began: ``key, day, n, sketch``."""
    points = ordered_events(events, bucket_ms).where(F.col("next_ts_ms").isNotNull())
    day = F.date_add(F.lit(EPOCH), day_number().cast("int"))
    rates = points.select("key", day.alias("day"), rate_expr().alias("y"))
    return rates.groupBy("key", "day").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("y", F.lit(SKETCH_K)).alias("sketch"))


def rate_quantiles(sketches: DataFrame, days, shares: dict[str, float]) -> DataFrame:
    """Rates at the given shares of each key's points on each set of days; ``days`` names a day's set, null for none."""
    kept = sketches.withColumn("days", days).where(F.col("days").isNotNull())
    merged = kept.groupBy("key", "days").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in shares.items()]
    return merged.select("key", "days", "n", *found)
