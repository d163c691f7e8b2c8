"""The earlier trend metric: waiting time between consecutive searches of a key.

Gaps are taken between consecutive *events* (equal times are not merged,
so repeated times give gaps of 0).  Both the gap rows and the gap slopes
are derived from the ordered instants of ``series.ordered_events``: an
instant with ``hits = c`` and ``events_before = E`` starts ``c - 1`` zero
gaps at ``x = E .. E + c - 2`` and, unless it is the key's last instant,
the gap to the next instant at ``x = E + c - 1``.  This keeps hot keys
split across tasks exactly as for the rate series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.operators.report import gap_explanations
from searchtrends.operators.series import DEFAULT_BUCKET_MS, ordered_events


def arrival_gaps(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per event with a following event of its key: ``key, x, gap_ms``."""
    ordered = ordered_events(events, bucket_ms)
    j = F.explode(F.sequence(F.lit(0).cast("long"), F.col("hits") - F.lit(1))).alias("j")
    expanded = ordered.select("key", "ts_ms", "hits", "events_before", "next_ts_ms", j)
    is_last_copy = F.col("j") == F.col("hits") - F.lit(1)
    return expanded.where(~is_last_copy | F.col("next_ts_ms").isNotNull()).select(
        "key",
        (F.col("events_before") + F.col("j")).alias("x"),
        F.when(is_last_copy, F.col("next_ts_ms") - F.col("ts_ms")).otherwise(F.lit(0).cast("long")).alias("gap_ms"),
    )


def gap_slopes(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Least-squares slope of gap on index, for keys with at least two gaps.

    With ``n`` gaps, ``x = 0..n-1``: ``6 * (2 * sum(x * gap) - (n - 1) * sum(gap)) / (n * (n^2 - 1))``.
    Zero gaps add nothing to either sum, so only one term per instant is
    aggregated; sums are exact decimals and the division is done once.
    """
    ordered = ordered_events(events, bucket_ms)
    dec = "decimal(38,0)"
    gap = (F.col("next_ts_ms") - F.col("ts_ms")).cast(dec)
    x_last = (F.col("events_before") + F.col("hits") - F.lit(1)).cast(dec)
    sums = ordered.groupBy("key").agg(
        F.sum("hits").cast("long").alias("events"),
        F.sum(F.coalesce(gap, F.lit(0).cast(dec))).alias("s_gap"),
        F.sum(F.coalesce(x_last * gap, F.lit(0).cast(dec))).alias("s_xgap"),
    )
    n = F.col("events") - F.lit(1)
    num = F.lit(6).cast(dec) * (F.lit(2).cast(dec) * F.col("s_xgap") - (n - F.lit(1)).cast(dec) * F.col("s_gap"))
    den = n.cast(dec) * (n.cast(dec) * n.cast(dec) - F.lit(1).cast(dec))
    return sums.where(n >= 2).select(
        "key", n.alias("n"), (num.cast("double") / den.cast("double")).alias("slope")
    )


def gap_report(slopes: DataFrame, k: int = 10) -> DataFrame:
    """Two lists of k keys: ``growing`` (smallest slopes) and ``declining`` (largest).

    No sign filter, so a key may be in both lists.
    """
    from pyspark.sql import Window

    def top(order, label):
        rows = slopes.orderBy(*order).limit(k)
        return rows.select(
            F.lit(label).alias("list"),
            F.row_number().over(Window.orderBy(*order)).alias("rank"),
            "key",
            "slope",
        )

    growing = top([F.col("slope").asc(), F.col("key").asc()], "growing")
    declining = top([F.col("slope").desc(), F.col("key").asc()], "declining")
    return gap_explanations(growing.unionByName(declining)).select("list", "rank", "key", "slope", "explanation")
