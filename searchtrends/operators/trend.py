"""Least-squares trends of rate series and the rankings built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtrends.sources.staging import stage

# A fitted slope this small against the mean rate is rounding noise of a
# series whose exact slope is 0 (for example a symmetric series).
ZERO_TOLERANCE = 1e-12

INCREASING = "increasing"
DECLINING = "declining"


def rate_totals(points: DataFrame) -> DataFrame:
    """Sum and count of the rates of every key that has at least one point."""
    return points.groupBy("key").agg(F.sum("y").alias("sum_y"), F.count(F.lit(1)).alias("n"))


def rate_means(totals: DataFrame) -> DataFrame:
    """Mean index ``(n - 1) / 2`` and unweighted mean rate ``sum_y / n`` per key."""
    return totals.select(
        "key",
        ((F.col("n") - F.lit(1)) / F.lit(2)).cast("double").alias("mean_x"),
        (F.col("sum_y") / F.col("n")).alias("mean_y"),
    )


def fittable_keys(totals: DataFrame, min_points: int = 1) -> DataFrame:
    """Totals of the keys with at least ``min_points`` rate points."""
    return totals.where(F.col("n") >= F.lit(min_points))


def centered_points(points: DataFrame, means: DataFrame, block_points: int = 100_000) -> DataFrame:
    """Each point with its deviations ``dx``, ``dy`` from its key's means.

    ``sum(dx * dy) / sum(dx * dx)`` per key is the raw least-squares slope.
    A key's means are repeated for every ``block_points`` of its points, and
    points meet them by key and block, so the points of a hot key are dealt
    out over many tasks.
    """
    last_block = F.floor(F.col("mean_x") * 2 / block_points)  # the last x is twice the mean
    repeated = means.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
    placed = points.withColumn("block", F.floor(F.col("x") / block_points))
    return placed.join(repeated, ["key", "block"]).select(
        "key",
        "x",
        "y",
        (F.col("x") - F.col("mean_x")).alias("dx"),
        (F.col("y") - F.col("mean_y")).alias("dy"),
    )


def zero_rule(raw_slope, n, mean_y):
    """The slope with rounding noise of an exactly flat fit set to 0, and 0 for a single point."""
    return (
        F.when((n == F.lit(1)) | raw_slope.isNull(), F.lit(0.0))
        .when(F.abs(raw_slope) * n <= F.lit(ZERO_TOLERANCE) * mean_y, F.lit(0.0))
        .otherwise(raw_slope)
    )


def trend_slopes(points: DataFrame) -> DataFrame:
    """Least-squares slope of ``y`` on ``x`` per key, with its point count ``n``.

    A grouped regression aggregate: partial sums are merged across tasks,
    so a hot key never has to sit in one task.  The slope is 0 for one
    point, and for fits flat within rounding error (``ZERO_TOLERANCE``).
    """
    fitted = points.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("mean_y"),
        F.regr_slope("y", "x").alias("raw_slope"),
    )
    return fitted.select("key", "n", zero_rule(F.col("raw_slope"), F.col("n"), F.col("mean_y")).alias("slope"))


def direction_of(slope_col="slope"):
    s = F.col(slope_col)
    return F.when(s < 0, F.lit(DECLINING)).when(s > 0, F.lit(INCREASING))


def trend_direction(slopes: DataFrame) -> DataFrame:
    """Keys with a non-zero slope, labelled increasing or declining."""
    return slopes.where(F.col("slope") != 0).withColumn("direction", direction_of())


def flat_trend_keys(slopes: DataFrame) -> DataFrame:
    """Keys with a rate series but a slope of exactly 0, and why."""
    return slopes.where(F.col("slope") == 0).select(
        "key", "n", F.when(F.col("n") == 1, F.lit("single_point")).otherwise(F.lit("level")).alias("reason")
    )


def _top(slopes: DataFrame, k: int, growing: bool) -> DataFrame:
    if growing:
        order = [F.col("slope").desc(), F.col("key").asc()]
        kept = slopes.where(F.col("slope") > 0)
        label = INCREASING
    else:
        order = [F.col("slope").asc(), F.col("key").asc()]
        kept = slopes.where(F.col("slope") < 0)
        label = DECLINING
    # orderBy + limit plans as a bounded top-k (TakeOrderedAndProject);
    # the window then numbers at most k rows.
    top = kept.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "key",
        "n",
        "slope",
        F.lit(label).alias("direction"),
    )


def top_growing(slopes: DataFrame, k: int = 10) -> DataFrame:
    """Up to k keys with the largest positive slopes, ties by key."""
    return _top(slopes, k, True)


def top_declining(slopes: DataFrame, k: int = 10) -> DataFrame:
    """Up to k keys with the most negative slopes, ties by key."""
    return _top(slopes, k, False)


def ranked_trends(slopes: DataFrame, k: int = 10, min_points: int = 1) -> DataFrame:
    """Both rankings in one pass: ``direction, rank, key, n, slope``.

    A row-number window per direction filtered to ``rank <= k`` is planned
    with a partial group limit before the shuffle, so every task sends at
    most k rows per direction and the slopes are computed once for both lists.
    """
    kept = slopes.where(F.col("slope") != 0)
    if min_points > 1:
        kept = kept.where(F.col("n") >= F.lit(min_points))
    direction = direction_of()
    # Ascending in this value puts the steepest trend of either direction first.
    steepness = F.when(F.col("slope") < 0, F.col("slope")).otherwise(-F.col("slope"))
    by_direction = Window.partitionBy("direction").orderBy(steepness.asc(), F.col("key").asc())
    return (
        kept.withColumn("direction", direction)
        .withColumn("rank", F.row_number().over(by_direction))
        .where(F.col("rank") <= F.lit(k))
        .select("direction", "rank", "key", "n", "slope")
    )


def trend_ranking_full(slopes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every key with a non-zero slope ranked within its direction, 1, 2, 3, ...

    A global rank needs a total order.  Rather than a window without a
    partition (one task for all keys), rows are range-partitioned on the
    ranking order, numbered inside each partition, and shifted by the row
    counts of the earlier partitions.  That offset table has one row per
    partition, so broadcasting it is bounded by the partition count.

    The range bounds come from a sample, so two executions of the range
    exchange may split the rows differently.  The numbered rows are
    therefore written once to the shared checkpoint folder, and both the
    offset table and the numbering read that one written table.
    """
    spark = slopes.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Declining first, by slope ascending; then increasing, by slope descending.
    ordered = (
        slopes.where(F.col("slope") != 0)
        .select(
            "key",
            "n",
            "slope",
            F.when(F.col("slope") < 0, F.lit(0)).otherwise(F.lit(1)).alias("dir_ord"),
            F.when(F.col("slope") < 0, F.col("slope")).otherwise(-F.col("slope")).alias("order_value"),
        )
        .repartitionByRange(n_parts, "dir_ord", "order_value", "key")
        .sortWithinPartitions("dir_ord", "order_value", "key")
        .select(
            "*",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    ordered = stage(
        ordered.select(
            "key",
            "n",
            "slope",
            "dir_ord",
            "part",
            (F.col("row_id") - F.shiftleft(F.col("part").cast("long"), 33)).alias("local_pos"),
        ),
        "full-ranking",
    )
    counts = ordered.groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col("dir_ord") == 0, 1).otherwise(0)).alias("declining")
    )
    by_part = Window.orderBy("part")
    offsets = counts.select(
        "part",
        F.coalesce(F.sum("rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("declining").over(Window.partitionBy()).alias("declining_total"),
    )
    joined = ordered.join(F.broadcast(offsets), "part", "inner")
    position = F.col("before") + F.col("local_pos") + F.lit(1)
    rank = F.when(F.col("dir_ord") == 0, position).otherwise(position - F.col("declining_total"))
    return joined.select(
        F.when(F.col("dir_ord") == 0, F.lit(DECLINING)).otherwise(F.lit(INCREASING)).alias("direction"),
        rank.cast("long").alias("rank"),
        "key",
        "n",
        "slope",
    )
