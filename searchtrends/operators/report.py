"""Trends in words: periods, one-sentence explanations and the ranked text report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtrends.functions.expressions import RATE_SCALE, double_text, duration_text, period_millis
from searchtrends.operators.trend import DECLINING, INCREASING, direction_of

# Fixed wording of the report and the explanation sentence.
EXPLAIN_PREFIX = 'The average number of users per millisecond that search for "'
EXPLAIN_MIDDLE = '"appears to be '
EXPLAIN_EVERY = " by 1 every "
GROWING_HEADING = "Top {k} fastest growing searches:"
DECLINING_HEADING = "Top {k} fastest declining searches:"
KEY_LINE = " " * 18 + "Search string: ["
CHANGE_LINE = "  dU/dt² in Change in interest over msec²: ["
EXPLANATION_LINE = "    Explanation: "


def trend_periods(slopes: DataFrame, scale: float = RATE_SCALE) -> DataFrame:
    """For each non-zero slope, the whole ms it takes the rate to change by one, and that in words."""
    return slopes.where(F.col("slope") != 0).select(
        "*", period_millis("slope", scale).alias("period_ms")
    ).withColumn("period_text", duration_text("period_ms"))


def explain_trends(slopes: DataFrame, scale: float = RATE_SCALE) -> DataFrame:
    """Each non-zero trend with its unscaled change per ms and an explanation sentence."""
    periods = trend_periods(slopes, scale)
    direction = F.when(F.col("slope") < 0, F.lit(DECLINING)).otherwise(F.lit(INCREASING))
    return periods.select(
        "*",
        (F.col("slope") / F.lit(scale)).alias("change"),
        direction.alias("direction_word"),
    ).withColumn(
        "explanation",
        F.concat(
            F.lit(EXPLAIN_PREFIX),
            F.col("key"),
            F.lit(EXPLAIN_MIDDLE),
            F.col("direction_word"),
            F.lit(EXPLAIN_EVERY),
            F.col("period_text"),
        ),
    )


def trend_report(ranked: DataFrame, k: int = 10, scale: float = RATE_SCALE) -> DataFrame:
    """Report lines ``(line_no, line)`` for ranked trends (``direction, rank, key, slope``).

    Growing heading, a blank line and four lines per growing entry; four
    blank lines; declining heading, a blank line and the declining entries.
    Only the at most 2k ranked rows and a few fixed lines are numbered, so
    the single ordering window here is bounded by k.
    """
    spark = ranked.sparkSession
    entries = explain_trends(ranked, scale).select(
        F.when(F.col("direction") == INCREASING, F.lit(1)).otherwise(F.lit(3)).alias("section"),
        F.col("rank").cast("long").alias("pos"),
        F.array(
            F.concat(F.lit(KEY_LINE), F.col("key"), F.lit("]")),
            F.concat(F.lit(CHANGE_LINE), double_text("change"), F.lit("]")),
            F.concat(F.lit(EXPLANATION_LINE), F.col("explanation")),
            F.lit(""),
        ).alias("lines"),
    )
    entry_lines = entries.select("section", "pos", F.posexplode("lines").alias("sub", "line"))
    fixed = spark.createDataFrame(
        [
            (0, 0, 0, GROWING_HEADING.format(k=k)),
            (0, 0, 1, ""),
            (2, 0, 0, ""),
            (2, 0, 1, ""),
            (2, 0, 2, ""),
            (2, 0, 3, ""),
            (2, 0, 4, DECLINING_HEADING.format(k=k)),
            (2, 0, 5, ""),
        ],
        "section int, pos long, sub int, line string",
    )
    lines = fixed.unionByName(entry_lines.select(F.col("section").cast("int"), "pos", F.col("sub").cast("int"), "line"))
    order = Window.orderBy("section", "pos", "sub")
    return lines.select(F.row_number().over(order).cast("int").alias("line_no"), "line")


def gap_explanations(slopes: DataFrame) -> DataFrame:
    """Words for a waiting-time trend: how much less or longer the next search takes."""
    period = F.floor(F.abs(F.col("slope"))).cast("long")
    word = F.when(F.col("slope") < 0, F.lit("less")).otherwise(F.lit("longer"))
    return slopes.withColumn(
        "explanation",
        F.concat(
            F.lit('Every time someone searches for "'),
            F.col("key"),
            F.lit('", it will statistically take '),
            duration_text(period),
            word,
            F.lit(" for the next person to search for it"),
        ),
    )


__all__ = [
    "trend_periods",
    "explain_trends",
    "trend_report",
    "gap_explanations",
    "direction_of",
]
