"""Searches that keep to a time of day or a day of the week."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.functions.expressions import MS_PER_DAY
from searchtrends.operators.series import hits_per_instant

#: Length of each period in ms, and where one starts: day 4 of the epoch was a Monday.
PERIODS = {"day": (MS_PER_DAY, 0), "week": (7 * MS_PER_DAY, 4 * MS_PER_DAY)}
#: Chance reaches this strength (times the instants) once in a thousand keys; a trend alone seldom reaches the other one.
LEAST_EVIDENCE, LEAST_STRENGTH = math.log(1000), 0.1


def search_rhythms(events: DataFrame) -> DataFrame:
    """How strongly each key's instants gather around one time of the day and of the week, and around which.

    Each instant is a vector of length 1 on the circle of its period;
    ``strength`` is the length of their mean and ``peak_ms`` its direction.  Two
    sums per key and period, added up before the shuffle.
    """
    instants = hits_per_instant(events).select("key", "ts_ms")
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(n).alias("length"), F.lit(at).alias("first")) for p, (n, at) in PERIODS.items()])
    placed = instants.select("key", "ts_ms", F.inline(periods))
    turn = F.pmod(F.col("ts_ms") - F.col("first"), F.col("length")) * (2 * math.pi) / F.col("length")
    sums = placed.groupBy("key", "period", "length").agg(F.count("*").alias("instants"), F.avg(F.cos(turn)).alias("east"), F.avg(F.sin(turn)).alias("north"))
    strength = F.sqrt(F.col("east") * F.col("east") + F.col("north") * F.col("north"))
    peak = F.pmod(F.atan2("north", "east") / (2 * math.pi), F.lit(1.0)) * F.col("length")
    regular = (F.col("instants") * F.col("strength") * F.col("strength") >= LEAST_EVIDENCE) & (F.col("strength") >= LEAST_STRENGTH)
    return sums.withColumn("strength", strength).select("key", "period", "instants", "strength", peak.alias("peak_ms"), regular.alias("regular"))
