"""How often each search will be made in the next days, learned from how earlier days followed from the days before them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.sources.staging import stage

#: Windows before the forecast one that it rests on.
PAST = 4


def _weights(counts: DataFrame) -> np.ndarray:
    """What each past window, and a constant, adds to the forecast: the best fit for the last known window.

    Squared errors count by ``1 / (events of the window before + 1)``, so that much-searched keys don't decide alone.
    The fit leans slightly towards the plain mean of the past windows, which is what it is without any data.
    """
    terms = [F.col(f"w{i + 2}").cast("double") for i in range(PAST)] + [F.lit(1.0)]
    scale = 1 / (F.col("w2") + 1)
    sums = [F.sum(scale * a * b) for a in terms for b in [*terms, F.col("w1")]]
    found = np.array([v or 0.0 for v in counts.where("known_before").agg(*sums).first()]).reshape(len(terms), -1)
    mean = np.append(np.full(PAST, 1 / PAST), 0.0)
    return np.linalg.solve(found[:, :-1] + np.eye(len(terms)), found[:, -1] + mean)


def search_forecast(events: DataFrame, cutoff_ms: int, window_ms: int) -> DataFrame:
    """Expected events per key in the window from ``cutoff_ms`` on: ``key, recent, forecast, actual``.

    Covers every key searched before the cutoff.  ``recent`` counts its events in the window before the cutoff and
    ``actual`` those in the window after it, to measure the forecast by; the forecast itself sees no event after the cutoff.
    It is a weighted sum of the key's last windows.  The weights are the same for all keys and are learned one
    window earlier, where the outcome is known.
    """
    window = F.floor((cutoff_ms + window_ms - 1 - F.col("ts_ms")) / window_ms)  # 0 after the cutoff, 1 before it, ...
    counts = events.where(F.col("ts_ms") < cutoff_ms + window_ms).groupBy("key").agg(
        *[F.count_if(window == i).alias(f"w{i}") for i in range(PAST + 2)],
        F.max(window).alias("first"),
    )
    counts = stage(counts.where("first > 0").withColumn("known_before", F.col("first") > 1), "window-counts")
    *weights, constant = _weights(counts).tolist()
    expected = sum((F.col(f"w{i + 1}") * w for i, w in enumerate(weights)), F.lit(constant))
    return counts.select("key", F.col("w1").alias("recent"), F.greatest(expected, F.lit(0.0)).alias("forecast"), F.col("w0").alias("actual"))
