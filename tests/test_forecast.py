import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchtrends.operators.forecast import search_forecast
from searchtrends.plans import click_jobs

DAY = 86_400_000
CUTOFF = 20_591 * DAY  # 2026-05-18


def loss(rows, column):
    return sum((r[column] - r.actual) ** 2 / (r.recent + 1) for r in rows)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_closer_than_repeating_the_last_window(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    rows = click_jobs.search_forecast(spark, folder).collect()
    events = [(e.key, e.ts_ms) for e in click_jobs.click_events(spark, folder).collect()]
    recent = Counter(k for k, t in events if CUTOFF - 14 * DAY <= t < CUTOFF)
    actual = Counter(k for k, t in events if CUTOFF <= t < CUTOFF + 14 * DAY)
    assert {r.key: (r.recent, r.actual) for r in rows} == {k: (recent[k], actual[k]) for k, t in events if t < CUTOFF}
    assert len(rows) == len({r.key for r in rows})
    assert all(r.forecast >= 0 for r in rows)
    assert loss(rows, "forecast") <= 0.95 * loss(rows, "recent")


def test_events_after_the_cutoff_change_no_forecast(spark, data_dir):
    events = click_jobs.click_events(spark, os.path.join(data_dir, "sf0.001")).select("key", "ts_ms")
    whole = {r.key: r.forecast for r in search_forecast(events, CUTOFF, 14 * DAY).collect()}
    past = {r.key: r.forecast for r in search_forecast(events.where(F.col("ts_ms") < CUTOFF), CUTOFF, 14 * DAY).collect()}
    assert whole == pytest.approx(past, rel=1e-9)


def test_one_new_key_and_empty_table(spark):
    events = spark.createDataFrame([("tv", CUTOFF - 1), ("tv", CUTOFF), ("later", CUTOFF)], "key string, ts_ms long")
    (row,) = search_forecast(events, CUTOFF, 14 * DAY).collect()
    assert (row.key, row.recent, row.forecast, row.actual) == ("tv", 1, 0.25, 1)
    assert search_forecast(events.where("false"), CUTOFF, 14 * DAY).count() == 0
