import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest
from conftest import events_df
from pyspark.sql import functions as F

from searchtrends.operators import series, summaries
from searchtrends.plans import click_jobs
from searchtrends.plans.pipeline import slopes_in_range

DAY = 86_400_000


def test_any_range_equals_slopes_of_its_events_alone(spark):
    r = random.Random(3)
    rows = [("hot", r.randrange(-3 * DAY, 40 * DAY)) for _ in range(900)] + [("cold", r.randrange(0, 40 * DAY)) for _ in range(12)]
    rows += [("twice", 5 * DAY), ("twice", 5 * DAY), ("twice", 17 * DAY), ("once", 9 * DAY)] + rows[:50]
    events = events_df(spark, rows)
    stored = summaries.span_summaries(events, bucket_ms=DAY // 4)
    day = lambda n: summaries.EPOCH + dt.timedelta(days=n)
    ranges = [(a, a + n) for a, n in [(-3, 43), (0, 1), (5, 13), (7, 31), (16, 16), (39, 100), (50, 2), (-9, 7)]]
    found = defaultdict(dict)
    for x in summaries.slopes_of_ranges(stored, [(day(a), day(b)) for a, b in ranges]).collect():
        found[x.range_start, x.range_end][x.key] = (x.n, x.slope)
    for a, b in ranges:
        expected = {x.key: (x.n, x.slope) for x in slopes_in_range(events, a * DAY, b * DAY).collect()}
        own = found[day(a), day(b)]
        assert own.keys() == expected.keys()
        for key, (n, slope) in expected.items():
            assert own[key][0] == n and own[key][1] == pytest.approx(slope, rel=1e-9, abs=1e-12)


def test_ranges_read_few_spans_and_cover_each_day_once():
    for start, size in [(0, 1), (3, 200), (64, 64), (1, 127), (20_000, 91)]:
        day = summaries.EPOCH + dt.timedelta(days=start)
        spans = summaries.spans_of(day, day + dt.timedelta(days=size), 8)
        covered = [d for level, span in spans for d in range(span << level, (span + 1) << level)]
        assert covered == list(range(start, start + size)) and len(spans) <= 16


def test_ranges_over_the_click_table(spark, data_dir):
    for size in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, size)
        found = click_jobs.trend_slopes_any_range(spark, folder).where("range_start = '2026-04-01'").collect()
        expected = {r.key: (r.n, r.slope) for r in click_jobs.trend_slopes_in_range(spark, folder).collect()}
        assert len(found) == len(expected)
        assert all(expected[r.key] == (r.n, pytest.approx(r.slope, rel=1e-9, abs=1e-12)) for r in found)


def test_quantiles_of_any_days_are_close_in_rank(spark, data_dir):
    events = click_jobs._events(spark, os.path.join(data_dir, "sf0.01"))
    points = series.interval_rates(series.adjacent_instants(series.hits_per_instant(events)))
    rates = defaultdict(list)
    for r in points.select("key", F.weekday(F.timestamp_millis("ts_ms")).alias("d"), "y").collect():
        rates[r.key, "weekday" if r.d < 5 else "weekend"].append(r.y)
    found = click_jobs.rate_quantiles_any_days(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert {(r.key, r.days) for r in found} == rates.keys()
    for r in found:
        own = sorted(rates[r.key, r.days])
        assert r.n == len(own)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, y in enumerate(own, 1) if y == value]
            assert ranks and min(abs(i - math.ceil(share * r.n)) for i in ranks) <= 0.02 * r.n + 1


def test_empty_table(spark):
    events = events_df(spark, [])
    assert summaries.slopes_of_ranges(summaries.span_summaries(events), [(dt.date(2026, 1, 1), dt.date(2026, 2, 1))]).count() == 0
    assert summaries.rate_sketches(events).count() == 0
