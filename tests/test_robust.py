import os
import random
import statistics
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from searchtrends.operators import robust
from searchtrends.plans import click_jobs


def plain(ys):
    """Median of the slopes of all pairs, with the zero rule."""
    slopes = [(b - a) / (j - i) for i, a in enumerate(ys) for j, b in enumerate(ys[i + 1 :], i + 1)]
    slope = statistics.median(slopes) if slopes else 0.0
    return 0.0 if abs(slope) * len(ys) <= 1e-12 * sum(ys) / len(ys) else slope


def invented_series():
    """Made-up rates: noise, many ties, straight lines, a few huge values."""
    r = random.Random(3)
    series = {f"noise {n}": [1000 * r.random() + 0.01 * x for x in range(n)] for n in (1, 2, 3, 90, 201)}
    series |= {"level": [2.0] * 150, "line": [5.0 + 3 * x for x in range(150)], "steps": [float(x // 40) + 1 for x in range(171)]}
    series["freak"] = [1e9 if x % 9 == 4 else 500.0 - x + r.random() for x in range(130)]
    return series


def check(found, series):
    assert sorted(r.key for r in found) == sorted(k for k, ys in series.items() if ys)
    for row in found:
        assert row.n == len(series[row.key])
        assert row.slope == pytest.approx(plain(series[row.key]), rel=1e-10, abs=0), row.key


def table(spark, series):
    rows = [(k, x, y) for k, ys in series.items() for x, y in enumerate(ys)]
    return spark.createDataFrame(rows, "key string, x long, y double").repartition(5)


def test_counting_pairs_finds_the_middle_of_the_listed_slopes(monkeypatch):
    monkeypatch.setattr(robust, "LISTED_POINTS", 2)
    for name, ys in invented_series().items():
        slope = robust.median_slope(np.arange(len(ys), dtype=float), np.array(ys))
        expected = plain(ys)
        assert slope == pytest.approx(expected, rel=1e-12, abs=1e-12 if expected == 0 else 0), name


def test_search_for_a_median_ends_after_few_counts(monkeypatch):
    r = random.Random(9)
    series = {k: ys for k, ys in invented_series().items() if len(ys) > 100}
    series["two levels"] = [float(1000 * (x % 2)) + x * 1e-3 for x in range(204)]  # made-up rates whose slopes lie far apart
    series["noise"] = [1e6 / r.randint(1, 10**6) for _ in range(600)]
    monkeypatch.setattr(robust, "LISTED_POINTS", 2)
    monkeypatch.setattr(robust, "LAST_SLOPES", 500, raising=False)
    counts, signed_pairs = [], robust.signed_pairs
    monkeypatch.setattr(robust, "signed_pairs", lambda *args: counts.append(1) or signed_pairs(*args))
    for name, ys in series.items():
        counts.clear()
        slope, expected = robust.median_slope(np.arange(len(ys), dtype=float), np.array(ys)), plain(ys)
        assert slope == pytest.approx(expected, rel=1e-12, abs=1e-12 if expected == 0 else 0), name
        assert len(counts) <= 16, name


def test_series_of_one_batch_are_solved_in_any_order_of_points(monkeypatch):
    r = random.Random(4)
    series = [[(x, 1000 * r.random()) for x in range(n)] for n in (1, 7, 7, 2, 40, 1, 7, 40, 3)]
    shuffled = [[{"x": x, "y": y} for x, y in r.sample(ys, len(ys))] for ys in series]
    batch = pa.RecordBatch.from_pydict({"key": [None, *map(str, range(8))], "points": pa.array(shuffled, pa.list_(pa.struct({"x": pa.int64(), "y": pa.float64()})))})
    for listed in (1500, 10):
        monkeypatch.setattr(robust, "LISTED_POINTS", listed)
        found = list(robust._solve(iter([batch, batch.slice(0, 0), batch.slice(3)])))
        slopes = [s for b in found for s in b["slope"].to_pylist()]
        assert slopes == pytest.approx([plain([y for _, y in ys]) for ys in series + series[3:]], rel=1e-12)


def test_equals_comparing_all_pairs(spark):
    series = invented_series()
    check(robust.robust_slopes(table(spark, series)).collect(), series)
    assert robust.robust_slopes(table(spark, {"rates": [1.0, 2.0, 100.0, 4.0]})).first().slope == 1
    assert robust.robust_slopes(spark.createDataFrame([], "key string, x long, y double")).count() == 0


def test_series_longer_than_a_task_takes(spark):
    series = invented_series()
    check(robust.robust_slopes(table(spark, series), series_points=100).collect(), series)


def test_a_long_series_is_counted_until_few_slopes_are_left(spark, monkeypatch):
    r = random.Random(5)
    series = {k: ys for k, ys in invented_series().items() if k in ("noise 201", "steps", "line")}
    series["falling"] = [1e6 / r.randint(1, 900) - 3.0 * x for x in range(700)]  # made-up rates with many ties
    monkeypatch.setattr(robust, "LISTED_SLOPES", 400)
    counted, pair_sums = [], robust.pair_sums

    def counting(points, block_points):
        counted.append(points.groupBy("key").count().count())
        return pair_sums(points, block_points)

    monkeypatch.setattr(robust, "pair_sums", counting)
    check(robust.robust_slopes(table(spark, series), series_points=100).collect(), series)
    assert 0 < len(counted) <= 8 and max(counted) <= 2 * len(series)  # two guesses a series, in a few passes


def test_click_table(spark, data_dir):
    for size in ("sf0.001", "odd"):
        folder, series = os.path.join(data_dir, size), defaultdict(list)
        for p in sorted(click_jobs.rate_points(spark, folder).collect()):
            series[p.key].append(p.y)
        check(click_jobs.robust_trend_slopes(spark, folder).collect(), series)
