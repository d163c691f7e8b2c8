import math
import os
import random
from collections import Counter, defaultdict

import pytest

from searchtrends.operators.significance import trend_significance
from searchtrends.plans import click_jobs


def plain(series, share=0.05):
    out = {}
    for key, ys in series.items():
        n = len(ys)
        if n > 1:
            s = sum((b > a) - (b < a) for i, a in enumerate(ys) for b in ys[i + 1 :])
            v = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in Counter(ys).values())) / 18
            z = (s - (s > 0) + (s < 0)) / math.sqrt(v) if s else 0.0
            out[key] = (n, s, z, math.erfc(abs(z) / math.sqrt(2)))
    ps = sorted(x[3] for x in out.values())
    limit = max((p for i, p in enumerate(ps) if p <= share * sum(q <= p for q in ps) / len(ps)), default=-1)
    return {key: (n, s, z, p <= limit) for key, (n, s, z, p) in out.items()}


def same(found, expected):
    assert {r.key for r in found} == expected.keys()
    for r in found:
        n, s, z, significant = expected[r.key]
        assert (r.n, r.s, r.significant) == (n, s, significant), r.key
        assert r.z == pytest.approx(z, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("block", [7, 64, 1 << 16])
def test_equals_comparing_all_pairs(spark, block):
    r = random.Random(block)
    series = {f"k{i}": [r.choice([r.random(), 0.5, 1.0]) + i % 3 * 0.02 * x for x in range(r.choice([1, 2, 3, 8, 70, 150]))] for i in range(60)}
    series |= {"level": [2.0] * 100, "rising": [float(x) for x in range(100)], "falling": [-float(x // 3) for x in range(99)]}
    points = spark.createDataFrame([(k, x, y) for k, ys in series.items() for x, y in enumerate(ys)], "key string, x long, y double").repartition(5)
    same(trend_significance(points, block_points=block).collect(), plain(series))


def test_click_table_and_empty_table(spark, data_dir):
    for size in ("sf0.001", "odd"):
        folder, series = os.path.join(data_dir, size), defaultdict(list)
        for p in sorted(click_jobs.rate_points(spark, folder).collect()):
            series[p.key].append(p.y)
        same(click_jobs.trend_significance(spark, folder).collect(), plain(series))
    assert trend_significance(spark.createDataFrame([], "key string, x long, y double")).count() == 0
