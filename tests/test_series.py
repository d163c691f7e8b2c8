import random
from fractions import Fraction

import pytest
from conftest import events_df
from pyspark.sql import functions as F

from searchtrends.operators import series, trend
from searchtrends.plans.pipeline import slopes_of

# The sample rows of the small golden: raw search time in epoch ms per normalized key.
GOLDEN = [
    ("hp touchpad", 1313801494837),
    ("hp touchpad", 1313924071886),
    ("hp touchpad", 1315396824753),
    ("hp touchpad", 1314550440642),
    ("touchpad", 1315304907612),
    ("touchpad", 1313916471948),
    ("hp tablet", 1313924877346),
    ("hp tablet", 1314207561317),
    ("tom tom", 1314792635495),
    ("tom tom", 1314792635495),
    ("tom tom", 1314792635495),
    ("lg monitors", 1315528950846),
    ("lg monitors", 1315528950846),
    ("lg monitors", 1315528950846),
    ("zune", 1314275002990),
]


def brute_points(rows):
    """Exact points per key from plain Python: distinct times, counts and rates as fractions."""
    by_key = {}
    for key, ts in rows:
        by_key.setdefault(key, {}).setdefault(ts, 0)
        by_key[key][ts] += 1
    out = {}
    for key, counts in by_key.items():
        times = sorted(counts)
        pts = []
        for i in range(len(times) - 1):
            c0, c1 = counts[times[i]], counts[times[i + 1]]
            pts.append((i, Fraction(10**9) * Fraction(c0 + c1, 2) / (times[i + 1] - times[i])))
        out[key] = pts
    return out


def brute_slope(pts):
    n = len(pts)
    mx = Fraction(sum(x for x, _ in pts), n)
    my = sum(y for _, y in pts) / n
    den = sum((x - mx) ** 2 for x, _ in pts)
    return Fraction(0) if den == 0 else sum((x - mx) * (y - my) for x, y in pts) / den


def test_golden_points_and_slopes(spark):
    events = events_df(spark, GOLDEN)
    points = {(r.key, r.x): r.y for r in series.rate_points(events).collect()}
    assert points[("hp touchpad", 0)] == pytest.approx(1e9 / 122577049, rel=1e-12)
    assert points[("hp touchpad", 1)] == pytest.approx(1e9 / 626368756, rel=1e-12)
    assert points[("hp touchpad", 2)] == pytest.approx(1e9 / 846384111, rel=1e-12)
    assert points[("touchpad", 0)] == pytest.approx(1e9 / 1388435664, rel=1e-12)
    assert points[("hp tablet", 0)] == pytest.approx(1e9 / 282683971, rel=1e-12)
    means = {r.key: (r.mean_x, r.mean_y) for r in trend.rate_means(trend.rate_totals(series.rate_points(events))).collect()}
    assert means["hp touchpad"][0] == 1.0
    assert means["hp touchpad"][1] == pytest.approx(3.6453781247714168, rel=1e-12)
    assert means["touchpad"] == (0.0, pytest.approx(0.720235028477344, rel=1e-12))
    slopes = {r.key: (r.n, r.slope) for r in slopes_of(events).collect()}
    assert set(slopes) == {"hp touchpad", "touchpad", "hp tablet"}
    assert slopes["hp touchpad"][1] == pytest.approx(-3.488318706572149, rel=1e-12)
    assert slopes["touchpad"] == (1, 0.0)
    assert slopes["hp tablet"] == (1, 0.0)


def test_rate_series_keeps_single_instant_keys_with_null(spark):
    got = {r.key: (r.n_points, r.points) for r in series.rate_series(events_df(spark, GOLDEN)).collect()}
    assert got["zune"] == (0, None)
    assert got["tom tom"] == (0, None)
    assert got["hp touchpad"][0] == 3
    assert [p.x for p in got["hp touchpad"][1]] == [0, 1, 2]


def test_duplicate_times_fixture(spark):
    times = [1, 2, 3, 4, 5, 5, 7, 9, 11, 13, 13, 16]
    events = events_df(spark, [("k", t) for t in times])
    ys = [r.y / 1e9 for r in series.rate_points(events).orderBy("x").collect()]
    assert ys == pytest.approx([1, 1, 1, 1.5, 0.75, 0.5, 0.5, 0.75, 0.5], rel=1e-12)
    slope = slopes_of(events).first().slope
    assert slope == pytest.approx(-19 / 240 * 1e9, rel=1e-12)


def test_regression_on_given_points(spark):
    pts = spark.createDataFrame([("k", x, float(y)) for x, y in [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5)]], "key string, x long, y double")
    assert trend.trend_slopes(pts).first().slope == pytest.approx(0.6, rel=1e-12)
    two = spark.createDataFrame(
        [("a", 0, 2500000000 / 196365233), ("a", 1, 625000000 / 422319), ("b", 0, 1000000000 / 666321), ("b", 1, 50000000 / 15529391)],
        "key string, x long, y double",
    )
    got = {r.key: r.slope for r in trend.trend_slopes(two).collect()}
    assert got["a"] == pytest.approx(1467.192565786271, rel=1e-12)
    assert got["b"] == pytest.approx(-1497.558452197748, rel=1e-12)


def test_symmetric_series_is_exactly_flat(spark):
    slopes = slopes_of(events_df(spark, [("k", t) for t in [0, 3, 10, 13]])).collect()
    assert [(r.n, r.slope) for r in slopes] == [(3, 0.0)]


def test_centered_points_agree_with_regression(spark):
    events = events_df(spark, [("a", t) for t in [0, 5, 7, 20, 21, 40, 41, 41]] + [("b", t) for t in [1, 2, 4, 8, 16]])
    points = series.rate_points(events)
    centered = trend.centered_points(points, trend.rate_means(trend.rate_totals(points)))
    by_hand = centered.groupBy("key").agg((F.sum(F.col("dx") * F.col("dy")) / F.sum(F.col("dx") * F.col("dx"))).alias("s"))
    fitted = {r.key: r.slope for r in slopes_of(events).collect()}
    for r in by_hand.collect():
        assert r.s == pytest.approx(fitted[r.key], rel=1e-9)


@pytest.mark.parametrize("bucket_ms", [1, 2, 7, 1000, 3_600_000])
def test_bucketed_ordering_matches_brute_force(spark, bucket_ms):
    rng = random.Random(bucket_ms)
    rows = []
    for key in ["hot", "warm", "cold", ""]:
        n = {"hot": 300, "warm": 40, "cold": 2, "": 5}[key]
        rows += [(key, rng.randrange(-50, 400)) for _ in range(n)]
    events = events_df(spark, rows)
    got = {(r.key, r.x): r.y for r in series.rate_points(events, bucket_ms=bucket_ms).collect()}
    want = {(k, x): float(y) for k, pts in brute_points(rows).items() for x, y in pts}
    assert set(got) == set(want)
    for kx, y in want.items():
        assert got[kx] == pytest.approx(y, rel=1e-12)
    slopes = {r.key: r.slope for r in slopes_of(events, bucket_ms=bucket_ms).collect()}
    for key, pts in brute_points(rows).items():
        if pts:
            assert slopes[key] == pytest.approx(float(brute_slope(pts)), rel=1e-9, abs=1e-6)


def test_slope_properties(spark):
    rng = random.Random(5)
    base = [("k", rng.randrange(0, 10_000)) for _ in range(60)]
    s = slopes_of(events_df(spark, base)).first().slope
    doubled = slopes_of(events_df(spark, base + base)).first().slope
    mirrored = slopes_of(events_df(spark, [(k, -t) for k, t in base])).first().slope
    shifted = slopes_of(events_df(spark, [(k, t + 123_456_789) for k, t in base])).first().slope
    assert doubled == pytest.approx(2 * s, rel=1e-9)
    assert mirrored == pytest.approx(-s, rel=1e-9)
    assert shifted == pytest.approx(s, rel=1e-12)


def test_query_timelines_keep_duplicates(spark):
    got = {r.key: r.times for r in series.query_timelines(events_df(spark, GOLDEN)).collect()}
    assert got["tom tom"] == [1314792635495] * 3
    assert got["hp touchpad"] == sorted(t for k, t in GOLDEN if k == "hp touchpad")
    assert sum(len(v) for v in got.values()) == len(GOLDEN)


@pytest.mark.parametrize("bucket_ms", [1, 3, 50, 600_000])
def test_bucket_moments_agree_with_grouped_regression(spark, bucket_ms):
    from searchtrends.operators.moments import slopes_from_events

    rng = random.Random(17 + bucket_ms)
    rows = []
    for key, n in [("hot", 500), ("mid", 60), ("two", 2), ("one", 1), ("flat", 0)]:
        rows += [(key, rng.randrange(0, 2_000)) for _ in range(n)]
    rows += [("flat", t) for t in [0, 3, 10, 13]]
    events = events_df(spark, rows)
    by_moments = {r.key: (r.n, r.slope) for r in slopes_from_events(events, bucket_ms).collect()}
    by_regression = {r.key: (r.n, r.slope) for r in trend.trend_slopes(series.rate_points(events, bucket_ms)).collect()}
    assert set(by_moments) == set(by_regression)
    for key, (n, slope) in by_regression.items():
        assert by_moments[key][0] == n
        assert by_moments[key][1] == pytest.approx(slope, rel=1e-9, abs=1e-9)
    assert by_moments["flat"] == (3, 0.0)


def test_points_of_a_hot_key_meet_their_mean_in_many_tasks(spark):
    rows = [("hot", t) for t in range(4001)] + [(f"k{i}", t) for i in range(50) for t in range(21)]
    points = series.rate_points(events_df(spark, rows))
    means = trend.rate_means(trend.rate_totals(points))
    split = trend.centered_points(points, means, block_points=100)
    whole = trend.centered_points(points, means)
    sums = lambda df: {r.key: (r.n, r.x, r.dx) for r in df.groupBy("key").agg(F.count("*").alias("n"), F.sum("x").alias("x"), F.sum(F.abs("dx")).alias("dx")).collect()}
    assert sums(split) == sums(whole) and sums(split)["hot"][:2] == (4000, 4000 * 3999 // 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shares = trend.centered_points(points, means, block_points=100).where("key = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(shares) >= 6 and max(r["count"] for r in shares) <= 2000


def test_only_series_of_hot_keys_are_cut_into_time_buckets(spark):
    rng = random.Random(12)
    rows = [("hot", rng.randrange(5000)) for _ in range(3000)] + [(None, rng.randrange(5000)) for _ in range(30)]
    rows += [(f"k{i}", rng.randrange(5000)) for i in range(200) for _ in range(rng.randrange(1, 9))]
    events = events_df(spark, rows + rows[-50:])
    buckets = series._bucketed_hot_keys(events, 100).groupBy("key").agg(F.countDistinct("bucket").alias("n")).collect()
    assert {r.key: r.n for r in buckets if r.n > 1} == {"hot": 50}
    points = [sorted(map(repr, series.rate_points(events, 100, split_all=split).collect())) for split in (True, False)]
    assert points[0] == points[1] and any("key=None" in p for p in points[0])
    assert series.rate_points(events_df(spark, []), split_all=False).count() == 0


def test_points_are_ordered_once_before_their_means_are_taken(spark, data_dir):
    from searchtrends.plans import click_jobs

    plan = click_jobs.centered_points(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
