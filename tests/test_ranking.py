import random

from pyspark.sql import functions as F

from searchtrends.operators import trend


def slopes_df(spark, rows):
    return spark.createDataFrame(rows, "key string, n long, slope double")


def test_top_lists_order_by_value_then_key(spark):
    s = slopes_df(spark, [("a", 3, 0.2), ("b", 3, 0.7), ("c", 3, 0.7), ("d", 3, 0.0), ("e", 4, -1.0), ("f", 4, -1.0)])
    growing = [(r["rank"], r.key, r.direction) for r in trend.top_growing(s, 10).collect()]
    assert growing == [(1, "b", "increasing"), (2, "c", "increasing"), (3, "a", "increasing")]
    declining = [(r["rank"], r.key) for r in trend.top_declining(s, 1).collect()]
    assert declining == [(1, "e")]


def test_zero_slopes_are_never_ranked(spark):
    s = slopes_df(spark, [("flat", 5, 0.0), ("up", 5, 1e-3)])
    ranked = trend.ranked_trends(s, 10).collect()
    assert [(r.direction, r.key) for r in ranked] == [("increasing", "up")]
    flat = trend.flat_trend_keys(slopes_df(spark, [("a", 1, 0.0), ("b", 4, 0.0), ("c", 4, 2.0)])).collect()
    assert sorted((r.key, r.reason) for r in flat) == [("a", "single_point"), ("b", "level")]


def test_min_support_filters_before_ranking(spark):
    s = slopes_df(spark, [("short", 2, 9.0), ("long", 6, 1.0)])
    assert [r.key for r in trend.ranked_trends(s, 10, min_points=5).collect()] == ["long"]


def test_full_ranking_matches_sorted_lists(spark):
    rng = random.Random(11)
    rows = [(f"k{i:04d}", 3, rng.choice([0.0, round(rng.uniform(-5, 5), 2)])) for i in range(700)]
    got = trend.trend_ranking_full(slopes_df(spark, rows), partitions=7).collect()
    up = sorted((r for r in rows if r[2] > 0), key=lambda r: (-r[2], r[0]))
    down = sorted((r for r in rows if r[2] < 0), key=lambda r: (r[2], r[0]))
    want = {("increasing", i + 1): r[0] for i, r in enumerate(up)} | {("declining", i + 1): r[0] for i, r in enumerate(down)}
    assert {(r.direction, r["rank"]): r.key for r in got} == want
    assert len(got) == len(want)


def test_full_ranking_head_equals_top_lists(spark):
    rng = random.Random(3)
    s = slopes_df(spark, [(f"q{i}", 3, rng.uniform(-1, 1)) for i in range(200)])
    full = trend.trend_ranking_full(s).where(F.col("rank") <= 10).collect()
    top = trend.ranked_trends(s, 10).collect()
    assert sorted((r.direction, r["rank"], r.key) for r in full) == sorted((r.direction, r["rank"], r.key) for r in top)


def test_full_ranking_without_a_shared_folder(spark, monkeypatch):
    from searchtrends.sources import staging

    rng = random.Random(5)
    rows = [(f"k{i:04d}", 3, rng.choice([0.0, round(rng.uniform(-5, 5), 2)])) for i in range(500)]
    written = {(r.direction, r["rank"], r.key) for r in trend.trend_ranking_full(slopes_df(spark, rows), partitions=5).collect()}
    monkeypatch.setattr(staging, "_shared_root", lambda session: None)
    persisted = {(r.direction, r["rank"], r.key) for r in trend.trend_ranking_full(slopes_df(spark, rows), partitions=5).collect()}
    assert persisted == written
    assert len(written) == sum(1 for r in rows if r[2] != 0)
