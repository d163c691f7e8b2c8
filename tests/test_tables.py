"""Jobs on the shared test tables against independent DuckDB statements."""

import math
import os

import duckdb
import pytest

from searchtrends.plans import click_jobs, log_jobs
from searchtrends.plans.reference_sql import EXPLAIN_TRENDS_SQL, REFERENCE_SQL, TREND_PERIODS_SQL

JOBS = {
    "search_trends": click_jobs.search_trends,
    "click_search_events": click_jobs.click_events,
    "hits_per_instant": click_jobs.hits_per_instant,
    "adjacent_instants": click_jobs.adjacent_instants,
    "interval_rates": click_jobs.interval_rates,
    "rate_points": click_jobs.rate_points,
    "rate_totals": click_jobs.rate_totals,
    "rate_means": click_jobs.rate_means,
    "trend_slopes": click_jobs.trend_slopes,
    "trend_direction": click_jobs.trend_direction,
    "flat_trend_keys": click_jobs.flat_trend_keys,
    "top_growing": click_jobs.top_growing,
    "top_declining": click_jobs.top_declining,
    "trend_ranking_full": click_jobs.trend_ranking_full,
    "key_activity_summary": click_jobs.key_activity_summary,
    "series_length_histogram": click_jobs.series_length_histogram,
    "gap_slopes": click_jobs.gap_slopes,
    "click_time_trends": click_jobs.click_time_trends,
    "category_trends": click_jobs.category_trends,
    "trend_slopes_min_support": click_jobs.trend_slopes_min_support,
    "search_trends_distinct_clicks": click_jobs.search_trends_distinct_clicks,
    "department_trends": click_jobs.department_trends,
    "trend_slopes_in_range": click_jobs.trend_slopes_in_range,
    "trend_slopes_by_country": click_jobs.trend_slopes_by_country,
    "category_key_trends": click_jobs.category_key_trends,
    "daily_key_hits": click_jobs.daily_key_hits,
    "fittable_keys": click_jobs.fittable_keys,
    "centered_points": click_jobs.centered_points,
    "arrival_gaps": click_jobs.arrival_gaps,
    "weekly_trend_slopes": click_jobs.weekly_trend_slopes,
    "trend_shift_between_months": click_jobs.trend_shift_between_months,
    "hot_search_keys": click_jobs.hot_search_keys,
    "query_surface_forms": click_jobs.query_surface_forms,
    "empty_key_queries": click_jobs.empty_key_queries,
    "unknown_category_clicks": click_jobs.unknown_category_clicks,
    "normalized_queries": click_jobs.normalized_queries,
    "search_log_lines": log_jobs.search_log_lines,
    "search_log_fields": log_jobs.search_log_fields,
    "malformed_log_lines": log_jobs.malformed_log_lines,
    "redelivered_log_lines": log_jobs.redelivered_log_lines,
}


def _folders(data_dir):
    return [os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "odd")]


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, name):
    assert set(JOBS) == set(REFERENCE_SQL)
    for folder in _folders(data_dir):
        con = duckdb.connect()
        for table in ("query_clicks", "search_log", "categories"):
            con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        want = sorted(con.sql(REFERENCE_SQL[name]).fetchall(), key=_sort_key)
        got = sorted((tuple(r) for r in JOBS[name](spark, folder).collect()), key=_sort_key)
        assert len(got) == len(want), (folder, name)
        bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
        assert not bad, (folder, name, bad[:3])


def test_log_partition_identities(spark, data_dir):
    for folder in _folders(data_dir):
        lines = log_jobs.search_log_lines(spark, folder).count()
        fields = log_jobs.search_log_fields(spark, folder).count()
        malformed = log_jobs.malformed_log_lines(spark, folder).count()
        assert fields + malformed == lines
        audit = log_jobs.log_file_audit(spark, folder).collect()
        assert sum(r.lines for r in audit) == lines
        assert all(r.lines == r.headers + r.malformed + r.untimed + r.events for r in audit)
        assert sum(r.events for r in audit) == log_jobs.log_search_events(spark, folder).count()


def test_month_shift_equals_two_ranges(spark, data_dir):
    folder = _folders(data_dir)[0]
    events = click_jobs._events(spark, folder)
    march = {r.key: r.slope for r in click_jobs.slopes_in_range(events, click_jobs._ms("2026-03-01T00:00"), click_jobs._ms("2026-04-01T00:00")).collect()}
    may = {r.key: r.slope for r in click_jobs.slopes_in_range(events, click_jobs._ms("2026-05-01T00:00"), click_jobs._ms("2026-06-01T00:00")).collect()}
    got = {r.key: (r.march_slope, r.may_slope, r.shift) for r in click_jobs.trend_shift_between_months(spark, folder).collect()}
    assert set(got) == set(march) | set(may)
    for key, (a, b, shift) in got.items():
        assert a == pytest.approx(march.get(key), rel=1e-9) if key in march else a is None
        assert b == pytest.approx(may.get(key), rel=1e-9) if key in may else b is None
        assert (shift is None) == (a is None or b is None)


def test_weekly_slopes_equal_per_week_ranges(spark, data_dir):
    import datetime as dt

    folder = _folders(data_dir)[0]
    weekly = click_jobs.weekly_trend_slopes(spark, folder).collect()
    events = click_jobs._events(spark, folder)
    weeks = sorted({r.week for r in weekly})[:3]
    for week in weeks:
        start = dt.datetime.combine(week, dt.time())
        assert week.weekday() == 0
        ranged = {
            r.key: (r.n, r.slope)
            for r in click_jobs.slopes_in_range(
                events, click_jobs._ms(start.isoformat()), click_jobs._ms((start + dt.timedelta(days=7)).isoformat())
            ).collect()
        }
        got = {r.key: (r.n, r.slope) for r in weekly if r.week == week}
        assert set(got) == set(ranged)
        assert all(got[k][0] == ranged[k][0] and got[k][1] == pytest.approx(ranged[k][1], rel=1e-9) for k in got)


def test_approximations_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    est = click_jobs.approx_distinct_keys(spark, folder).first()
    events = click_jobs.click_events(spark, folder)
    exact_keys = events.select("key").distinct().count()
    exact_instants = events.select("key", "ts_ms").distinct().count()
    assert abs(est.keys - exact_keys) <= 0.05 * exact_keys
    assert abs(est.instants - exact_instants) <= 0.05 * exact_instants
    assert est.events == events.count()
    exact = {r.key: r.instants for r in click_jobs.key_activity_summary(spark, folder).collect()}
    for r in click_jobs.approx_instants_per_key(spark, folder).collect():
        assert abs(r.instants - exact[r.key]) <= 0.05 * exact[r.key] and r.instants <= r.events
    n = est.events
    counts = {r.key: r.events for r in click_jobs.key_activity_summary(spark, folder).collect()}
    hot = {r.key: r.events for r in click_jobs.approx_hot_keys(spark, folder).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(hot)
    assert all(counts[k] >= 0.005 * n and abs(c - counts[k]) <= 0.001 * n for k, c in hot.items())


def test_rate_quantiles_are_ranked_values(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ys = {}
    for r in click_jobs.rate_points(spark, folder).collect():
        ys.setdefault(r.key, []).append(r.y)
    for r in click_jobs.approx_rate_quantiles(spark, folder).collect():
        vals = sorted(ys[r.key])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * r.n)
            ranks = [i + 1 for i, y in enumerate(vals) if y == v]
            assert any(abs(rank - target) <= 0.01 * r.n + 1 for rank in ranks)


def _views(folder):
    con = duckdb.connect()
    for table in ("query_clicks", "search_log", "categories"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize(
    "job, statement",
    [(click_jobs.trend_periods, TREND_PERIODS_SQL), (click_jobs.explain_trends, EXPLAIN_TRENDS_SQL)],
)
def test_periods_and_explanations_match_reference_sql(spark, data_dir, job, statement):
    for folder in _folders(data_dir):
        want = {r[0]: r for r in _views(folder).sql(statement).fetchall()}
        got = {r[0]: tuple(r) for r in job(spark, folder).collect()}
        assert set(got) == set(want)
        periods = {r[0]: r[2] for r in _views(folder).sql(TREND_PERIODS_SQL).fetchall()}
        spark_periods = {r.key: r.period_ms for r in click_jobs.trend_periods(spark, folder).collect()}
        for key, row in got.items():
            ref = want[key]
            assert row[1] == pytest.approx(ref[1], rel=1e-9)
            a, b = spark_periods[key], periods[key]
            if a is None or b is None:
                assert a == b
            else:
                # A nearly flat slope may move the truncated period by one ms.
                assert abs(a - b) <= 1
            if a == b:
                assert _close(row[2:], ref[2:]), (key, row, ref)


def test_estimated_instants_stay_within_five_percent_for_many_keys(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    exact = {r.key: r.instants for r in click_jobs.key_activity_summary(spark, folder).collect()}
    found = {r.key: r.instants for r in click_jobs.approx_instants_per_key(spark, folder).collect()}
    assert found.keys() == exact.keys() and len(exact) > 5000
    assert all(abs(n - exact[key]) <= 0.05 * exact[key] for key, n in found.items())
