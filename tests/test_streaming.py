import datetime as dt
import os
import re

import pytest

from pyspark.sql import functions as F

from searchtrends.functions.expressions import LOG_HEADER
from searchtrends.operators.activity import daily_key_hits
from searchtrends.plans.pipeline import search_trends, slopes_of
from searchtrends.sources import search_log as sl
from searchtrends.sources.clicks import click_search_events
from searchtrends.streaming import jobs
from searchtrends.streaming.batches import latest_rows, write_latest

CLICK_SCHEMA = (
    "click_id bigint, user_hash string, sku string, category string, query string, query_time timestamp_ntz, "
    "click_time timestamp_ntz, city string, country string, lat double, lon double, time_spent int, "
    "ingested_at timestamp_ntz"
)


def made_up_clicks():
    """Made-up clicks over four ingestion days: copies, a late click and a null search time."""
    base = dt.datetime(2026, 3, 2, 8, 0)
    rows = []
    cid = 0
    for day in range(4):
        for i in range(12):
            cid += 1
            q = ["Zentab Pro", "zentab-pro", "rilfen tablet", "Old Phone"][i % 4]
            t = base + dt.timedelta(days=day, minutes=7 * i + day * i * i)
            rows.append((cid, "u", "1", "pcat0000001", q, t, t, None, "US", None, None, 3, t + dt.timedelta(seconds=30)))
    late = rows[3]
    rows.append((999, "u", "1", "pcat0000001", late[4], late[5], late[6], None, "US", None, None, 3, late[5] + dt.timedelta(days=3)))
    rows.append((1000, "u", "1", "pcat0000001", "no time", None, base, None, "US", None, None, 3, base))
    copies = [r[:12] + (r[12] + dt.timedelta(minutes=20),) for r in rows[::5]]
    return rows + copies


def land(spark, rows, folder, day):
    df = spark.createDataFrame(rows, CLICK_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, f"day={day}"))


def by_ingest_day(rows):
    days = {}
    for r in rows:
        days.setdefault(r[12].date().isoformat(), []).append(r)
    return [days[d] for d in sorted(days)]


def test_click_streams_survive_a_restart(spark, scratch):
    rows = made_up_clicks()
    landing = os.path.join(scratch, "landing")
    days = by_ingest_day(rows)
    half = len(days) // 2
    schema = spark.createDataFrame([], CLICK_SCHEMA).schema
    for i, day_rows in enumerate(days[:half]):
        land(spark, day_rows, landing, i)
    pattern = os.path.join(landing, "day=*", "*.parquet")

    def run_all():
        s = jobs.read_landed(spark, pattern, schema, 1)
        jobs.start_click_dedup(s, os.path.join(scratch, "dedup"), os.path.join(scratch, "ck-dedup")).awaitTermination()
        s = jobs.read_landed(spark, pattern, schema, 1)
        jobs.start_trend_refresh(s, os.path.join(scratch, "trends"), os.path.join(scratch, "ck-trends"), full_every=2).awaitTermination()
        s = jobs.read_landed(spark, pattern, schema, 1)
        jobs.start_daily_hits(s, os.path.join(scratch, "daily"), os.path.join(scratch, "ck-daily")).awaitTermination()

    run_all()
    for i, day_rows in enumerate(days[half:], start=half):
        land(spark, day_rows, landing, i)
    run_all()
    run_all()

    clicks = spark.createDataFrame(rows, CLICK_SCHEMA)
    deduped = spark.read.schema(schema).parquet(os.path.join(scratch, "dedup"))
    assert deduped.count() == clicks.select("click_id").distinct().count()
    assert sorted(deduped.collect()) == sorted(clicks.dropDuplicates(["click_id"]).collect())

    events = click_search_events(clicks)
    hits = jobs.current_hits(spark, os.path.join(scratch, "trends"))
    assert sorted(hits.collect()) == sorted(events.groupBy("key", "ts_ms").agg(F.count(F.lit(1)).alias("hits")).collect())
    want = sorted(tuple(r) for r in search_trends(events).select("direction", "rank", "key", "n", "slope").collect())
    got = sorted(tuple(r) for r in jobs.current_rankings(spark, os.path.join(scratch, "trends")).collect())
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert all(a[4] == pytest.approx(b[4], rel=1e-12) for a, b in zip(got, want))

    daily = {(r.key, r.day): (r.hits, r.late) for r in jobs.daily_hits(spark, os.path.join(scratch, "daily")).collect()}
    totals = {(r.key, r.day): r.hits for r in daily_key_hits(events).collect()}
    assert set(daily) == set(totals)
    assert all(h + late == totals[k] for k, (h, late) in daily.items())
    assert sum(late for _, late in daily.values()) == 1
    # The last click is ingested on March 5, so only the days up to March 3 are closed, each published once.
    closed = sorted((r.key, r.day, r.hits) for r in jobs.closed_days(spark, os.path.join(scratch, "daily")).collect())
    assert closed == sorted((key, day, hits) for (key, day), (hits, _) in daily.items() if day <= dt.date(2026, 3, 3))


def test_log_ingest_and_daily_refresh_equal_batch(spark, scratch):
    # Made-up landed lines over three landing days, one file per day.
    lines = []
    for day in range(3):
        src = f"searchlog/2026-03-0{day + 3}/clicks-000.csv"
        landed = dt.datetime(2026, 3, 3 + day, 5, 0)
        body = [LOG_HEADER] + [
            f"u;1;c;{q};x;2026-03-0{day + 2}T{h:02d}:{m:02d}:{s:02d}.5"
            for q, h, m, s in [("Zentab Pro", 9, day, 1), ("zentab pro", 9, 7 * day, 2), ("tablet", 10, day * day, 3), ("tablet", 11, 5, 4)]
        ] + ["bad;line", "u;1;c;x;y;not a time"]
        lines += [(i, src, n + 1, text, landed) for n, text in enumerate(body) for i in [len(lines) + n]]
    log = spark.createDataFrame(lines, "line_id long, source_file string, line_no int, line string, landed_at timestamp_ntz")
    landing = os.path.join(scratch, "landing")
    for day, group in enumerate(sorted({r[1] for r in lines})):
        log.where(F.col("source_file") == group).coalesce(1).write.parquet(os.path.join(landing, f"day={day}"))
    pattern = os.path.join(landing, "day=*", "*.parquet")
    for _ in range(2):
        stream = jobs.read_landed(spark, pattern, log.schema, 1)
        jobs.start_log_ingest(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ck")).awaitTermination()
    got = sorted(jobs.ingested_events(spark, os.path.join(scratch, "out")).collect())
    assert got == sorted(sl.log_search_events(log).collect())

    state = os.path.join(scratch, "state")
    slopes = lambda: sorted(tuple(r) for r in jobs.refreshed_slopes(spark, state).collect())
    assert slopes() == []
    second_file = log.where("source_file LIKE '%03-03%'").withColumn("source_file", F.lit("searchlog/2026-03-03/clicks-001.csv"))
    second_file = second_file.withColumn("line", F.regexp_replace("line", ":0([0-9]):", ":1$1:"))
    log = log.union(second_file)
    of = lambda *files: log.where(F.col("source_file").isin([f"searchlog/2026-03-{f}.csv" for f in files]))
    assert jobs.refresh_trends(of("03/clicks-000", "05/clicks-000"), state) == 2
    before = slopes()
    # A run that stopped before it noted its files doesn't count, and the next one replaces it.
    jobs._fold_in(of("04/clicks-000"), state, 2, 600_000)
    assert slopes() == before
    assert jobs.refresh_trends(of("03/clicks-000", "03/clicks-001"), state) == 1  # a second file of a day done before
    assert jobs.refresh_trends(log, state) == 1  # a day that arrives after a later one
    assert jobs.refresh_trends(log, state) == 0
    want = sorted(tuple(r) for r in slopes_of(sl.log_search_events(log)).collect())
    got = sorted(tuple(r) for r in jobs.refreshed_slopes(spark, state).collect())
    # Partial sums of the regression merge in task order, so the last bits may differ.
    assert [(k, n) for k, n, _ in got] == [(k, n) for k, n, _ in want]
    assert all(a[2] == pytest.approx(b[2], rel=1e-12) for a, b in zip(got, want))


def test_latest_rows_come_from_one_full_copy_and_later_changes(spark, scratch):
    table = os.path.join(scratch, "table")
    rows = lambda *pairs: spark.createDataFrame(pairs, "key string, v int")
    for batch_id in range(8):
        write_latest(rows(("a", batch_id), (f"k{batch_id}", 1)), table, ["key"], batch_id, full_every=3)
    write_latest(rows(("a", 70), ("k7", 2)), table, ["key"], 7, full_every=3)  # tried again
    read = latest_rows(spark, table, "key string, v int", ["key"])
    assert {r.key: r.v for r in read.collect()} == {"a": 70, "k7": 2, **{f"k{i}": 1 for i in range(7)}}
    assert {r.key: r.v for r in latest_rows(spark, table, "key string, v int", ["key"], 4).collect()}["a"] == 4
    plan = read._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^]]*batch_id#\d+L? > 5\)", plan) and "full/batch_id=5" in plan
