"""Jobs over the typed click table ``query_clicks`` (and the category list).

Each job takes a session and the folder holding the tables, and returns
a DataFrame in its documented column order.  Jobs that write a report, a
snapshot or a table take its folder as ``out``; without it they make a new one
in the session's shared storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrends.functions.expressions import MS_PER_DAY
from searchtrends.operators import activity, bursts, forecast, gaps, rephrasing, report, rhythm, robust, series, significance, summaries, trend, turning
from searchtrends.operators.activity import day_of
from searchtrends.plans.pipeline import search_trends as _rank_events
from searchtrends.plans.pipeline import slopes_in_range, slopes_of, slopes_per_group, slopes_per_period
from searchtrends.sources import sinks
from searchtrends.sources.clicks import (
    click_search_events,
    distinct_clicks,
    events_from,
    read_table,
)
from searchtrends.sources.clicks import normalized_queries as _normalized
from searchtrends.sources.sinks import write_table
from searchtrends.sources.staging import output_folder, stage

#: Ranges of days, each without its last one: the whole span, a month, and three that cut months and weeks.
DAY_RANGES = (("2026-03-02", "2026-06-01"), ("2026-04-01", "2026-05-01"), ("2026-03-11", "2026-05-24"), ("2026-04-17", "2026-05-03"), ("2026-05-20", "2026-05-21"))
RANK_COLUMNS = ["direction", "rank", "key", "n", "slope"]


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_clicks")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return click_search_events(_clicks(spark, folder))


def _ms(text: str) -> int:
    """Epoch ms of an ISO wall-clock time such as ``2026-04-01T00:00``."""
    t = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    return int(t.timestamp() * 1000)


def normalized_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Every click's raw search string with its grouping key."""
    return _normalized(_clicks(spark, folder))


def click_events(spark: SparkSession, folder: str) -> DataFrame:
    """Search events of the click table: ``click_id, key, ts_ms``."""
    return click_search_events(_clicks(spark, folder), with_id=True).select("click_id", "key", "ts_ms")


def hits_per_instant(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per key and distinct millisecond."""
    return series.hits_per_instant(_events(spark, folder))


def adjacent_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Each instant with the next instant of its key."""
    ordered = series.ordered_events(_events(spark, folder))
    return ordered.where(F.col("next_ts_ms").isNotNull()).select("key", "ts_ms", "hits", "next_ts_ms", "next_hits")


def interval_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The scaled search rate over each gap between adjacent instants."""
    pairs = series.ordered_events(_events(spark, folder)).where(F.col("next_ts_ms").isNotNull())
    return series.interval_rates(pairs).select("key", "ts_ms", "next_ts_ms", "y")


def rate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's rates numbered from 0 in time order."""
    return series.rate_points(_events(spark, folder))


def rate_series(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key with its ordered points, null for a single instant."""
    return series.rate_series(_events(spark, folder))


def query_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Every key with all its event times in order, duplicates kept."""
    return series.query_timelines(_events(spark, folder))


def rate_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of each key's rates."""
    return trend.rate_totals(series.rate_points(_events(spark, folder)))


def rate_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean index and mean rate of each key's series."""
    return trend.rate_means(trend.rate_totals(series.rate_points(_events(spark, folder))))


def centered_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's deviations from its key's means."""
    points = stage(series.rate_points(_events(spark, folder), split_all=False), "rate-points")
    return trend.centered_points(points, trend.rate_means(trend.rate_totals(points)))


def fittable_keys(spark: SparkSession, folder: str, min_points: int = 2) -> DataFrame:
    """Totals of the keys with at least ``min_points`` points."""
    return trend.fittable_keys(trend.rate_totals(series.rate_points(_events(spark, folder))), min_points)


def trend_slopes(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares slope of every key with a rate point."""
    return slopes_of(_events(spark, folder))


def trend_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with a non-zero slope and their direction."""
    return trend.trend_direction(slopes_of(_events(spark, folder)))


def flat_trend_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with a series but a zero slope."""
    return trend.flat_trend_keys(slopes_of(_events(spark, folder)))


def top_growing(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k fastest growing keys."""
    return trend.top_growing(slopes_of(_events(spark, folder)), k)


def top_declining(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k fastest declining keys."""
    return trend.top_declining(slopes_of(_events(spark, folder)), k)


def search_trends(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Flagship: the ten fastest growing and ten fastest declining search keys."""
    return _rank_events(_events(spark, folder), k).select(*RANK_COLUMNS)


def trend_ranking_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-zero trend ranked within its direction."""
    return trend.trend_ranking_full(slopes_of(_events(spark, folder)))


def trend_slopes_in_range(
    spark: SparkSession, folder: str, start: str = "2026-04-01T00:00", end: str = "2026-05-01T00:00"
) -> DataFrame:
    """Slopes from only the searches in ``[start, end)``."""
    return slopes_in_range(_events(spark, folder), _ms(start), _ms(end))


def trend_slopes_min_support(spark: SparkSession, folder: str, min_points: int = 5, k: int = 10) -> DataFrame:
    """Rankings among keys with at least ``min_points`` rate points."""
    return _rank_events(_events(spark, folder), k, min_points).select(*RANK_COLUMNS)


def trend_shift_between_months(spark: SparkSession, folder: str) -> DataFrame:
    """March slope against May slope per key, and the shift between them.

    Both months go through one pass of the series operators with
    (key, month) as the series key, then fold into one row per key.
    """
    events = _events(spark, folder)
    march = (F.col("ts_ms") >= _ms("2026-03-01T00:00")) & (F.col("ts_ms") < _ms("2026-04-01T00:00"))
    may = (F.col("ts_ms") >= _ms("2026-05-01T00:00")) & (F.col("ts_ms") < _ms("2026-06-01T00:00"))
    tagged = events.select(
        "key", "ts_ms", F.when(march, F.lit("march")).when(may, F.lit("may")).alias("month")
    ).where(F.col("month").isNotNull())
    per_month = slopes_per_period(tagged, "month")
    folded = per_month.groupBy("key").agg(
        F.max(F.when(F.col("month") == "march", F.col("slope"))).alias("march_slope"),
        F.max(F.when(F.col("month") == "may", F.col("slope"))).alias("may_slope"),
    )
    return folded.select("key", "march_slope", "may_slope", (F.col("may_slope") - F.col("march_slope")).alias("shift"))


def search_trends_distinct_clicks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Rankings after removing redelivered click copies."""
    events = click_search_events(distinct_clicks(_clicks(spark, folder)))
    return _rank_events(events, k).select(*RANK_COLUMNS)


def click_time_trends(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Rankings on click time instead of search time."""
    events = click_search_events(_clicks(spark, folder), time_col="click_time")
    return _rank_events(events, k).select(*RANK_COLUMNS)


def category_trends(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Product categories ranked by the trend of clicks reached through search."""
    events = events_from(_clicks(spark, folder), "category", "query_time")
    return _rank_events(events, k).select(*RANK_COLUMNS)


def department_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Trend slope of each department; clicks with unknown categories are dropped."""
    cats = read_table(spark, folder, "categories").select(
        F.col("category_code").alias("category"), "department"
    )
    joined = _clicks(spark, folder).select("category", "query_time").join(cats, "category", "inner")
    return slopes_of(events_from(joined, "department", "query_time")).select(
        F.col("key").alias("department"), "n", "slope"
    )


def trend_slopes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Slope per (key, country), to see whether a trend is regional or everywhere.

    Each country's clicks form their own series of the key; the pair is one
    series key, so a key that is hot in one country is split by the same
    time buckets as any other series.
    """
    events = click_search_events(_clicks(spark, folder), extra=("country",))
    return slopes_per_group(events, "country").select("key", "country", "n", "slope")


def category_key_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Slope per (department, key), to see which searches drive a department's trend.

    Clicks are joined to the category list on their category code (unknown
    codes drop out, as in ``department_trends``); the join leaves the choice
    of broadcast or shuffle to the optimizer, which sizes the category list.
    """
    cats = read_table(spark, folder, "categories").select(
        F.col("category_code").alias("category"), "department"
    )
    joined = _clicks(spark, folder).select("category", "query", "query_time").join(cats, "category", "inner")
    events = click_search_events(joined, extra=("department",))
    return slopes_per_group(events, "department").select("department", "key", "n", "slope")


def sampled_search_trends(spark: SparkSession, folder: str, fraction: float = 0.25, seed: int = 7, k: int = 10):
    """A fast preview of the rankings from a random sample of clicks."""
    clicks = _clicks(spark, folder).sample(fraction=fraction, seed=seed)
    return _rank_events(click_search_events(clicks), k).select(*RANK_COLUMNS)


def daily_key_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per key and calendar day."""
    return activity.daily_key_hits(_events(spark, folder)).select("key", "day", "hits", "instants")


def weekly_trend_slopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's slope per calendar week (weeks start on Monday)."""
    events = _events(spark, folder).withColumn("week", F.date_trunc("week", day_of()).cast("date"))
    return slopes_per_period(events, "week").select("key", "week", "n", "slope")


def key_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Events, instants, first and last search and rankability per key."""
    return activity.key_activity_summary(_events(spark, folder))


def series_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and events per series length."""
    return activity.series_length_histogram(_events(spark, folder))


def hot_search_keys(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most searched keys with their share of all events."""
    return activity.hot_search_keys(_events(spark, folder), k)


def query_surface_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings folded into each key."""
    return activity.query_surface_forms(_clicks(spark, folder))


def empty_key_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw strings that normalize to the empty key."""
    return activity.empty_key_queries(_clicks(spark, folder))


def unknown_category_clicks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write clicks whose category isn't in the category list to a quarantine table and count them by category."""
    categories = read_table(spark, folder, "categories")
    unknown = activity.flag_unknown_categories(_clicks(spark, folder), categories).where("NOT known_category")
    return activity.unknown_category_clicks(write_table(unknown, out or output_folder(spark, "unknown-categories")), categories)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys and instants, exact event count."""
    return activity.approx_distinct_keys(_events(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with at least one percent of all events."""
    return activity.approx_hot_keys(_events(spark, folder))


def approx_instants_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct instants per key."""
    return activity.approx_instants_per_key(_events(spark, folder))


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile rate per key."""
    return activity.approx_rate_quantiles(series.rate_points(_events(spark, folder)))


def trend_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-zero trend's period in ms and in words."""
    return report.trend_periods(slopes_of(_events(spark, folder))).select("key", "slope", "period_ms", "period_text")


def explain_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-zero trend's change per ms and explanation."""
    return report.explain_trends(slopes_of(_events(spark, folder))).select(
        "key", "slope", "change", F.col("direction_word").alias("direction"), "explanation"
    )


def trend_report(spark: SparkSession, folder: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Write the ranked text report and return its lines."""
    lines = report.trend_report(_rank_events(_events(spark, folder), k), k)
    return sinks.read_report(spark, sinks.write_report(lines, out or output_folder(spark, "report")))


def series_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each key's points to a stamped text snapshot under ``out`` and return them."""
    rows = stage(series.rate_series(_events(spark, folder)).select("key", "points"), "series")
    sinks.save_snapshot(sinks.series_lines(rows), out or output_folder(spark, "snapshots"), sinks.SERIES_SNAPSHOT)
    return rows


def means_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each key's means to a stamped text snapshot under ``out`` and return them."""
    rows = stage(rate_means(spark, folder), "means")
    sinks.save_snapshot(sinks.means_lines(rows), out or output_folder(spark, "snapshots"), sinks.MEANS_SNAPSHOT)
    return rows


def slopes_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each key's slope, zeros included, to a stamped text snapshot under ``out`` and return them."""
    rows = stage(slopes_of(_events(spark, folder)).select("key", "slope"), "slopes")
    sinks.save_snapshot(sinks.slopes_lines(rows), out or output_folder(spark, "snapshots"), sinks.SLOPES_SNAPSHOT)
    return rows


def arrival_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting times between consecutive searches of each key."""
    return gaps.arrival_gaps(_events(spark, folder))


def gap_slopes(spark: SparkSession, folder: str) -> DataFrame:
    """Trend of waiting time per key."""
    return gaps.gap_slopes(_events(spark, folder))


def gap_report(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Keys ranked by the trend of waiting time, explained."""
    return gaps.gap_report(gaps.gap_slopes(_events(spark, folder)), k)


def clicks_upsert_by_id(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the clicks by id into a stored table, laid out by the day of ingestion, and return that table."""
    return sinks.store_new_rows(_clicks(spark, folder), out or output_folder(spark, "clicks"), "click_id", F.to_date("ingested_at"))


def trend_backtest(spark: SparkSession, folder: str, cutoff: str = "2026-05-02T00:00", window_days: int = 30) -> DataFrame:
    """Whether keys that rose or fell up to ``cutoff`` were searched more or less in the days after it than before."""
    at, width = _ms(cutoff), window_days * MS_PER_DAY
    events = _events(spark, folder)
    slopes = slopes_of(events.where(F.col("ts_ms") < at)).where("slope != 0")
    hits = events.where((F.col("ts_ms") >= at - width) & (F.col("ts_ms") < at + width)).groupBy("key").agg(
        F.count_if(F.col("ts_ms") < at).alias("hits_before"), F.count_if(F.col("ts_ms") >= at).alias("hits_after")
    )
    more = F.col("hits_after") - F.col("hits_before")
    joined = slopes.join(hits, "key", "left").fillna(0, ["hits_before", "hits_after"])
    return joined.select("key", "n", "slope", "hits_before", "hits_after", (F.signum("slope") * more > 0).alias("confirmed"))


def search_refinements(spark: SparkSession, folder: str) -> DataFrame:
    """Which searches users make next within half an hour of each search."""
    return rephrasing.search_refinements(click_search_events(_clicks(spark, folder), extra=("user_hash",)))


def search_spelling_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rare keys that are one edit away from a much more common one."""
    return rephrasing.spelling_corrections(_events(spark, folder))


def ordering_task_load(spark: SparkSession, folder: str) -> DataFrame:
    """Instants, ten-minute buckets and largest bucket per key."""
    return activity.ordering_task_load(_events(spark, folder))


def trend_slopes_any_range(
    spark: SparkSession, folder: str, ranges: tuple[tuple[str, str], ...] = DAY_RANGES, out: str | None = None
) -> DataFrame:
    """Store summaries of all keys under ``out``, then answer each range of days from them alone."""
    stored = write_table(summaries.span_summaries(_events(spark, folder)), out or output_folder(spark, "span-summaries"))
    return summaries.slopes_of_ranges(stored, [(_dt.date.fromisoformat(a), _dt.date.fromisoformat(b)) for a, b in ranges])


def rate_quantiles_any_days(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store a sketch of each key's rates per day under ``out``, then compare working days and weekends from them alone."""
    stored = write_table(summaries.rate_sketches(_events(spark, folder)), out or output_folder(spark, "rate-sketches"))
    days = F.when(F.weekday("day") < 5, F.lit("weekday")).otherwise(F.lit("weekend"))
    return summaries.rate_quantiles(stored, days, {"p50": 0.5, "p90": 0.9})


def search_rhythms(spark: SparkSession, folder: str) -> DataFrame:
    """Which searches keep to a time of day or a day of the week, and when they peak."""
    return rhythm.search_rhythms(_events(spark, folder))


def trend_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """The days on which each key's daily searches turned, and their slope between them."""
    return turning.turning_points(_events(spark, folder))


def search_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a search was made much more often than usual."""
    return bursts.search_bursts(_events(spark, folder))


def trend_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Which keys' rates rise or fall more steadily than chance would have it."""
    return significance.trend_significance(series.rate_points(_events(spark, folder)))


def robust_trend_slopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's trend as the median slope between all pairs of its rates, which a few freak rates can't decide."""
    return robust.robust_slopes(series.rate_points(_events(spark, folder)))


def search_forecast(spark: SparkSession, folder: str, cutoff: str = "2026-05-18T00:00", window_days: int = 14) -> DataFrame:
    """How often each key should be searched in the days after ``cutoff``, beside how often it was."""
    return forecast.search_forecast(_events(spark, folder), _ms(cutoff), window_days * MS_PER_DAY)
