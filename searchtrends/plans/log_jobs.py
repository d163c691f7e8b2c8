"""Jobs over the landed search-log lines ``search_log``.

``run_log_trends`` is the complete batch program: raw lines to rankings,
report file, quarantine tables and stamped stage snapshots.  The other
functions return single stages.  Those that write tables or reports take the
folder as ``out``; without it they make a new one in the session's shared storage.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtrends.operators import gaps, report, series, trend
from searchtrends.plans.pipeline import search_trends as _rank_events
from searchtrends.plans.pipeline import slopes_of
from searchtrends.sources import search_log as sl
from searchtrends.sources import sinks
from searchtrends.sources.clicks import read_table
from searchtrends.sources.staging import output_folder

RANK_COLUMNS = ["direction", "rank", "key", "n", "slope"]


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_log")


def search_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line with its file and position, flagged when it is a header."""
    return sl.search_log_lines(_log(spark, folder))


def search_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw search string and time of every line with a valid layout."""
    return sl.search_log_fields(_log(spark, folder))


def malformed_log_lines(spark: SparkSession, folder: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Write lines with an invalid layout, and the reason, to a quarantine table; ``strict`` fails on any instead."""
    if strict:
        sl.check_layout(_log(spark, folder))
    return sinks.write_table(sl.malformed_log_lines(_log(spark, folder)), out or output_folder(spark, "malformed"))


def parsed_query_times(spark: SparkSession, folder: str) -> DataFrame:
    """Search time of every valid line in epoch ms."""
    return sl.parsed_query_times(sl.search_log_fields(_log(spark, folder)))


def log_search_events(spark: SparkSession, folder: str) -> DataFrame:
    """Search events of the raw log."""
    return sl.log_search_events(_log(spark, folder))


def untimed_log_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write valid lines whose search time does not parse to a quarantine table."""
    return sinks.write_table(sl.untimed_log_lines(_log(spark, folder)), out or output_folder(spark, "untimed"))


def log_click_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write valid log lines as a table of typed clicks, and malformed ones to a quarantine table beside it."""
    root = out or output_folder(spark, "log-clicks")
    malformed_log_lines(spark, folder, f"{root}/malformed")
    return sinks.write_table(sl.log_click_records(_log(spark, folder)), f"{root}/clicks")


def log_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per landed file by ingest outcome."""
    return sl.log_file_audit(_log(spark, folder)).select(
        "source_file", "landed_at", "lines", "headers", "malformed", "untimed", "events", "first_ts_ms", "last_ts_ms"
    )


def redelivered_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts stored more than once."""
    return sl.redelivered_log_lines(_log(spark, folder))


def search_trends_from_log(spark: SparkSession, folder: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Run the whole program over the raw log and return the growing and declining rankings."""
    paths = run_log_trends(_log(spark, folder), out or output_folder(spark, "log-trends"), k)
    return spark.read.parquet(paths["rankings"])


def trend_report_from_log(spark: SparkSession, folder: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Write the ranked text report of the raw log and return its lines."""
    lines = report.trend_report(_rank_events(sl.log_search_events(_log(spark, folder)), k), k)
    return sinks.read_report(spark, sinks.write_report(lines, out or output_folder(spark, "report")))


def gap_trends_from_log(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Raw log to keys ranked by the trend of waiting time between searches."""
    return gaps.gap_report(gaps.gap_slopes(sl.log_search_events(_log(spark, folder))), k)


def run_log_trends(
    log: DataFrame,
    out_root: str,
    k: int = 10,
    strict: bool = False,
    stamp_ms: int | None = None,
) -> dict[str, str]:
    """The whole batch program over landed log lines; returns the paths it wrote.

    The raw lines are read and parsed once and written by outcome; events,
    quarantines and the strict check come from that table, so a lost
    executor never costs another pass over the log.  The ranked report
    replaces ``<out_root>/report``.  All else goes to new folders whose names
    end in the run's stamp: ``rankings``, the quarantine tables ``malformed``
    and ``untimed``, and the text snapshots of series, means and slopes.
    The series snapshot holds a key's whole series in one line and comes last.
    """
    spark, root = log.sparkSession, out_root.rstrip("/")
    stamp = int(time.time() * 1000) if stamp_ms is None else int(stamp_ms)
    routed = sl.route_log_lines(log)
    routed.write.partitionBy("outcome").parquet(f"{root}/lines{stamp}")
    lines = spark.read.schema(routed.schema).parquet(f"{root}/lines{stamp}")
    malformed = lines.where("outcome = 'malformed'").select("source_file", "line_no", "line", "reason")
    if strict:
        sl.fail_on_malformed(malformed)
    events = lines.where("outcome = 'event'").select("key", "ts_ms")
    points = sinks.write_table(series.rate_points(events), f"{root}/points{stamp}")
    slopes = sinks.write_table(trend.trend_slopes(points), f"{root}/slopes{stamp}")

    paths = {name: f"{root}/{name}{stamp}" for name in ("rankings", "malformed", "untimed")}
    ranked = sinks.write_table(trend.ranked_trends(slopes, k).select(*RANK_COLUMNS), paths["rankings"])
    paths["report"] = sinks.write_report(report.trend_report(ranked, k), f"{root}/report")
    sinks.write_table(malformed, paths["malformed"])
    sinks.write_table(
        lines.where("outcome = 'untimed'").select("source_file", "line_no", "raw_time", "is_header"), paths["untimed"]
    )
    paths["slopes"] = sinks.save_snapshot(sinks.slopes_lines(slopes), root, sinks.SLOPES_SNAPSHOT, stamp)
    means = trend.rate_means(trend.rate_totals(points))
    paths["means"] = sinks.save_snapshot(sinks.means_lines(means), root, sinks.MEANS_SNAPSHOT, stamp)
    whole = series.series_from_points(points, events.select("key").distinct())
    paths["series"] = sinks.save_snapshot(sinks.series_lines(whole), root, sinks.SERIES_SNAPSHOT, stamp)
    return paths


def written_outputs(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """What the files of ``run_log_trends`` hold, one row per record, to check or compare runs.

    Columns ``output, source_file, line_no, key, line, value``; those that an
    output has no use for are null.  ``value`` is a series' number of points,
    a mean rate, a slope, or the number taken out of a change line of the report.
    """

    def rows(df: DataFrame, output: str, **columns) -> DataFrame:
        kinds = {"source_file": "string", "line_no": "int", "key": "string", "line": "string", "value": "double"}
        return df.select(F.lit(output).alias("output"), *(columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in kinds.items()))

    def part(pattern: str, group: int = 1):
        return F.regexp_extract("value", pattern, group)

    line, change = F.col("line"), F.col("line").startswith(report.CHANGE_LINE)
    place = {"source_file": F.col("source_file"), "line_no": F.col("line_no")}
    outputs = [
        rows(
            sinks.read_report(spark, paths["report"]),
            "report",
            line_no=F.col("line_no"),
            line=F.concat(F.when(change, F.lit(report.CHANGE_LINE + "]")).otherwise(line), F.lit("\r\n")),
            value=F.when(change, F.regexp_extract("line", r"\[([^\[]*)\]$", 1)),
        ),
        rows(
            spark.read.text(paths["series"]),
            sinks.SERIES_SNAPSHOT,
            key=part(r"^\(([^,]*),"),
            value=F.length("value") - F.length(F.replace("value", F.lit("("), F.lit(""))) - 1,  # one bracket opens the line
        ),
        rows(spark.read.text(paths["means"]), sinks.MEANS_SNAPSHOT, key=part(r"^\(([^,]*),"), value=part(r",([^,]*)\)\)$")),
        rows(spark.read.text(paths["slopes"]), sinks.SLOPES_SNAPSHOT, key=part(r",([^,]*)\)$"), value=part(r"^\(([^,]*),")),
        rows(spark.read.parquet(paths["malformed"]), "malformed", line=line, **place),
        rows(spark.read.parquet(paths["untimed"]), "untimed", line=F.col("raw_time"), **place),
    ]
    return reduce(DataFrame.unionByName, outputs)


def log_trends_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the whole program and return what its report, snapshots and quarantines hold."""
    return written_outputs(spark, run_log_trends(_log(spark, folder), out or output_folder(spark, "log-trends")))


def ranking_changes(previous: DataFrame, current: DataFrame, k: int = 10) -> DataFrame:
    """Keys ranked in at least one of two runs, given the slopes of both, with their ranks and slopes in each.

    Only the at most ``4 * k`` ranked rows are joined with the slopes.
    """

    def ranks(slopes: DataFrame, name: str) -> DataFrame:
        return trend.ranked_trends(slopes, k).select("direction", "key", F.col("rank").alias(name))

    changes = ranks(previous, "previous_rank").join(ranks(current, "current_rank"), ["direction", "key"], "full")
    for name, slopes in (("previous_slope", previous), ("current_slope", current)):
        changes = changes.join(slopes.select("key", F.col("slope").alias(name)), "key", "left")
    return changes.select("direction", "key", "previous_rank", "current_rank", "previous_slope", "current_slope")


def ranking_changes_since_last_run(
    spark: SparkSession, folder: str, previous_end: str = "2026-05-01T00:00", out: str | None = None
) -> DataFrame:
    """How the rankings moved between a run over what had landed before ``previous_end`` and one over the whole log."""
    root, log = out or output_folder(spark, "ranking-changes"), _log(spark, folder)
    landed = log.where(F.col("landed_at") < F.lit(previous_end).cast("timestamp_ntz"))
    saved = [sinks.write_table(slopes_of(sl.log_search_events(x)), f"{root}/{name}") for name, x in (("previous", landed), ("current", log))]
    return ranking_changes(*saved)
