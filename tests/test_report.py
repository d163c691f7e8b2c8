import glob
import os

import pytest
from conftest import events_df

from searchtrends.operators import report, series, trend
from searchtrends.plans.log_jobs import run_log_trends, written_outputs
from searchtrends.sources import sinks
from searchtrends.functions.expressions import LOG_HEADER


def ranked_df(spark, rows):
    return spark.createDataFrame(rows, "direction string, rank int, key string, n long, slope double")


def test_explanations(spark):
    s = spark.createDataFrame([("air conditioner", 2, 1467.192565786271), ("paramore", 2, -1497.558452197748), ("flat", 3, 0.0)], "key string, n long, slope double")
    got = {r.key: r for r in report.explain_trends(s).collect()}
    assert "flat" not in got
    assert got["air conditioner"].explanation == (
        'The average number of users per millisecond that search for "air conditioner"appears to be increasing by 1 every 11 minutes '
    )
    assert got["paramore"].direction_word == "declining"
    assert got["paramore"].change == pytest.approx(-1.497558452197748e-6, rel=1e-15)


def test_report_layout(spark):
    ranked = ranked_df(
        spark,
        [
            ("increasing", 1, "air conditioner", 2, 1467.192565786271),
            ("increasing", 2, "vacuum", 2, 679.0444099931114),
            ("declining", 1, "paramore", 2, -1497.558452197748),
        ],
    )
    lines = [r.line for r in report.trend_report(ranked).orderBy("line_no").collect()]
    assert len(lines) == 2 + 4 * 2 + 4 + 2 + 4 * 1
    assert lines[0] == "Top 10 fastest growing searches:"
    assert lines[1] == ""
    assert lines[2] == " " * 18 + "Search string: [air conditioner]"
    assert lines[3] == "  dU/dt² in Change in interest over msec²: [1.467192565786271E-6]"
    assert lines[4].startswith('    Explanation: The average number of users per millisecond that search for "air conditioner"appears')
    assert lines[5] == ""
    assert lines[6] == " " * 18 + "Search string: [vacuum]"
    assert lines[10:14] == ["", "", "", ""]
    assert lines[14] == "Top 10 fastest declining searches:"
    assert lines[16] == " " * 18 + "Search string: [paramore]"
    assert lines[17] == "  dU/dt² in Change in interest over msec²: [-1.497558452197748E-6]"
    assert lines[-1] == ""


def test_report_file_is_crlf_and_replaced(spark, scratch):
    path = os.path.join(scratch, "report")
    ranked = ranked_df(spark, [("declining", 1, "paramore", 2, -1497.558452197748)])
    sinks.write_report(report.trend_report(ranked), path)
    sinks.write_report(report.trend_report(ranked), path)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    text = open(parts[0], "rb").read().decode("utf-8")
    assert text.startswith("Top 10 fastest growing searches:\r\n\r\n\r\n")
    assert text.endswith("\r\n")
    assert "\n" not in text.replace("\r\n", "")


def test_snapshots_are_stamped_and_never_overwritten(spark, scratch):
    events = events_df(spark, [("a", 0), ("a", 5), ("a", 7), ("b", 3)])
    path = sinks.save_snapshot(sinks.series_lines(series.rate_series(events)), scratch, sinks.SERIES_SNAPSHOT, 1499661816940)
    assert path.endswith("distinct-query-and-coords1499661816940")
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["(a,[(0,2.0E8),(1,5.0E8)])", "(b,null)"]
    with pytest.raises(Exception):
        sinks.save_snapshot(sinks.series_lines(series.rate_series(events)), scratch, sinks.SERIES_SNAPSHOT, 1499661816940)
    slopes = trend.trend_slopes(series.rate_points(events))
    p2 = sinks.save_snapshot(sinks.slopes_lines(slopes), scratch, sinks.SLOPES_SNAPSHOT, 5)
    assert [r.value for r in spark.read.text(p2).collect()] == ["(3.0E8,a)"]


def test_whole_log_program(spark, scratch):
    # Made-up landed lines: one key rising in rate, one falling, one malformed and one untimed line.
    lines = [LOG_HEADER]
    for i, t in enumerate([0, 60, 100, 120, 130, 135]):
        lines.append(f"u;1;c;Rising Key;x;2026-03-02T10:{t // 60:02d}:{t % 60:02d}")
    for t in [0, 5, 15, 45, 120, 300]:
        lines.append(f"u;1;c;falling-key;x;2026-03-02T11:{t // 60:02d}:{t % 60:02d}")
    lines += ["u;1;c;;x;2026-03-02T10:00", "u;1;c;q;x;2026-03-02 10:00"]
    rows = [("searchlog/2026-03-03/clicks-000.csv", i + 1, line) for i, line in enumerate(lines)]
    log = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    out = os.path.join(scratch, "run")
    paths = run_log_trends(log, out, stamp_ms=1700000000000)
    ranked = {(r.direction, r.key) for r in spark.read.parquet(paths["rankings"]).collect()}
    assert ranked == {("increasing", "rising key"), ("declining", "fallingkey")}
    assert spark.read.parquet(paths["malformed"]).count() == 1
    assert spark.read.parquet(paths["untimed"]).count() == 2
    for name in ("distinct-query-and-coords", "distinct-query-and-means", "slope-query"):
        assert os.path.isdir(os.path.join(out, f"{name}1700000000000"))
    held = written_outputs(spark, paths).collect()
    text = [r.line for r in sorted((r for r in held if r.output == "report"), key=lambda r: r.line_no)]
    assert text[:3] == ["Top 10 fastest growing searches:\r\n", "\r\n", "                  Search string: [rising key]\r\n"]
    assert text[3] == report.CHANGE_LINE + "]\r\n"
    slopes = {r.key: r.slope for r in spark.read.parquet(paths["rankings"]).collect()}
    assert {r.key: r.value for r in held if r.output == sinks.SLOPES_SNAPSHOT} == slopes
    assert {r.key: r.value for r in held if r.output == sinks.SERIES_SNAPSHOT} == {"rising key": 5, "fallingkey": 5}
    changes = [r.value for r in held if r.output == "report" and r.value is not None]
    assert len(changes) == 2 and all(r.value > 0 for r in held if r.output == sinks.MEANS_SNAPSHOT)
    assert sorted((r.output, r.line_no, r.line) for r in held if r.source_file) == [
        ("malformed", 14, "u;1;c;;x;2026-03-02T10:00"), ("untimed", 1, "query_time"), ("untimed", 15, "2026-03-02 10:00")
    ]
    with pytest.raises(Exception):
        run_log_trends(log, out, stamp_ms=1700000000000)
    again = written_outputs(spark, run_log_trends(log, out, stamp_ms=1700000000001)).collect()
    assert sorted(map(str, again)) == sorted(map(str, held))
    with pytest.raises(Exception):
        run_log_trends(log, os.path.join(scratch, "strict"), strict=True)
