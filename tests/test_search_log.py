import os

import pytest

from searchtrends.functions.expressions import LOG_HEADER
from searchtrends.sources import search_log as sl

# Made-up log lines for the test, in the landed layout; the user hashes are not real.
LINES = [
    LOG_HEADER,
    "u;1;c;tv;t;T",
    "u;1;c;tv;t;T;;NL",
    'u;1;c;42" tv;t;T',
    'u;1;c;"a;b";t;T',
    "u;;c;tv;t;T",
    "u;1;c;;t;T",
    "u;1;c;tv",
    "",
    "   ",
    "ab12;77;pcat0000001;Zentab Pro!;2026-03-02T12:30:25.844;2026-03-02T12:26:47.70;Town;US;25.1,-108.5;64",
    "ab12;77;pcat0000001;zentab-pro;2026-03-02T12:30;2026-3-2T9:05;;US;;",
    "ab12;77;pcat0000001;zentab pro;2026-03-02T12:30;2026-03-02 09:05;;US;x,y;abc;extra",
    "ab12;77;pcat0000001;zentab pro;2026-03-02T12:30;2026-03-02T09:05:01.5\r",
]


@pytest.fixture()
def log(spark):
    rows = [("searchlog/2026-03-02/clicks-000.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string").selectExpr(
        "*", "TIMESTAMP_NTZ'2026-03-03 05:00:00' AS landed_at"
    )


def test_fields_and_malformed_partition_the_lines(log):
    fields = {r.line_no: (r.raw_query, r.raw_time) for r in sl.search_log_fields(log).collect()}
    bad = {r.line_no: r.reason for r in sl.malformed_log_lines(log).collect()}
    assert fields[2] == ("tv", "T") and fields[3] == ("tv", "T")
    assert fields[4] == ('42" tv', "T")
    assert fields[5] == ('"a', "t")
    assert fields[1] == ("query", "query_time")
    assert bad == {6: "empty_field", 7: "empty_field", 8: "too_few_fields", 9: "too_few_fields", 10: "too_few_fields"}
    assert len(fields) + len(bad) == len(LINES)


def test_events_untimed_and_audit(log):
    events = {r.line_no: (r.key, r.ts_ms) for r in sl.log_search_events(log).collect()}
    assert events == {
        11: ("zentab pro", 1772454407700),
        12: ("zentabpro", 1772442300000),
    }
    untimed = {r.line_no: r.is_header for r in sl.untimed_log_lines(log).collect()}
    assert untimed[1] is True
    assert set(untimed) == {1, 2, 3, 4, 5, 13, 14}
    audit = sl.log_file_audit(log).first()
    assert (audit.lines, audit.headers, audit.malformed, audit.untimed, audit.events) == (14, 1, 5, 6, 2)
    assert audit.lines == audit.headers + audit.malformed + audit.untimed + audit.events
    assert (audit.first_ts_ms, audit.last_ts_ms) == (1772442300000, 1772454407700)


def test_strict_mode_fails_on_malformed(log):
    with pytest.raises(sl.MalformedLogError):
        sl.log_search_events(log, strict=True)


def test_click_records(log):
    recs = {r.line_no: r for r in sl.log_click_records(log).collect()}
    assert 1 not in recs and 6 not in recs
    r = recs[11]
    assert (r.user, r.sku, r.category, r.query, r.city, r.country) == ("ab12", "77", "pcat0000001", "Zentab Pro!", "Town", "US")
    assert (r.lat, r.lon, r.time_spent) == (25.1, -108.5, 64)
    assert str(r.query_time) == "2026-03-02 12:26:47.700000"
    assert (recs[12].lat, recs[12].time_spent, recs[12].city) == (None, None, "")
    assert (recs[13].lat, recs[13].time_spent, recs[13].query_time) == (None, None, None)
    assert recs[2].lat is None and recs[2].query_time is None


def test_redelivered_lines(spark):
    rows = [("f1", 1, "a;b"), ("f2", 4, "a;b"), ("f2", 5, "a;b\r"), ("f3", 1, " \t"), ("f3", 2, " \t"), ("f1", 2, LOG_HEADER), ("f2", 1, LOG_HEADER)]
    log = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    got = [(r.line, r.copies, r.first_file, r.last_file) for r in sl.redelivered_log_lines(log).collect()]
    assert got == [("a;b", 2, "f1", "f2")]


def test_scan_text_log_round_trip(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "clicks-000.csv"), "w", newline="") as fh:
        fh.write(LOG_HEADER + "\n" + "u;1;c;tv;t;T\r\n" + "\n" + "x;y\n")
    lines = {r.line_no: r.line for r in sl.scan_text_log(spark, folder).collect()}
    assert lines == {1: LOG_HEADER, 2: "u;1;c;tv;t;T\r", 3: "", 4: "x;y"}


def test_files_cut_into_many_splits_keep_their_line_numbers(spark, scratch):
    texts = {"a": ["é" * 9, "", "x\r", "", " tab\t"] * 7, "b": ["one line longer than any split of its file"] * 3}
    for name, lines in texts.items():
        with open(os.path.join(scratch, name), "w", newline="", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    try:
        found = sl.scan_text_log(spark, scratch)
        rows = found.collect()
        assert spark.read.text(scratch).rdd.getNumPartitions() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.source_file.rsplit("/", 1)[1], r.line_no): r.line for r in rows}
    assert len(got) == len(rows)
    assert got == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}
