"""Raw landed search-log lines: layout checks, field extraction and parsing.

A log line holds ten ``;``-separated fields with no quoting.  Only the
search string (field 4) and the search time (field 6) feed the trend jobs;
the other fields are validated for presence and loaded by
``log_click_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchtrends.functions.expressions import (
    LOG_FIELDS,
    LOG_HEADER,
    log_time_millis,
    millis_to_ntz,
    normalize_key,
)

TOO_FEW_FIELDS = "too_few_fields"
EMPTY_FIELD = "empty_field"


class MalformedLogError(ValueError):
    """Raised in strict mode when a log line has an invalid field layout."""


def scan_text_log(spark: SparkSession, path: str, name_col: str = "_metadata.file_path") -> DataFrame:
    """Landed text files as ``(source_file, line_no, line)``, one row per physical line.

    Only a line feed ends a line, so a carriage return stays.  Large files
    are read in several splits at once.  Lines are numbered within their
    split, by the row ids that each reading task gives out in order, and
    moved on by the lines of the file's earlier splits: one small row per
    split, joined back to the lines without shuffling them by file.
    ``name_col`` may be a partition column of ``path`` that names the file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col(name_col).alias("source_file"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file", "split").agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("file").orderBy("split"))
    splits = splits.select("file", "split", (so_far - F.col("n") - F.col("first_id") + 1).alias("shift"))
    return lines.join(splits, ["file", "split"]).select(
        "source_file", (F.col("row_id") + F.col("shift")).cast("int").alias("line_no"), "line"
    )


def search_log_lines(log: DataFrame) -> DataFrame:
    """Every stored line unchanged, flagged when it is the header line."""
    return log.select("source_file", "line_no", "line", (F.col("line") == F.lit(LOG_HEADER)).alias("is_header"))


def _parts(log: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), ";", -1)
    first_six_empty = F.exists(F.slice(parts, 1, 6), lambda p: p == F.lit(""))
    reason = (
        F.when(F.size(parts) < 6, F.lit(TOO_FEW_FIELDS))
        .when(first_six_empty, F.lit(EMPTY_FIELD))
    )
    return log.select("*", parts.alias("parts"), reason.alias("reason"))


def search_log_fields(log: DataFrame) -> DataFrame:
    """``raw_query`` (field 4) and ``raw_time`` (field 6) of every line with a valid layout.

    Valid: at least 6 parts and none of the first 6 empty; quotes are
    ordinary characters.  Header lines are valid.
    """
    return (
        _parts(log)
        .where(F.col("reason").isNull())
        .select("source_file", "line_no", F.get(F.col("parts"), 3).alias("raw_query"), F.get(F.col("parts"), 5).alias("raw_time"))
    )


def malformed_log_lines(log: DataFrame) -> DataFrame:
    """Lines with an invalid layout and the reason: ``too_few_fields`` or ``empty_field``."""
    return _parts(log).where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def route_log_lines(log: DataFrame) -> DataFrame:
    """Every line once, with its ``outcome`` (``malformed``, ``untimed`` or ``event``) and what that outcome needs.

    Lets a job read and parse the raw lines a single time, write them by
    outcome, and take quarantines and events from the written table.
    """
    valid = F.col("reason").isNull()
    parsed = _parts(log).withColumn("raw_time", F.when(valid, F.get("parts", 5))).withColumn("ts_ms", log_time_millis("raw_time"))
    event = F.col("ts_ms").isNotNull()
    return parsed.select(
        F.when(~valid, "malformed").when(event, "event").otherwise("untimed").alias("outcome"),
        "source_file",
        "line_no",
        F.when(~valid, F.col("line")).alias("line"),
        "reason",
        F.when(~event, F.col("raw_time")).alias("raw_time"),
        (F.col("line") == F.lit(LOG_HEADER)).alias("is_header"),
        F.when(event, normalize_key(F.get("parts", 3))).alias("key"),
        "ts_ms",
    )


def check_layout(log: DataFrame) -> None:
    """Strict mode: fail when any line has an invalid layout."""
    fail_on_malformed(malformed_log_lines(log))


def fail_on_malformed(malformed: DataFrame) -> None:
    """Raise an error that names one of the given malformed lines, if there is any."""
    bad = malformed.limit(1).collect()
    if bad:
        row = bad[0]
        raise MalformedLogError(f"malformed log line {row['source_file']}:{row['line_no']} ({row['reason']})")


def parsed_query_times(fields: DataFrame) -> DataFrame:
    """Search time of each valid line as epoch ms, null when it does not parse."""
    return fields.select("source_file", "line_no", "raw_time", log_time_millis("raw_time").alias("ts_ms"))


def _timed_fields(log: DataFrame) -> DataFrame:
    return search_log_fields(log).select(
        "source_file", "line_no", "raw_query", "raw_time", log_time_millis("raw_time").alias("ts_ms")
    )


def log_search_events(log: DataFrame, strict: bool = False) -> DataFrame:
    """Search events of the raw log: ``source_file, line_no, key, ts_ms``.

    Malformed lines and lines whose time does not parse (headers included)
    are dropped; with ``strict=True`` a malformed line fails the run
    instead.  Every remaining line is one hit, redelivered copies included.
    """
    if strict:
        check_layout(log)
    return (
        _timed_fields(log)
        .where(F.col("ts_ms").isNotNull())
        .select("source_file", "line_no", normalize_key("raw_query").alias("key"), "ts_ms")
    )


def untimed_log_lines(log: DataFrame) -> DataFrame:
    """Valid lines whose search time does not parse; header lines are flagged."""
    return (
        _parts(log)
        .where(F.col("reason").isNull())
        .select(
            "source_file",
            "line_no",
            F.get(F.col("parts"), 5).alias("raw_time"),
            (F.col("line") == F.lit(LOG_HEADER)).alias("is_header"),
        )
        .where(log_time_millis("raw_time").isNull())
    )


def _number(text, pattern: str, to: str):
    return F.when(text.rlike(pattern), text.try_cast(to))


def log_click_records(log: DataFrame) -> DataFrame:
    """Every valid non-header line as a typed click with the log's ten-field schema.

    Missing parts are null and parts past the tenth are ignored; times are
    parsed like search times into ``timestamp_ntz``; ``location`` becomes
    ``lat`` and ``lon`` when it holds exactly two numbers.
    """
    parted = _parts(log).where(F.col("reason").isNull() & (F.col("line") != F.lit(LOG_HEADER)))
    p = F.col("parts")
    field = {name: F.get(p, i) for i, name in enumerate(LOG_FIELDS)}
    loc = F.split(field["location"], ",", -1)
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    two = (F.size(loc) == 2) & F.get(loc, 0).rlike(number) & F.get(loc, 1).rlike(number)
    return parted.select(
        "source_file",
        "line_no",
        field["user"].alias("user"),
        field["sku"].alias("sku"),
        field["category"].alias("category"),
        field["query"].alias("query"),
        millis_to_ntz(log_time_millis(field["click_time"])).alias("click_time"),
        millis_to_ntz(log_time_millis(field["query_time"])).alias("query_time"),
        field["city"].alias("city"),
        field["country"].alias("country"),
        F.when(two, F.get(loc, 0).try_cast("double")).alias("lat"),
        F.when(two, F.get(loc, 1).try_cast("double")).alias("lon"),
        _number(field["time_spent"], r"^[+-]?[0-9]+$", "int").alias("time_spent"),
    )


def log_file_audit(log: DataFrame) -> DataFrame:
    """Per landed file: line counts by ingest outcome and the span of its event times.

    ``lines = malformed + headers + untimed + events`` holds for every file.
    One pass over the lines with a single grouped aggregate.
    """
    parted = _parts(log)
    valid = F.col("reason").isNull()
    header = F.col("line") == F.lit(LOG_HEADER)
    ts = F.when(valid, log_time_millis(F.get(F.col("parts"), 5)))
    outcome = parted.select(
        "source_file",
        "landed_at",
        F.col("reason").isNotNull().alias("is_malformed"),
        (valid & header).alias("is_header"),
        ts.alias("ts_ms"),
        (valid & ~header).alias("is_data"),
    )

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return outcome.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        n(F.col("is_header")).alias("headers"),
        n(F.col("is_malformed")).alias("malformed"),
        n(F.col("is_data") & F.col("ts_ms").isNull()).alias("untimed"),
        n(F.col("ts_ms").isNotNull()).alias("events"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )


def redelivered_log_lines(log: DataFrame) -> DataFrame:
    """Data lines whose exact text occurs on two or more rows, with copy count and file span."""
    data = log.where((F.col("line") != F.lit(LOG_HEADER)) & (F.regexp_replace(F.col("line"), r"\s", "") != F.lit("")))
    return (
        data.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .where(F.col("copies") >= 2)
    )
