"""Streaming and incremental variants of the trend jobs.

Sources are folders that receive new Parquet files (landed log lines or
typed clicks); Structured Streaming's file source tracks which files are
done in the checkpoint, so a restart resumes where it stopped.

* ``start_log_ingest``      -- landed lines to an events table plus quarantines;
* ``start_click_hits``      -- additive per-batch hit counts per (key, ms);
* ``start_trend_refresh``   -- hit counts plus per-key slope updates, so the
  rankings can be read at any time;
* ``start_click_dedup``     -- drops redelivered click copies with a watermark;
* ``start_daily_hits``      -- daily counts split into on-time and late rows;
* ``refresh_trends_by_day`` -- batch refresh of stored events, bucket moments and slopes per landing day.

Outputs written by ``foreachBatch`` go through ``batches.write_batch``,
which makes a retried batch replace its own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchtrends.functions.expressions import MS_PER_DAY, ntz_millis
from searchtrends.operators.activity import day_of
from searchtrends.operators.moments import BUCKET_STATS_SCHEMA, bucket_stats, merge_stats, slopes_from_bucket_stats
from searchtrends.operators.series import DEFAULT_BUCKET_MS, bucketed_instants, hits_per_instant
from searchtrends.operators.trend import ranked_trends
from searchtrends.sources import search_log as sl
from searchtrends.sources.clicks import click_search_events
from searchtrends.streaming.batches import latest_rows, listed_values, read_batches, write_batch, write_latest

EVENTS_SCHEMA = "source_file string, line_no int, key string, ts_ms bigint"
MALFORMED_SCHEMA = "source_file string, line_no int, line string, reason string"
UNTIMED_SCHEMA = "source_file string, line_no int, raw_time string, is_header boolean"
HITS_SCHEMA = "key string, ts_ms bigint, hits bigint"
DAILY_SCHEMA = "key string, day date, hits bigint, late bigint"
LATE_SCHEMA = "click_id bigint, key string, ts_ms bigint, day date, ingested_at timestamp_ntz"
STORED_EVENTS_SCHEMA = EVENTS_SCHEMA + ", event_day string, run int"
SLOPES_SCHEMA = "key string, n bigint, slope double"


def read_landed(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _start(df: DataFrame, each, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- log ingest


def start_log_ingest(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Landed log lines to ``<out_root>/events`` with malformed and untimed lines quarantined."""
    root = out_root.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(sl.log_search_events(batch), f"{root}/events", batch_id)
        write_batch(sl.malformed_log_lines(batch), f"{root}/quarantine/malformed", batch_id)
        write_batch(sl.untimed_log_lines(batch), f"{root}/quarantine/untimed", batch_id)
        batch.unpersist()

    return _start(lines, each, checkpoint, available_now)


def ingested_events(spark: SparkSession, out_root: str) -> DataFrame:
    """The events table written by ``start_log_ingest``."""
    return read_batches(spark, f"{out_root.rstrip('/')}/events", EVENTS_SCHEMA)


# ---------------------------------------------------------------- hits and trends


def start_click_hits(clicks: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-batch hit counts per (key, ms); late clicks simply add to their instant.

    Counts are additive, so no streaming state is kept: each batch writes
    its own partial counts and readers sum them (``current_hits``).
    """
    root = out_root.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(hits_per_instant(click_search_events(batch)), f"{root}/hits", batch_id)

    return _start(clicks, each, checkpoint, available_now)


def current_hits(spark: SparkSession, out_root: str) -> DataFrame:
    """Hit counts per (key, ms) over everything ingested so far."""
    deltas = read_batches(spark, f"{out_root.rstrip('/')}/hits", HITS_SCHEMA)
    return deltas.groupBy("key", "ts_ms").agg(F.sum("hits").cast("long").alias("hits"))


def start_trend_refresh(
    clicks: DataFrame, out_root: str, checkpoint: str, available_now: bool = True, full_every: int = 50
) -> StreamingQuery:
    """Keep per-key slopes current as clicks arrive.

    Hit counts are laid out by the day of the search.  Each batch reads back
    only the days it touched, sums up the regression moments of the touched keys' days anew, and refits these keys from
    their stored days.  A late click thus costs one day of its key, not the key's
    whole series, and a batch costs the same however long the stream has run.
    """
    root = out_root.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hits = hits_per_instant(click_search_events(batch)).withColumn("hit_day", _day_number()).withColumn("batch_id", F.lit(batch_id))
        # Only the batch's own folders are replaced, also when it is tried again.
        layout = hits.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hit_day", "batch_id")
        layout.parquet(f"{root}/hits")
        stored = spark.read.schema(f"{HITS_SCHEMA}, hit_day int, batch_id bigint").parquet(f"{root}/hits").where(F.col("batch_id") <= batch_id)
        new = stored.where(F.col("batch_id") == batch_id)
        # The calendar days of the new hits: at most one for each day of the log's span.
        days = [r["hit_day"] for r in new.select("hit_day").distinct().collect()]
        touched = new.select("key", "hit_day").distinct()
        affected = stored.where(F.col("hit_day").isin(days)).join(touched, ["key", "hit_day"], "left_semi")
        bucket = F.floor(F.col("ts_ms") / DEFAULT_BUCKET_MS).alias("bucket")
        instants = affected.groupBy("key", bucket, "ts_ms").agg(F.sum("hits").alias("hits")).repartition("key", "bucket")
        stats = merge_stats(bucket_stats(instants).withColumn("day", _day_number("first_ts")), ["key", "day"])
        stats = stats.withColumnRenamed("day", "bucket").withColumn("bucket", F.col("bucket").cast("long"))
        write_latest(stats, f"{root}/day_stats", ["key", "bucket"], batch_id, full_every)
        of_keys = latest_rows(spark, f"{root}/day_stats", stats.schema, ["key", "bucket"], batch_id).join(touched.select("key").distinct(), "key", "left_semi")
        write_latest(slopes_from_bucket_stats(of_keys), f"{root}/slopes", ["key"], batch_id, full_every)

    return _start(clicks, each, checkpoint, available_now)


def _day_number(ts_ms: str = "ts_ms"):
    return F.floor(F.col(ts_ms) / MS_PER_DAY).cast("int")


def current_slopes(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest slope of every key written by ``start_trend_refresh``."""
    return latest_rows(spark, f"{out_root.rstrip('/')}/slopes", SLOPES_SCHEMA, ["key"])


def current_rankings(spark: SparkSession, out_root: str, k: int = 10) -> DataFrame:
    """The growing and declining rankings over the current slopes."""
    return ranked_trends(current_slopes(spark, out_root), k).select("direction", "rank", "key", "n", "slope")


# ---------------------------------------------------------------- click dedup


def start_click_dedup(
    clicks: DataFrame, out_path: str, checkpoint: str, delay: str = "1 hour", available_now: bool = True
) -> StreamingQuery:
    """Write each click once: copies arriving within ``delay`` of ingestion are dropped.

    ``dropDuplicatesWithinWatermark`` keeps one state row per click id only
    until the ingestion-time watermark passes it, so state stays bounded by
    the redelivery window.  The file sink is exactly-once across restarts.
    """
    columns = clicks.columns
    event_time = F.timestamp_millis(ntz_millis("ingested_at"))
    deduped = (
        clicks.withColumn("_ingested", event_time)
        .withWatermark("_ingested", delay)
        .dropDuplicatesWithinWatermark(["click_id"])
        .select(*columns)
    )
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- daily hits


def start_daily_hits(clicks: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Daily hits per key; rows ingested after their day has closed are counted as late.

    A day closes at the start of the second day after it.  Whether a row is
    on time depends only on its own values, so the split is per row; each
    batch writes partial counts, and late rows also go to a side table.
    The latest ingestion time read so far is the stream's clock: the batch
    that moves it past a day's close publishes that day's final hits once
    (``closed_days``), as the clicks are read in the order of ingestion.
    """
    root = out_root.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        events = _daily_events(batch)
        batch_counts = events.groupBy("key", "day").agg(
            F.sum(F.when(F.col("on_time"), 1).otherwise(0)).cast("long").alias("hits"),
            F.sum(F.when(F.col("on_time"), 0).otherwise(1)).cast("long").alias("late"),
        )
        write_batch(batch_counts, f"{root}/daily", batch_id)
        write_batch(
            events.where(~F.col("on_time")).select("click_id", "key", "ts_ms", "day", "ingested_at"),
            f"{root}/late_rows",
            batch_id,
        )
        write_batch(_newly_closed(batch, root, batch_id), f"{root}/closed", batch_id)

    return _start(clicks, each, checkpoint, available_now)


def _newly_closed(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Hits per key of the days that close with this batch, added up over all batches so far."""
    spark = batch.sparkSession
    write_batch(batch.select(F.max(ntz_millis("ingested_at")).alias("ms")), f"{root}/clock", batch_id)
    clock = read_batches(spark, f"{root}/clock", "ms bigint, batch_id bigint")
    before, now = (clock.where(F.col("batch_id") < end).agg(F.coalesce(F.max("ms"), F.lit(0))).first()[0] for end in (batch_id, batch_id + 1))
    closes_ms = (F.unix_date("day").cast("long") + 2) * MS_PER_DAY
    counts = read_batches(spark, f"{root}/daily", DAILY_SCHEMA + ", batch_id bigint").where(F.col("batch_id") <= batch_id)
    closing = counts.where((closes_ms > before) & (closes_ms <= now))
    return closing.groupBy("key", "day").agg(F.sum("hits").alias("hits"))


def closed_days(spark: SparkSession, out_root: str) -> DataFrame:
    """Final on-time hits per key of every closed day, as published by ``start_daily_hits``."""
    return read_batches(spark, f"{out_root.rstrip('/')}/closed", "key string, day date, hits bigint")


def _daily_events(clicks: DataFrame) -> DataFrame:
    """Search events with their calendar day, ingestion time and whether they arrived on time."""
    rows = click_search_events(clicks, with_id=True, extra=("ingested_at",)).withColumn("day", day_of())
    closes_ms = (F.floor(F.col("ts_ms") / F.lit(MS_PER_DAY)) + F.lit(2)) * F.lit(MS_PER_DAY)
    return rows.withColumn("on_time", ntz_millis("ingested_at") < closes_ms)


def daily_hits(spark: SparkSession, out_root: str, closed_before: str | None = None) -> DataFrame:
    """Daily on-time and late hits per key; with ``closed_before`` (a date), only days closed by then."""
    parts = read_batches(spark, f"{out_root.rstrip('/')}/daily", "key string, day date, hits bigint, late bigint")
    out = parts.groupBy("key", "day").agg(
        F.sum("hits").cast("long").alias("hits"), F.sum("late").cast("long").alias("late")
    )
    if closed_before is not None:
        out = out.where(F.date_add(F.col("day"), 2) <= F.to_date(F.lit(closed_before)))
    return out


# ---------------------------------------------------------------- incremental refresh by landed file


def refresh_trends(log: DataFrame, state_root: str, bucket_ms: int = DEFAULT_BUCKET_MS) -> int:
    """Fold the lines of newly landed files into stored events and slopes; returns how many files were new.

    Meant to run after each landing, with the whole log or any part of it:
    files are known by ``source_file``, so it makes no difference in which
    order they land or how many land on a day.  Each run writes its own
    ``run=N`` folders under ``state_root``:

    * ``events`` -- the new files' events, laid out by calendar day;
    * ``stats`` -- regression moments (``operators.moments``) of the
      (key, bucket) groups that got new events, counted from all their events;
    * ``slopes`` -- the slopes of the keys that got new events;
    * ``files`` -- the new files, written last.  Without it a run doesn't
      count, and the next one takes its number and replaces what it wrote.

    Readers take the latest row of each group or key.
    """
    if MS_PER_DAY % bucket_ms:
        # Events are read back by day, so no bucket may straddle midnight.
        raise ValueError(f"bucket_ms must divide a day ({MS_PER_DAY} ms), got {bucket_ms}")
    spark, root = log.sparkSession, state_root.rstrip("/")
    done = _finished_runs(spark, root)
    landed = log.select("source_file").distinct()
    if done:
        landed = landed.join(spark.read.schema("source_file string").parquet(f"{root}/files"), "source_file", "left_anti")
    files = landed.persist()
    count = files.count()
    if count:
        _fold_in(log.join(files, "source_file", "left_semi"), root, done + 1, bucket_ms)
        files.write.mode("overwrite").parquet(f"{root}/files/run={done + 1}")
    files.unpersist()
    return count


def _fold_in(lines: DataFrame, root: str, run: int, bucket_ms: int) -> None:
    """Write the events, group statistics and slopes of one run."""
    spark = lines.sparkSession
    events = sl.log_search_events(lines).withColumn("event_day", day_of().cast("string"))
    events.write.mode("overwrite").partitionBy("event_day").parquet(f"{root}/events/run={run}")
    stored = spark.read.schema(STORED_EVENTS_SCHEMA).parquet(f"{root}/events").where(F.col("run") <= run)
    new = stored.where(F.col("run") == run)
    # The calendar days of the new events: at most one for each day of the log's span.
    days = [r["event_day"] for r in new.select("event_day").distinct().collect()]
    touched = new.select("key", F.floor(F.col("ts_ms") / F.lit(bucket_ms)).cast("long").alias("bucket")).distinct()
    affected = bucketed_instants(stored.where(F.col("event_day").isin(days)).select("key", "ts_ms"), bucket_ms)
    stats = bucket_stats(affected.join(touched, ["key", "bucket"], "left_semi"))
    stats.write.mode("overwrite").parquet(f"{root}/stats/run={run}")
    latest = _latest(spark, f"{root}/stats", BUCKET_STATS_SCHEMA, ["key", "bucket"], run)
    slopes = slopes_from_bucket_stats(latest.join(touched.select("key").distinct(), "key", "left_semi"))
    slopes.write.mode("overwrite").parquet(f"{root}/slopes/run={run}")


def _latest(spark: SparkSession, path: str, schema: str, keys: list[str], run: int) -> DataFrame:
    """Of the rows written up to ``run``, the latest one of each key."""
    rows = spark.read.schema(f"{schema}, run int").parquet(path).where(F.col("run") <= run)
    values = [c for c in rows.columns if c not in (*keys, "run")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "run").alias("latest")).select(*keys, "latest.*")


def _finished_runs(spark: SparkSession, root: str) -> int:
    """Number of the last finished run, 0 before the first."""
    return max(map(int, listed_values(spark, f"{root}/files", "run")), default=0)


def refreshed_slopes(spark: SparkSession, state_root: str) -> DataFrame:
    """The slopes kept by ``refresh_trends``: one row per key with at least one rate point."""
    root = state_root.rstrip("/")
    run = _finished_runs(spark, root)
    return _latest(spark, f"{root}/slopes", SLOPES_SCHEMA, ["key"], run) if run else spark.createDataFrame([], SLOPES_SCHEMA)
