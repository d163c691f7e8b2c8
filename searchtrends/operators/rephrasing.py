"""How users rephrase searches, and which keys are misspellings of others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def search_refinements(events: DataFrame, within_ms: int = 1_800_000) -> DataFrame:
    """Per ``(key, next_key)``: how often users search ``next_key`` next after ``key``, and how many users do.

    ``events`` has ``user_hash, key, ts_ms``; rows without a user are left
    out.  A user's next searches are those at their next search time, if it
    is at most ``within_ms`` later.  Equal pairs aren't counted.

    A very busy user is split by time: each group holds the search times of
    one span of ``within_ms`` and of the span after it, which is as far ahead
    as the next search may be.  One row holds what a user searched in one ms.
    """
    span = F.floor(F.col("ts_ms") / F.lit(within_ms))
    times = events.where("user_hash IS NOT NULL").groupBy("user_hash", "ts_ms").agg(F.collect_set("key").alias("keys"))
    spread = times.withColumn("own_span", span).withColumn("span", F.explode(F.array(F.col("own_span"), F.col("own_span") - 1)))
    ahead = Window.partitionBy("user_hash", "span").orderBy("ts_ms")
    steps = spread.select(
        "*", F.lead("ts_ms").over(ahead).alias("next_ms"), F.lead("keys").over(ahead).alias("next_keys")
    ).where((F.col("span") == F.col("own_span")) & (F.col("next_ms") - F.col("ts_ms") <= within_ms))
    pairs = steps.select("user_hash", F.explode("keys").alias("key"), "next_keys").select(
        "user_hash", "key", F.explode("next_keys").alias("next_key")
    )
    per_user = pairs.where("key != next_key").groupBy("key", "next_key", "user_hash").agg(F.count(F.lit(1)).alias("times"))
    return per_user.groupBy("key", "next_key").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("users"))


def _without_one(key: Column) -> Column:
    """Each character of a key with its place and the key without it."""
    return F.transform(
        F.sequence(F.lit(1), F.length(key)),
        lambda i: F.struct(
            i.alias("place"), F.substr(key, i, F.lit(1)).alias("char"), F.concat(F.substr(key, F.lit(1), i - 1), F.substr(key, i + 1)).alias("rest")
        ),
    )


def spelling_corrections(events: DataFrame, ratio: int = 10) -> DataFrame:
    """Keys that one edit turns into a key with at least ``ratio`` times their events: the most searched such key.

    An edit inserts, deletes or replaces one character.  Digits inserted,
    deleted or replaced by digits don't count, as they name another product.
    The empty key takes no part.

    Keys meet through what is left of them without one character, never all
    with all: keys that are equal but for one place share that rest and that
    place, and at most one key for each character does.  Keys whose length no
    common key comes near are left out before they are taken apart.
    """
    keys = events.where("key != ''").groupBy("key").agg(F.count(F.lit(1)).alias("events"))
    common = keys.where(F.col("events") >= ratio)
    lengths = common.select(F.explode(F.array(*(F.length("key") + d for d in (-1, 0, 1)))).alias("size")).distinct()
    near = keys.join(lengths, F.length("key") == F.col("size"), "left_semi")
    apart = near.select("key", "events", F.explode(_without_one(F.col("key"))).alias("cut")).select("key", "events", "cut.*")

    def correcting(df: DataFrame) -> DataFrame:
        return df.select(F.col("key").alias("correction"), F.col("events").alias("correction_events"), *(c for c in df.columns if c not in ("key", "events")))

    digit = F.col("char").rlike("[0-9]")
    replaced = apart.join(correcting(apart.where(F.col("events") >= ratio)).withColumnRenamed("char", "new_char"), ["place", "rest"]).where(
        (F.col("char") != F.col("new_char")) & ~(digit & F.col("new_char").rlike("[0-9]"))
    )
    cut = apart.where(~digit & (F.col("rest") != "")).drop("place", "char").distinct()  # a doubled letter gives the same rest twice
    deleted = cut.join(correcting(common), F.col("rest") == F.col("correction"))
    inserted = keys.join(correcting(cut.where(F.col("events") >= ratio)), F.col("key") == F.col("rest"))
    columns = ["key", "events", "correction", "correction_events"]
    found = replaced.select(columns).unionByName(deleted.select(columns)).unionByName(inserted.select(columns))
    best = F.min_by(F.struct("correction", "correction_events"), F.struct(-F.col("correction_events"), "correction"))
    return (
        found.where(F.col("correction_events") >= ratio * F.col("events"))
        .groupBy("key", "events")
        .agg(best.alias("best"))
        .select("key", "events", "best.*")
    )
