"""Periods in which a search was made much more often than usual: the best path of a two-state automaton, found in parts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtrends.operators.series import DEFAULT_BUCKET_MS, ordered_events
from searchtrends.sources.staging import stage


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Best worth from each state to each other one over two stretches (a max-plus product of 2 x 2 matrices)."""
    return (left[:, :, :, None] + right[:, None, :, :]).max(2)


def _halve(worth: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbours within each group two by two; also returns which items are left ones, and which of these had a partner."""
    place = np.arange(len(worth)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.flatnonzero(place % 2 == 0)
    paired = place[left] + 1 < np.repeat(sizes, sizes)[left]
    joined = worth[left]
    joined[paired] = _join(worth[left[paired]], worth[left[paired] + 1])
    return joined, left, paired


def total_worth(worth: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Best worth of each group of consecutive items between any two states."""
    while len(worth) > len(sizes):
        worth, sizes = _halve(worth, sizes)[0], (sizes + 1) // 2
    return worth


def best_states(worth: np.ndarray, sizes: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States before and after each item on the best path through its group, whose first and last state are given.

    Halves the groups until one item is left, then finds the state in the middle of each pair on the way back.
    """
    if len(worth) == len(sizes):
        return before, after
    joined, left, paired = _halve(worth, sizes)
    start, end = best_states(joined, (sizes + 1) // 2, before, after)
    states = np.empty((2, len(worth)), np.int64)
    states[0, left], states[1, left] = start, end
    first, last, at = start[paired], end[paired], left[paired]
    middle = np.argmax(worth[at, first] + worth[at + 1, :, last], 1)  # equal worth: the usual state
    states[1, at], states[0, at + 1], states[1, at + 1] = middle, middle, last
    return states[0], states[1]


def _gap_worth(gap: np.ndarray, mean: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Worth of each gap in the usual state (0) and in a burst, less the price where a burst begins."""
    worth = np.zeros((len(gap), 2, 2))
    worth[:, :, 1] = (math.log(2) - gap / mean)[:, None]
    worth[:, 0, 1] -= np.log(gaps)
    return worth


def _lists(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    lists = batch[column]
    steps = lists.flatten()
    return np.diff(lists.offsets.to_numpy()), {f.name: steps.field(i).to_numpy() for i, f in enumerate(steps.type) if not pa.types.is_list(f.type)}


def _bucket_worth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, gap = _lists(batch, "gaps")
        mean, gaps = (np.repeat(batch[c].to_numpy(), sizes) for c in ("mean_gap", "n_gaps"))
        total = total_worth(_gap_worth(gap["next_ts_ms"] - gap["ts_ms"], mean, gaps), sizes).reshape(-1, 4)
        worth = pa.ListArray.from_arrays(pa.array(np.arange(len(total) + 1, dtype=np.int32) * 4), pa.array(total.ravel()))
        yield batch.drop_columns(["gaps"]).append_column("worth", worth)


def _bucket_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        sizes, part = _lists(batch, "buckets")
        worth = batch["buckets"].flatten().field("worth").flatten().to_numpy().reshape(-1, 2, 2)
        whole = total_worth(worth, sizes)
        before, after = best_states(worth, sizes, np.zeros(len(sizes), int), np.argmax(whole[:, 0], 1))
        row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
        columns = [batch["key"].take(row), pa.array(part["bucket"]), pa.array(before), pa.array(after)]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "bucket", "before", "after"])


def _burst_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of gaps in the burst state within each bucket, and whether they touch its start or end."""
    for batch in batches:
        sizes, gap = _lists(batch, "gaps")
        row = np.repeat(np.arange(len(sizes)), sizes)
        mean, gaps = (batch[c].to_numpy()[row] for c in ("mean_gap", "n_gaps"))
        worth = _gap_worth(gap["next_ts_ms"] - gap["ts_ms"], mean, gaps)
        before, after = best_states(worth, sizes, batch["before"].to_numpy(), batch["after"].to_numpy())
        within = after == 1
        edge = np.insert(np.diff(row) != 0, 0, True)
        first = np.flatnonzero(within & (edge | ~np.insert(within[:-1], 0, False)))
        last = np.flatnonzero(within & (np.append(edge[1:], True) | ~np.append(within[1:], False)))
        sums = [np.insert(np.cumsum(x), 0, 0) for x in (gap["hits"], worth[:, 1, 1])]
        hits, worth = (s[last + 1] - s[first] for s in sums)
        columns = {
            "start_ms": gap["ts_ms"][first], "end_ms": gap["next_ts_ms"][last], "gaps": last - first + 1, "hits": hits, "last_hits": gap["next_hits"][last],
            "worth": worth, "price": np.log(gaps[first]), "goes_on": before[first] == 1, "at_end": np.append(edge[1:], True)[last],
        }
        yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(row[first])), *map(pa.array, columns.values())], names=["key", *columns])


def search_bursts(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Bursts of each key: ``key, start_ms, end_ms, instants, hits, worth``.

    With ``n`` gaps between instants and a mean gap ``m``, a run of gaps ``g``
    is worth ``sum(ln 2 - g / m) - ln n``: what a doubled search rate explains
    better than the usual one, less a price per burst.  The bursts are the
    runs with the greatest total worth.

    The best path through all gaps is found bucket by bucket.  A bucket is
    summed up in four numbers, the best worth between either state at its
    start and at its end; these join to the states at all bucket borders,
    which then fix the path within each bucket.  No task sees more of a key than one
    bucket's gaps or its list of buckets.
    """
    pairs = ordered_events(events, bucket_ms).where(F.col("next_ts_ms").isNotNull())
    gap = F.struct("ts_ms", "next_ts_ms", "hits", "next_hits")
    gaps = pairs.groupBy("key", F.floor(F.col("ts_ms") / bucket_ms).alias("bucket")).agg(F.array_sort(F.collect_list(gap)).alias("gaps"))
    gaps = stage(gaps, "bucket-gaps")

    per_key = Window.partitionBy("key")
    span = F.max(F.element_at("gaps", -1)["next_ts_ms"]).over(per_key) - F.min(F.element_at("gaps", 1)["ts_ms"]).over(per_key)
    n_gaps = F.sum("size").over(per_key)
    ends = gaps.select("key", "bucket", F.size("gaps").alias("size"), F.array(F.element_at("gaps", 1), F.element_at("gaps", -1)).alias("gaps"))
    usual = ends.select("key", "bucket", n_gaps.alias("n_gaps"), (span / n_gaps).alias("mean_gap"))
    gaps = stage(gaps.join(usual, ["key", "bucket"]).select("key", "bucket", "n_gaps", "mean_gap", "gaps"), "bucket-gaps")

    worth = gaps.mapInArrow(_bucket_worth, "key string, bucket long, n_gaps long, mean_gap double, worth array<double>")
    buckets = worth.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("bucket", "worth"))).alias("buckets"))
    states = buckets.mapInArrow(_bucket_states, "key string, bucket long, before long, after long")
    schema = "key string, start_ms long, end_ms long, gaps long, hits long, last_hits long, worth double, price double, goes_on boolean, at_end boolean"
    # a burst of one gap is never worth its price, so one within a bucket takes two gaps, and a third one after it
    placed = gaps.join(states, ["key", "bucket"]).where("before = 1 OR after = 1 OR size(gaps) > 2")
    parts = stage(placed.mapInArrow(_burst_parts, schema), "burst-parts")

    cut = F.col("goes_on") | F.col("at_end")  # at most two for each bucket
    in_time = Window.partitionBy("key").orderBy("start_ms").rowsBetween(Window.unboundedPreceding, 0)
    joined = parts.where(cut).withColumn("burst", F.count_if(~F.col("goes_on")).over(in_time)).groupBy("key", "burst").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("gaps").alias("gaps"), F.sum("hits").alias("hits"),
        F.max_by("last_hits", "end_ms").alias("last_hits"), F.sum("worth").alias("worth"), F.max("price").alias("price"),
    )
    found = parts.where(~cut).drop("goes_on", "at_end").unionByName(joined.drop("burst")).withColumn("worth", F.col("worth") - F.col("price"))
    return found.where("worth > 0").select(
        "key", "start_ms", "end_ms", (F.col("gaps") + 1).alias("instants"), (F.col("hits") + F.col("last_hits")).alias("hits"), "worth"
    )
