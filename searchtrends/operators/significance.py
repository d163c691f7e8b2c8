"""Which trends are more than chance: a rank test of each key's rates, with a limit on false discoveries over all keys."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.sources.staging import stage

#: Points of one key compared in one task, and bands of rates into which longer series are cut as well.
BLOCK_POINTS, BANDS, MARKS = 1 << 16, 1000, 64
SUMS = "key string, n long, s long, ties double"


def signed_pairs(group: np.ndarray, value: np.ndarray, weight: np.ndarray, groups: int) -> np.ndarray:
    """For each group, the pairs whose later value is higher less those whose later value is lower.

    Items come group by group in time order, and an item of weight w counts as w equal ones.  Neighbouring
    stretches of 1, 2, 4, ... items are compared, each with sorted values, as a merge sort would.
    """
    _, rank = np.unique(value, return_inverse=True)
    ranks, sums = int(rank.max(initial=0)) + 1, np.zeros(groups, np.int64)
    sizes = np.bincount(group, minlength=groups)
    place = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    order, width = np.arange(len(group)), 1
    while width < sizes.max(initial=0):
        stretch = first + place // (2 * width) * (2 * width)  # where the pair of stretches begins
        key = stretch * ranks + rank
        order = order[np.argsort(key[order], kind="stable")]
        later = place // width % 2 == 1
        early, late = order[~later[order]], order[later[order]]
        weights, keys = np.insert(np.cumsum(weight[early]), 0, 0), key[early]
        at = [weights[np.searchsorted(keys, k, side)] for k, side in ((key[late], "left"), (key[late], "right"))]
        ends = [weights[np.searchsorted(keys, (stretch[late] + more) * ranks)] for more in (0, 1)]
        np.add.at(sums, group[late], weight[late] * ((at[0] - ends[0]) - (ends[1] - at[1])))
        width *= 2
    return sums


def _tie_terms(group: np.ndarray, value: np.ndarray, weight: np.ndarray, groups: int) -> np.ndarray:
    """Sum of ``t (t - 1) (2 t + 5)`` over the sets of ``t`` equal values of each group."""
    _, rank = np.unique(value, return_inverse=True)
    ranks = int(rank.max(initial=0)) + 1
    sets, own = np.unique(group * ranks + rank, return_inverse=True)
    t = np.bincount(own, weight, len(sets))
    return np.bincount(sets // ranks, t * (t - 1) * (2 * t + 5), groups)


def _steps(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row number of each entry of a column of lists of structs, and the entries' fields."""
    lists = batch[column]
    steps = lists.flatten()
    return np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy())), [steps.field(i).to_numpy() for i in range(steps.type.num_fields)]


def _sums(batch: pa.RecordBatch, n: np.ndarray, s: np.ndarray, ties: np.ndarray, **more: pa.Array) -> pa.RecordBatch:
    columns = {"key": batch["key"], "n": pa.array(n.astype(np.int64)), "s": pa.array(s), "ties": pa.array(ties.astype(float))}
    return pa.RecordBatch.from_pydict(columns | more)


CELL = pa.struct([("band", pa.int32()), ("y", pa.float64()), ("n", pa.int64())])


def _within_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the points of each block; of keys with several blocks, also count the equal rates of each one by band."""
    for batch in batches:
        row, (x, y) = _steps(batch, "points")
        order = np.lexsort((x, row))
        row, y, one = row[order], y[order], np.ones(len(row), np.int64)
        long = ~batch["bounds"].is_null().to_numpy(zero_copy_only=False)
        ties = np.where(long, 0.0, _tie_terms(row, y, one, len(batch)))
        cells: list[list | None] = [None] * len(batch)
        for i in np.flatnonzero(long):
            rates, counts = np.unique(y[np.searchsorted(row, i) : np.searchsorted(row, i, "right")], return_counts=True)
            band = np.searchsorted(batch["bounds"][i].values.to_numpy(), rates, "left")
            cells[i] = [{"band": b, "y": v, "n": n} for b, v, n in zip(band.tolist(), rates.tolist(), counts.tolist(), strict=True)]
        yield _sums(batch, np.bincount(row, minlength=len(batch)), signed_pairs(row, y, one, len(batch)), ties, block=batch["block"], cells=pa.array(cells, pa.list_(CELL)))


def _across_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of points in different blocks and different bands, from the counts of both."""
    for batch in batches:
        row, (block, band, n) = _steps(batch, "grid")
        sums = np.zeros(len(batch), np.int64)
        for i in range(len(batch)):
            own = row == i
            counts = np.zeros((int(block[own].max()) + 1, BANDS + 1), np.int64)
            counts[block[own], band[own]] = n[own]
            earlier = np.cumsum(counts, 0) - counts
            up_to = np.cumsum(earlier, 1)
            sums[i] = np.sum(counts * ((up_to - earlier) - (up_to[:, -1:] - up_to)))
        zero = np.zeros(len(batch))
        yield _sums(batch, zero, sums, zero)


def _within_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of points in one band but different blocks, and the ties of that band's rates."""
    for batch in batches:
        row, (block, y, n) = _steps(batch, "cells")
        order = np.lexsort((y, block, row))
        row, block, y, n = row[order], block[order], y[order], n[order]
        _, same = np.unique(row * (int(block.max(initial=0)) + 1) + block, return_inverse=True)
        whole = np.bincount(same, n).astype(np.int64)
        first = np.unique(same, return_index=True)[1]
        # within a block the cells come in ascending order, so each of their pairs was counted as rising
        rising = (whole * whole - np.bincount(same, n * n).astype(np.int64)) // 2
        s = signed_pairs(row, y, n, len(batch))
        np.subtract.at(s, row[first], rising)
        yield _sums(batch, np.zeros(len(batch)), s, _tie_terms(row, y, n, len(batch)))


def _tests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, s, ties = (batch[c].to_numpy().astype(float) for c in ("n", "s", "ties"))
        spread = np.sqrt(np.maximum((n * (n - 1) * (2 * n + 5) - ties) / 18, 1e-300))
        z = np.where(s == 0, 0.0, (s - np.sign(s)) / spread)
        p = [math.erfc(abs(v) / math.sqrt(2)) for v in z.tolist()]
        yield pa.RecordBatch.from_pydict({"key": batch["key"], "n": batch["n"], "s": batch["s"], "z": pa.array(z), "p": pa.array(p)})


def pair_sums(points: DataFrame, block_points: int = BLOCK_POINTS) -> DataFrame:
    """For each key with two points or more: ``key, n, s, ties``.

    ``s`` is the number of pairs of points whose later rate is higher less those whose later rate is lower,
    and ``ties`` what equal rates take off its variance.
    Every pair counts, yet no task compares more than a block of a key's points.
    Pairs within a block are counted there.  Of other pairs, those whose rates lie in
    different bands are counted from a grid of blocks and bands, and the rest within each band.
    """
    block = F.floor(F.col("x") / block_points).alias("block")
    blocks = stage(points.groupBy("key", block).agg(F.collect_list(F.struct("x", "y")).alias("points")), "rate-blocks")

    full = blocks.where((F.size("points") >= block_points) | (F.col("block") > 0))  # of keys that may have several
    rates = F.array_sort(F.transform("points", lambda p: p["y"]))
    picked = F.transform(F.sequence(F.lit(0), F.lit(MARKS - 1)), lambda i: F.get("rates", F.floor(i * F.size("rates") / MARKS).cast("int")))
    marks = full.select("key", "block", rates.alias("rates")).select("key", "block", picked.alias("marks"))
    marks = marks.groupBy("key").agg(F.array_sort(F.flatten(F.collect_list("marks"))).alias("marks"), F.max("block").alias("last")).where("last > 0")
    step = F.ceil(F.size("marks") / BANDS).cast("int")
    bounds = F.array_distinct(F.filter("marks", lambda m, i: i % step == 0))
    bounds = marks.select("key", bounds.alias("bounds"), F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block"))

    counted = blocks.join(bounds, ["key", "block"], "left").select("key", "block", "points", "bounds")
    schema = f"{SUMS}, block long, cells array<struct<band:int,y:double,n:long>>"
    counted = stage(counted.mapInArrow(_within_blocks, schema), "rate-comparisons")
    cells = counted.where("cells IS NOT NULL").select("key", "block", F.inline("cells").alias("band", "y", "m"))
    grid = cells.groupBy("key", "block", "band").agg(F.sum("m").alias("m")).groupBy("key").agg(F.collect_list(F.struct("block", "band", "m")).alias("grid"))
    bands = cells.groupBy("key", "band").agg(F.collect_list(F.struct("block", "y", "m")).alias("cells")).select("key", "cells")
    parts = counted.select("key", "n", "s", "ties").unionByName(grid.mapInArrow(_across_bands, SUMS)).unionByName(bands.mapInArrow(_within_bands, SUMS))
    return parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ties").alias("ties")).where("n > 1")


def trend_significance(points: DataFrame, false_share: float = 0.05, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Test each key's rates for a steady rise or fall: ``key, n, s, z, significant``.

    ``s`` is the number of pairs of points whose later rate is higher less
    those whose later rate is lower, ``z`` its distance from chance (Mann-Kendall, with ties).
    Among the keys called significant, the expected share of chance results is ``false_share`` (Benjamini-Hochberg).
    """
    tested = stage(pair_sums(points, block_points).mapInArrow(_tests, "key string, n long, s long, z double, p double"), "trend-tests")
    return tested.select("key", "n", "s", "z", (F.col("p") <= _p_limit(tested, false_share)).alias("significant"))


def _p_limit(tested: DataFrame, false_share: float) -> float:
    """Largest limit L that equals ``false_share`` times the share of keys with a p-value up to L; -1 if no key is under it.

    Comes down from ``false_share`` itself: each pass counts the keys under the last limit, and the limit stops there or falls.
    """
    keys, limit, under = tested.count(), false_share, None
    while keys and under != (now := tested.where(F.col("p") <= limit).count()):
        under, limit = now, false_share * now / keys
    return limit if under else -1.0
