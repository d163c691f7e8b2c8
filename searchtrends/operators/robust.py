"""Trends that a few freak rates can't decide: the median of the slopes between all pairs of a key's points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.operators.significance import pair_sums, signed_pairs
from searchtrends.operators.trend import ZERO_TOLERANCE, zero_rule
from searchtrends.sources.staging import stage

#: Points of a series solved in one task, and of one whose slopes are simply listed there.
SERIES_POINTS, LISTED_POINTS = 1 << 17, 1500
#: Random pairs from which the search for a median sets out in a task, and slopes listed at its end.
SAMPLE_PAIRS, LAST_SLOPES = 1 << 16, 1 << 18
#: Of a longer series: points from which the search sets out, slopes listed at its end, and points that meet to list them.
SAMPLE_POINTS, LISTED_SLOPES, BAND_POINTS = 1 << 15, 1 << 20, 2048
#: Relative width at which the search for a slope ends.
PRECISION = 1e-14
#: Where to look next, in widths of the range from the expected place.
OFFSETS = (-1 / 128, 1 / 128, -1 / 8192, 1 / 8192)


def _tilted_ranks(x: np.ndarray, y: np.ndarray, slope: float) -> np.ndarray:
    """Ranks of ``y - slope * x``, computed with twice the digits of a double so that close values keep their order."""
    high = slope * 134217729.0
    high -= high - slope
    product = slope * x
    lost = (high * x - product) + (slope - high) * x
    whole = y - product
    moved = whole - y
    rest = (y - (whole - moved)) - (product + moved) - lost
    value = whole + rest
    rest -= value - whole
    order = np.lexsort((rest, value))
    steps = (np.diff(value[order]) != 0) | (np.diff(rest[order]) != 0)
    ranks = np.empty(len(x), np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(steps)])
    return ranks


def _pairs_between(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of points that change their order from the ranks ``low`` to the ranks ``high``, found by merging: the earlier and the later points."""
    before, after = np.lexsort((x, low)), np.lexsort((-x, high))
    rank = np.empty(len(x), np.int64)
    rank[after] = np.arange(len(x))
    rank, place, width = rank[before], np.arange(len(x)), 1
    order, firsts, seconds = place, [place[:0]], [place[:0]]
    while width < len(x):
        stretch = place // (2 * width)
        key = stretch * len(x) + rank
        order = order[np.argsort(key[order], kind="stable")]
        late = order[order // width % 2 == 1]
        early = order[order // width % 2 == 0]
        start, end = np.searchsorted(key[early], key[late]), np.searchsorted(key[early], (stretch[late] + 1) * len(x))
        sizes = end - start
        firsts.append(early[np.arange(sizes.sum()) + np.repeat(end - np.cumsum(sizes), sizes)])
        seconds.append(np.repeat(late, sizes))
        width *= 2
    return before[np.concatenate(firsts)], before[np.concatenate(seconds)]


def _equal_pairs(ranks: np.ndarray) -> int:
    sizes = np.bincount(ranks)
    return int(np.sum(sizes * (sizes - 1) // 2))


def _middle_slopes(x: np.ndarray, y: np.ndarray, upper: bool) -> np.ndarray:
    """The lower or upper middle one of all slopes, and mostly the next larger one as well.

    A guess is judged by the pairs on either side of it.  Slopes of random pairs give the first guesses, and
    when few slopes are left between the guesses on either side of the middle, these are listed.
    """
    n, one, group = len(x), np.ones(len(x), np.int64), np.zeros(len(x), np.int64)
    high = 2 * float(y.max() - y.min())
    low, pairs = -high, n * (n - 1) // 2
    place = pairs // 2 if upper else (pairs - 1) // 2
    above, below, turn = pairs, -pairs, 0
    i, j = np.random.default_rng(0).integers(0, n, (2, SAMPLE_PAIRS))
    i, j = i[x[i] != x[j]], j[x[i] != x[j]]
    places = np.quantile((y[j] - y[i]) / (x[j] - x[i]), (0.49, 0.51)).tolist()
    flat = ZERO_TOLERANCE * float(np.abs(y).mean()) / n  # a slope that counts as none
    while (size := max(abs(low), abs(high))) > flat and high - low > PRECISION * size:
        if above - below <= 2 * LAST_SLOPES:
            ranks = _tilted_ranks(x, y, low)
            i, j = _pairs_between(x, ranks, _tilted_ranks(x, y, high))
            first = place - (pairs - above - _equal_pairs(ranks)) // 2
            return np.sort((y[j] - y[i]) / (x[j] - x[i]))[first : first + 2]
        if places:
            guess = places.pop()
        else:
            turn += 1
            guess = low + (high - low) * (above / (above - below) + OFFSETS[turn % 3 - 1]) if turn % 3 else low
        if not low < guess < high:
            guess = (low + high) / 2
        if guess in (low, high):
            break
        ranks = _tilted_ranks(x, y, guess)
        s, equal = int(signed_pairs(group, ranks, one, 1)[0]), _equal_pairs(ranks)
        if 0 <= place - (pairs - s - equal) // 2 < equal:
            return np.array([guess])
        if s > 0 or (s == 0 and upper):
            low, above = guess, s
        else:
            high, below = guess, s
    return np.array([low if abs(low) < abs(high) else high])


def _listed_medians(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Median slopes of series of equal length, one in each row, from lists of all their slopes."""
    if x.shape[1] < 2:
        return np.zeros(len(x))
    i, j = np.triu_indices(x.shape[1], 1)
    return np.median((y.take(j, 1) - y.take(i, 1)) / (x.take(j, 1) - x.take(i, 1)), axis=1, overwrite_input=True)


def median_slope(x: np.ndarray, y: np.ndarray) -> float:
    """Median of ``(y[j] - y[i]) / (x[j] - x[i])`` over all pairs of points; ``x`` ascends.  0 for a single point."""
    if len(x) <= LISTED_POINTS:
        return float(_listed_medians(x[None], y[None])[0])
    odd = len(x) * (len(x) - 1) // 2 % 2
    lower, *larger = _middle_slopes(x, y, False).tolist()
    return lower if odd else (lower + (larger or _middle_slopes(x, y, True).tolist())[0]) / 2


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Median slope of each series; short ones of equal length are solved together."""
    for batch in batches:
        lists = batch["points"]
        bounds, steps = lists.offsets.to_numpy(), lists.values
        x, y = steps.field("x").to_numpy().astype(float), steps.field("y").to_numpy()
        sizes, slopes = np.diff(bounds), np.zeros(len(batch))
        for n in np.unique(sizes):
            rows = np.flatnonzero(sizes == n)
            together = max(1, LISTED_POINTS**2 // int(n) ** 2)  # no more slopes at once than the longest listed series has
            for some in np.split(rows, range(together, len(rows), together)):
                at = bounds[some][:, None] + np.arange(n)
                at = np.take_along_axis(at, np.argsort(x[at], axis=1), axis=1)
                slopes[some] = _listed_medians(x[at], y[at]) if n <= LISTED_POINTS else median_slope(x[at[0]], y[at[0]])
        yield pa.RecordBatch.from_pydict({"key": batch["key"], "slope": pa.array(slopes)})


def _first_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From some points of each series, a range that most likely holds its middle slope, and how far its rates spread around that trend."""
    for batch in batches:
        found = []
        for points in batch["points"]:
            x, y = (points.values.field(c).to_numpy() for c in ("x", "y"))
            i, j = np.random.default_rng(0).integers(0, len(x), (2, 1 << 20))
            i, j = i[x[i] != x[j]], j[x[i] != x[j]]
            low, high = np.quantile((y[j] - y[i]) / (x[j] - x[i]), (0.49, 0.51))
            lower, upper = np.quantile(y - (low + high) / 2 * x, (0.25, 0.75))
            found.append((low, high, upper - lower))
        columns = zip(("from", "to", "spread"), np.array(found).reshape(-1, 3).T, strict=True)
        yield pa.RecordBatch.from_pydict({"key": batch["key"]} | {c: pa.array(v) for c, v in columns})


def _list_slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slopes from ``low`` to ``high`` between points of one band, or of it and the next one."""
    for batch in batches:
        found = []
        for points, low, high in zip(batch["points"], batch["low"].to_pylist(), batch["high"].to_pylist(), strict=True):
            x, y, beyond = (points.values.field(c).to_numpy(zero_copy_only=False) for c in ("x", "y", "beyond"))
            x, ranks = x.astype(float), _tilted_ranks(x.astype(float), y, low)
            i, j = _pairs_between(x, ranks, _tilted_ranks(x, y, high))
            own = ~(beyond[i] & beyond[j])
            i, j = i[own], j[own]
            slopes = np.maximum((y[j] - y[i]) / (x[j] - x[i]), np.nextafter(low, np.inf))
            found.append(np.where(ranks[i] == ranks[j], low, slopes))
        yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("key", "low", "high")} | {"slopes": pa.array(found, pa.list_(pa.float64()))})


def _listed_middles(points: DataFrame, state: DataFrame) -> DataFrame:
    """``key, slope`` of ranges with few slopes: these are listed, and the middle one is taken by its place.

    Two points whose slope lies in a range are about as far from the line of slope ``low``, so
    they meet in bands along that line, each compared with itself and the next one.
    """
    ranges = stage(state.groupBy("key", "low", "high").agg(F.max("step").alias("step"), F.max("n").alias("n")), "listed-ranges")
    step = F.greatest("step", (F.col("high") - F.col("low")) * F.col("n") * 1.001)
    band = F.floor((F.col("y") - F.col("low") * F.col("x")) / step)
    met = points.join(F.broadcast(ranges), "key").withColumn("beyond", F.explode(F.array(F.lit(False), F.lit(True))))
    met = met.groupBy("key", "low", "high", (band - F.col("beyond").cast("int")).alias("band")).agg(F.collect_list(F.struct("x", "y", "beyond")).alias("points"))
    lists = met.where(F.size("points") > 1).select("key", "low", "high", "points").mapInArrow(_list_slopes, "key string, low double, high double, slopes array<double>")
    lists = lists.where(F.size("slopes") > 0).groupBy("key", "low", "high").agg(F.sort_array(F.flatten(F.collect_list("slopes"))).alias("slopes"))
    pairs = F.expr("n * (n - 1) div 2")
    ties = F.size(F.filter("slopes", lambda s: s <= F.col("low")))
    below = F.floor((pairs - F.col("s_low") - ties) / 2)
    place = F.when(F.col("side") == "lower", F.floor((pairs - 1) / 2)).otherwise(F.floor(pairs / 2)) - below
    return state.join(lists, ["key", "low", "high"]).select("key", F.get("slopes", place.cast("int")).alias("slope"))


def _long_series(points: DataFrame, sizes: DataFrame, block_points: int) -> DataFrame:
    """``key, slope`` of series too long for one task.

    Some of the points tell where to look.  Each pass then counts, for two guesses a key, the pairs above
    less those below the guess: what ``pair_sums`` finds in the rates less guess times x.  When few slopes are
    left between the guesses on either side of the median, they are listed.  The lower and the upper
    middle slope have ranges of their own, which differ only where no slope lies between them.
    """
    points = stage(points.join(F.broadcast(sizes.select("key")), "key", "left_semi").select("key", "x", "y"), "long-series")
    some = F.pmod(F.xxhash64("x"), F.ceil(F.col("n") / SAMPLE_POINTS)) == 0
    sample = points.join(F.broadcast(sizes.select("key", "n")), "key").where(some).groupBy("key").agg(F.collect_list(F.struct("x", "y")).alias("points"))
    first = sample.mapInArrow(_first_ranges, "key string, from double, to double, spread double")
    pairs, span = F.expr("n * (n - 1) div 2"), F.col("most") - F.col("least")
    flat = ZERO_TOLERANCE * F.col("mean_y") / F.col("n")  # a slope that counts as none
    margin = F.greatest(flat / 2, PRECISION / 4 * F.greatest(F.abs("from"), F.abs("to")))
    state = sizes.join(first, "key").select(
        "key",
        "n",
        flat.alias("flat"),
        F.greatest(F.col("spread") * BAND_POINTS / F.col("n"), span * 1e-12).alias("step"),
        F.array(F.col("from") - margin, F.col("to") + margin).alias("places"),
        F.explode(F.array(F.lit("lower"), F.lit("upper"))).alias("side"),
        (-2 * span).alias("low"),
        (2 * span).alias("high"),
        pairs.alias("s_low"),
        (-pairs).alias("s_high"),
    )
    width, size = F.col("high") - F.col("low"), F.greatest(F.abs("low"), F.abs("high"))
    expected = F.col("low") + width * (F.col("s_low") / (F.col("s_low") - F.col("s_high")))
    near, thirds = F.array(expected - width / 128, expected + width / 128), F.array(F.col("low") + width / 3, F.col("high") - width / 3)
    wide = (size > F.col("flat")) & (width > PRECISION * size)
    few = F.col("s_low") - F.col("s_high") <= 2 * LISTED_SLOPES
    closer = F.when(F.abs("low") < F.abs("high"), F.col("low")).otherwise(F.col("high"))
    found, turn = [], 0
    while True:
        state = stage(state, "slope-ranges")
        found += [state.where(~wide).select("key", closer.alias("slope"))]
        if not (listed := state.where(wide & few)).isEmpty():
            found.append(_listed_middles(points, listed))
        state = state.where(wide & ~few)
        if state.isEmpty():
            break
        if turn:
            state = state.withColumn("places", thirds if turn % 3 == 0 else near)
        inside = F.filter("places", lambda t: (t > F.col("low")) & (t < F.col("high")))
        inside = F.when(F.size(inside) > 0, inside).otherwise(F.array((F.col("low") + F.col("high")) / 2))
        guesses = state.select("key", F.explode(inside).alias("guess")).distinct()
        guesses = stage(guesses.withColumn("series", F.concat_ws(":", "guess", "key")), "slope-guesses")
        tilted = points.join(F.broadcast(guesses), "key").select(F.col("series").alias("key"), "x", (F.col("y") - F.col("guess") * F.col("x")).alias("y"))
        sums = pair_sums(tilted, block_points).select(F.col("key").alias("series"), "s")
        counted = state.join(guesses.join(sums, "series").select("key", "guess", "s"), "key").where("guess > low AND guess < high")
        lower = (F.col("s") > 0) | ((F.col("s") == 0) & (F.col("side") == "upper"))
        ends = counted.groupBy("key", "side").agg(
            F.max(F.when(lower, F.struct("guess", "s"))).alias("up"), F.min(F.when(~lower, F.struct("guess", "s"))).alias("down")
        )
        state = state.join(ends, ["key", "side"]).select(
            "key",
            "n",
            "flat",
            "step",
            "places",
            "side",
            F.coalesce("up.guess", "low").alias("low"),
            F.coalesce("down.guess", "high").alias("high"),
            F.coalesce("up.s", "s_low").alias("s_low"),
            F.coalesce("down.s", "s_high").alias("s_high"),
        )
        turn += 1
    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    return whole.groupBy("key").agg(F.avg("slope").alias("slope"))


def robust_slopes(points: DataFrame, series_points: int = SERIES_POINTS) -> DataFrame:
    """Median of the slopes between all pairs of a key's points (Theil-Sen): ``key, n, slope``.

    Up to nearly a third of a key's rates can be arbitrary without deciding its slope.  Every pair counts, but
    only short series list theirs: in longer ones, a guess is right when as many pairs lie above as below it,
    which takes a sort, not a comparison of all pairs.  A series of up to ``series_points`` points is one
    task's work; longer ones are counted block by block on all executors.
    The slope is 0 for one point and under the zero rule of ``trend_slopes``.
    """
    points = stage(points.select("key", "x", "y"), "rate-points")
    sizes = stage(points.groupBy("key").agg(F.count("*").alias("n"), F.avg("y").alias("mean_y"), F.min("y").alias("least"), F.max("y").alias("most")), "series-sizes")
    long = sizes.where(F.col("n") > series_points)
    short = points
    if some_long := not long.isEmpty():
        short = short.join(long.select("key"), "key", "left_anti")
    slopes = short.groupBy("key").agg(F.collect_list(F.struct("x", "y")).alias("points")).mapInArrow(_solve, "key string, slope double")
    if some_long:
        slopes = slopes.union(_long_series(points, long, series_points))
    return sizes.join(slopes, "key").select("key", "n", zero_rule(F.col("slope"), F.col("n"), F.col("mean_y")).alias("slope"))
