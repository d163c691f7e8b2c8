"""Days on which a search's trend turned: daily counts cut into pieces with a straight line each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.functions.expressions import MS_PER_DAY
from searchtrends.operators.summaries import EPOCH, day_number

#: Keys cut together; memory is this times the number of days.
KEYS_AT_ONCE = 2048
#: Totals that differ by less, relatively, count as equal.
EQUAL = 1e-9
PIECES = "key string, piece int, first int, last int, hits long, slope double"


class _Lines:
    """Least-squares lines through any stretch of many series at once, from running sums."""

    def __init__(self, counts: np.ndarray):
        x = np.arange(counts.shape[1])
        self.sums = [np.pad(np.cumsum(v, 1), ((0, 0), (1, 0))) for v in (counts, counts * x, counts * counts)]

    def fit(self, start, end, rows=slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Squared residuals, slope and sum of the days from ``start`` up to ``end``, for every series or the given ones."""
        start, end = np.broadcast_arrays(start, end)
        y, xy, yy = (s[rows, end] - s[rows, start] for s in self.sums)
        n = np.asarray(end - start, float)
        mean_x = start + (n - 1) / 2
        spread, moment = np.maximum(n * (n * n - 1) / 12, 1e-300), xy - mean_x * y
        slope = np.where(n > 1, moment / spread, 0.0)
        return np.maximum(yy - y * y / n - slope * moment, 0.0), slope, y


def cut_series(counts: np.ndarray, least_days: int, price: float) -> list[list[int]]:
    """For each row of daily counts, the first day of each piece of its best cut, and the number of days.

    Works from the last day backwards: the best cut of the days from ``i`` on
    is a first piece and the best cut of the rest.
    """
    keys, days = counts.shape
    lines = _Lines(counts.astype(float))
    whole = lines.fit(0, days)[0]
    squares = lines.sums[2][:, -1]
    if days < 2 * least_days:
        return [[0, days]] * keys
    fee = price * np.log(days) * whole / days
    total, pieces, after = np.full((keys, days + 1), np.inf), np.zeros((keys, days + 1)), np.full((keys, days + 1), days)
    total[:, days] = 0
    slack = EQUAL * (whole + fee)[:, None]
    for start in range(days - least_days, -1, -1):
        ends = np.arange(start + least_days, days + 1)
        found = lines.fit(start, ends)[0] + fee[:, None] + total[:, ends]
        equal = found <= found.min(1, keepdims=True) + slack
        fewest = np.where(equal, pieces[:, ends], np.inf)
        choice = np.argmax(fewest == fewest.min(1, keepdims=True), 1)  # the first of them has the earliest turn
        rows = np.arange(keys)
        total[:, start], pieces[:, start], after[:, start] = found[rows, choice], fewest[rows, choice] + 1, ends[choice]
    cuts = []
    for row in range(keys):
        own = [0]
        while own[-1] < days:
            own.append(int(after[row, own[-1]]))
        cuts.append(own if whole[row] > 1e-12 * squares[row] else [0, days])
    return cuts


def turning_points(events: DataFrame, least_events: int = 50, least_days: int = 7, price: float = 3.0) -> DataFrame:
    """Pieces of each key's daily counts with a line of their own: ``key, piece, from_day, to_day, hits, slope``.

    Of all cuts into pieces of at least ``least_days`` days, the one with the
    least squared residuals is taken, each piece costing ``price * ln(T) / T`` of
    what a single line over all ``T`` days leaves.  Of equal cuts, the one with
    fewer pieces and then with earlier turns counts.

    Searches are counted per key and day before anything is gathered, so a
    task holds one number for each day of a key, however often it was searched.
    """
    daily = events.groupBy("key", day_number().cast("int").alias("day")).agg(F.count("*").alias("hits"))
    ends = events.agg(F.min("ts_ms"), F.max("ts_ms")).first()
    first, last = (0 if t is None else t // MS_PER_DAY for t in ends)
    series = daily.groupBy("key").agg(F.sum("hits").alias("n"), F.collect_list(F.struct("day", "hits")).alias("counts")).where(F.col("n") >= least_events)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), KEYS_AT_ONCE):
                part = batch.slice(at, KEYS_AT_ONCE)
                lists = part["counts"]
                row = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                steps = lists.flatten()
                counts = np.zeros((len(part), last - first + 1), np.int64)
                counts[row, steps.field("day").to_numpy() - first] = steps.field("hits").to_numpy()
                cuts = cut_series(counts, least_days, price)
                sizes = np.array([len(own) - 1 for own in cuts], int)
                row, piece = np.repeat(np.arange(len(part)), sizes), np.concatenate([np.arange(n) for n in [0, *sizes]])
                start, end = (np.array([day for own in cuts for day in own[k : len(own) - 1 + k]], int) for k in (0, 1))
                _, slope, hits = _Lines(counts.astype(float)).fit(start, end, row)
                columns = [piece + 1, start + first, end + first - 1]
                columns = [part["key"].take(pa.array(row)), *(pa.array(c.astype(np.int32)) for c in columns), pa.array(hits.astype(np.int64)), pa.array(slope)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "piece", "first", "last", "hits", "slope"])

    found = series.select("key", "counts").mapInArrow(cut, PIECES)
    date = lambda c: F.date_add(F.lit(EPOCH), F.col(c))
    return found.select("key", "piece", date("first").alias("from_day"), date("last").alias("to_day"), "hits", "slope")

