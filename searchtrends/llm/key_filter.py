"""A filter of fixed size for a set of keys of any size: it passes every key of the set, and few others while the set is small."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64 million bits, so that a filter has at most a million rows (12 MB) and is safe to broadcast.
BITS = 26


def _word(key: Column) -> Column:
    return F.shiftright(key.bitwiseAND(F.lit((1 << BITS) - 1)), 6).cast("int")


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """Rows ``(word, mask)`` with the bits that the last bits of the ``key`` hashes (long) select."""
    bit = F.expr(f"shiftleft(1L, CAST({key} & 63 AS INT))")
    return keys.select(_word(F.col(key)).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("mask"))


def passes(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """``rows`` with a boolean ``passes``: false only where ``key`` (a long, never null) isn't in the filtered set."""
    joined = rows.join(F.broadcast(known), _word(F.col(key)) == F.col("word"), "left")
    bit = F.expr(f"shiftright(mask, CAST({key} & 63 AS INT)) & 1")
    return joined.select(*[F.col(c) for c in rows.columns], (F.coalesce(bit, F.lit(0)) == 1).alias("passes"))


def to_numpy(known: DataFrame) -> np.ndarray:
    """The filter as an array of 64-bit words, for use within Python tasks."""
    rows = known.toArrow()
    words = np.zeros(1 << (BITS - 6), np.uint64)
    words[rows["word"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
    return words


def holds(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (unsigned 64-bit) pass the filter."""
    low = keys & np.uint64((1 << BITS) - 1)
    return (words[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1
