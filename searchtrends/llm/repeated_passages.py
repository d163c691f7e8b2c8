"""Removal of passages that stand elsewhere too, byte by byte, with suffix arrays kept as a family of merged levels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.llm.groups import by_bucket, whole_groups
from searchtrends.llm.key_filter import key_filter, passes
from searchtrends.llm.shingles import STEP, mix
from searchtrends.sources.staging import stage

#: Bytes of the string by whose hash equal windows find each other; a power of two.
GRAM = 256
#: Starts looked at together, and most starts in one segment.
BLOCK, LONGEST_RUN = 1 << 20, 512
#: Different segments with one anchor that a task compares by suffix arrays.
GROUP_SEGMENTS = 5000
BATCH_STARTS = 1 << 16
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
SEGMENT = ["bucket", "seg_a", "seg_b"]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place on."""
    h, size = BYTE_VALUES[data], 1
    while size < GRAM:
        h = h[:-size] * np.uint64(pow(int(STEP), size, 1 << 64)) + h[size:]
        size *= 2
    return mix(h)


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = choose(values[:-size], values[size:]), 2 * size
    rest = width - size
    return choose(values[:-rest], values[rest:]) if rest else values


def segments(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of places from which ``length`` bytes have the same anchor: first place, number of places, anchor, and whether it recurs.

    A window's anchor is the least hash of the ``GRAM``-byte strings in it, so
    equal windows have equal anchors wherever they stand.
    """
    width = length - GRAM + 1
    for at in range(0, len(data) - length + 1, BLOCK):
        grams = _gram_hashes(data[at : at + BLOCK + length - 1])
        least = _sliding(np.minimum, grams, width)
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        sizes = np.diff(np.append(first, len(least)))
        for i in np.flatnonzero(sizes > LONGEST_RUN):
            first = np.append(first, np.arange(first[i] + LONGEST_RUN, first[i] + sizes[i], LONGEST_RUN))
        first.sort()
        sizes = np.diff(np.append(first, len(least)))
        edge = np.zeros(width - 1, np.uint64)
        anchors = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == grams)
        recurring = grams[anchors[1:]][grams[anchors[1:]] == grams[anchors[:-1]]]
        yield first + at, sizes, least[first], np.isin(least[first], recurring)


class SuffixLevel:
    """A text and its suffixes from chosen places on, sorted by their first ``length`` bytes."""

    def __init__(self, text: np.ndarray, order: np.ndarray, length: int):
        self.text, self.order, self.length = text, order, length

    def heads(self, at: np.ndarray) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(self.text, self.length)
        return np.ascontiguousarray(windows[at]).view(f"S{self.length}").ravel()

    def places(self, heads: np.ndarray) -> np.ndarray:
        """How many suffixes come before each of ``heads``."""
        low, high = np.zeros(len(heads), np.int64), np.full(len(heads), len(self.order))
        for _ in range(len(self.order).bit_length()):
            middle = np.minimum((low + high) // 2, len(self.order) - 1)
            less = (self.heads(self.order[middle]) < heads) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
        return low

    def merged(self, other: SuffixLevel) -> SuffixLevel:
        at = [self.places(other.heads(other.order[i : i + BATCH_STARTS])) for i in range(0, len(other.order), BATCH_STARTS)]
        order = np.insert(self.order, np.concatenate(at), other.order + len(self.text))
        return SuffixLevel(np.concatenate([self.text, other.text]), order, self.length)


class SuffixFamily:
    """Suffix arrays of growing size: a new batch is looked up in all of them, then merged with those no larger than itself.

    Each level holds a different string only once, so copies cost a lookup
    and no memory.
    """

    def __init__(self, length: int):
        self.length, self.levels = length, []

    def add(self, text: np.ndarray, starts: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Take in the strings of ``text`` from ``starts`` on; returns the ``numbers`` of all that are now known to recur."""
        new = SuffixLevel(text, starts, self.length)
        heads = new.heads(starts)
        order = np.argsort(heads, kind="stable")
        heads, starts, numbers = heads[order], starts[order], numbers[order]
        equal = heads[1:] == heads[:-1]
        again = np.append(equal, False) | np.insert(equal, 0, False)
        fresh = np.insert(~equal, 0, True)
        found = [numbers[again]]
        for level, known in self.levels:
            at = np.minimum(level.places(heads), len(level.order) - 1)
            same = level.heads(level.order[at]) == heads
            found += [numbers[same], known[at[same]]]
            fresh &= ~same
        if fresh.any():
            new, known = SuffixLevel(text, starts[fresh], self.length), numbers[fresh]
            while self.levels and len(self.levels[-1][0].order) <= 2 * len(new.order):
                level, older = self.levels.pop()
                both = level.merged(new)
                from_new = both.order >= len(level.text)
                merged = np.empty(len(both.order), np.int64)
                merged[from_new], merged[~from_new] = known, older
                new, known = both, merged
            self.levels.append((new, known))
        return np.unique(np.concatenate(found))


def _runs(places: np.ndarray) -> list[dict[str, int]]:
    """Ascending numbers as runs ``{first, size}``."""
    cut = np.flatnonzero(np.diff(places) > 1) + 1
    first = places[np.concatenate([[0], cut])]
    sizes = np.diff(np.concatenate([[0], cut, [len(places)]]))
    return [{"first": a, "size": n} for a, n in zip(first.tolist(), sizes.tolist(), strict=True)]


RUNS = "runs array<struct<first:long,size:long>>"
KEYS = "bucket long, seg_a long, seg_b long"


def _recurring_starts(length: int):
    """Per segment, the places from which its text stands elsewhere too, within segments of the same bucket.

    Strings of different buckets are never equal, so a batch of whole buckets
    starts a new family; only a bucket too large for a batch needs levels.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches):
            keys = np.stack([table[c].to_numpy() for c in SEGMENT], 1)
            _, once = np.unique(keys, axis=0, return_index=True)
            table, keys = table.take(pa.array(once)), keys[once]
            texts = [np.frombuffer(x.as_buffer(), np.uint8) for x in table["text"].combine_chunks()]
            sizes = np.array([len(x) - length + 1 for x in texts])
            ends, bounds = np.cumsum(sizes), np.concatenate([[0], np.cumsum(sizes)])
            groups = np.append(np.unique(keys[:, 0], return_index=True)[1], len(keys))
            family, found, at = SuffixFamily(length), [], 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(ends, bounds[at] + BATCH_STARTS, "right")))
                whole = int(groups[np.searchsorted(groups, to, "right") - 1])
                to = whole if whole > at else to
                if at in groups:
                    family = SuffixFamily(length)
                lengths = sizes[at:to] + length - 1
                shift = np.concatenate([[0], np.cumsum(lengths)[:-1]]) - bounds[at:to]
                numbers = np.arange(bounds[at], bounds[to])
                found.append(family.add(np.concatenate(texts[at:to]), numbers + np.repeat(shift, sizes[at:to]), numbers))
                at = to
            recurring = np.unique(np.concatenate(found))
            cuts = np.searchsorted(recurring, bounds)
            some = np.flatnonzero(np.diff(cuts))
            runs = [_runs(recurring[cuts[i] : cuts[i + 1]] - bounds[i]) for i in some]
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys[some].T), pa.array(runs, RUN_TYPE)], names=[*SEGMENT, "runs"])

    return search


RUN_TYPE = pa.list_(pa.struct([("first", pa.int64()), ("size", pa.int64())]))


def _segment_rows(batch: pa.RecordBatch, rows: list[int], parts: list[tuple[np.ndarray, ...]], digests: list[bytes]) -> pa.RecordBatch:
    """Segments of many texts as one batch; ``rows`` tells which row of ``batch`` each of ``parts`` is from."""
    first, sizes, anchor, again = map(np.concatenate, zip(*parts, strict=True))
    text = batch.select([0, 1]).take(pa.array(np.repeat(rows, [len(part[0]) for part in parts])))
    own = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    columns = [first, sizes, anchor.view(np.int64), again, own[:, 0], own[:, 1]]
    return pa.RecordBatch.from_arrays([*text.columns, *map(pa.array, columns)], names=["id", "hash", "first", "size", "bucket", "again", "seg_a", "seg_b"])


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts, digests = [], [], []
            for i, text in enumerate(batch.column(2)):
                raw = text.as_buffer()
                if raw is None or raw.size < length:
                    continue
                view = memoryview(raw)
                for part in segments(np.frombuffer(raw, np.uint8), length):
                    spans = zip(part[0].tolist(), (part[0] + part[1] + length - 1).tolist(), strict=True)
                    digests += [xxhash.xxh3_128_digest(view[a:b]) for a, b in spans]
                    rows.append(i)
                    parts.append(part)
                    if len(digests) >= BATCH_STARTS:
                        yield _segment_rows(batch, rows, parts, digests)
                        rows, parts, digests = [], [], []
            if parts:
                yield _segment_rows(batch, rows, parts, digests)

    return cut


def _segment_texts(length: int, single: bool):
    """Texts of the wanted segments; with ``single``, a hash of each of their windows instead."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
                view, wanted = memoryview(text.as_buffer()), wanted.values
                keys = [wanted.field(c) for c in SEGMENT]
                first, size = (wanted.field(c).to_pylist() for c in ("first", "size"))
                if not single:
                    texts = [view[a : a + n + length - 1].tobytes() for a, n in zip(first, size, strict=True)]
                    yield pa.RecordBatch.from_arrays([*keys, pa.array(texts, pa.binary())], names=[*SEGMENT, "text"])
                    continue
                for i, (a, n) in enumerate(zip(first, size, strict=True)):
                    windows = b"".join([xxhash.xxh3_128_digest(view[a + k : a + k + length]) for k in range(n)])
                    own = np.frombuffer(windows, "<i8").reshape(-1, 2)
                    same = [np.full(n, k[i].as_py()) for k in keys]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in [*same, np.arange(n), own[:, 0], own[:, 1]]], names=[*SEGMENT, "at", "win_a", "win_b"])

    return fetch


def _without(length: int):
    """Leave out every byte that a recurring string covers."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, counts, kept, size = 0, [], [], 0
            for i, (text, hits) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                raw = text.as_buffer()
                data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                for hit in hits.as_py():
                    for run in hit["runs"]:
                        change[hit["first"] + run["first"]] += 1
                        change[hit["first"] + run["first"] + run["size"] + length - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int(np.sum(gone[1:] & ~gone[:-1])) if len(gone) else 0
                counts.append((len(data), int(gone.sum()), spans))
                kept.append(data[~gone].tobytes())
                size += len(kept[-1])
                if size >= BLOCK or i == batch.num_rows - 1:
                    columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(kept)), *columns, pa.array(kept, pa.binary())],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                    )
                    first, counts, kept, size = i + 1, [], [], 0

    return remove


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else, in the same text or another.

    Returns one row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans``
    (maximal removed runs) and ``kept`` (binary, the other UTF-8 bytes; a cut may
    fall within a character).

    1. Texts are cut into runs of places whose next ``length`` bytes have the
       same anchor, a hash that depends on those bytes alone.  Only anchors
       that occur twice can hold a repeat.
    2. Segments that are equal as a whole are repeats, however many there are.
    3. Different segments with one anchor go through a family of suffix
       arrays: each batch is looked up in the levels before it, and levels of
       like size are merged.
    4. An anchor with more than ``GROUP_SEGMENTS`` different segments is split
       by the strings themselves, which are counted by hash.

    Null and empty texts are kept, empty.  Repeated rows are repeats of each
    other.  ``length`` must be at least ``GRAM``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.cast("binary").alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("hash"), "text"
    )
    schema = "id long, hash long, first long, size long, bucket long, again boolean, seg_a long, seg_b long"
    cut = stage(texts.select("id", "hash", "text").mapInArrow(_cut(length), schema), "passage-segments")

    anchors = cut.groupBy("bucket").agg(F.count("*").alias("n"), (F.min("seg_a") < F.max("seg_a")).alias("mixed"), F.bool_or("again").alias("loops"))
    anchors = stage(anchors.where("n > 1 OR loops").select("bucket", (F.col("mixed") | F.col("loops")).alias("mixed")), "passage-anchors")
    shared = stage(cut.join(anchors, "bucket"), "shared-segments")
    at = F.min(F.struct("id", "hash", "first", "size")).alias("at")
    kinds = stage(shared.groupBy(*SEGMENT, "mixed").agg(F.count("*").alias("n"), at), "segment-kinds")

    crowds = kinds.where("mixed").groupBy("bucket").count().where(F.col("count") > GROUP_SEGMENTS).select("bucket", F.lit(True).alias("crowd"))
    wanted = kinds.where("mixed").join(crowds, "bucket", "left").select("at.id", "at.hash", F.coalesce("crowd", F.lit(False)).alias("crowd"), F.struct(*SEGMENT, "at.first", "at.size").alias("part"))
    wanted = stage(wanted.groupBy("id", "hash", "crowd").agg(F.collect_list("part").alias("parts")), "segments-to-compare")
    some = passes(texts.select("id", "hash", "text"), "hash", key_filter(wanted, "hash")).where("passes").drop("passes")
    full = some.join(wanted, ["id", "hash"]).select("crowd", "text", "parts")
    grouped = full.where("NOT crowd").drop("crowd").mapInArrow(_segment_texts(length, False), f"{KEYS}, text binary")
    compared = by_bucket(grouped).mapInArrow(_recurring_starts(length), f"{KEYS}, {RUNS}")

    windows = full.where("crowd").drop("crowd").mapInArrow(_segment_texts(length, True), f"{KEYS}, at long, win_a long, win_b long").distinct()
    windows = stage(windows, "crowded-windows")
    twice = stage(windows.groupBy("win_a", "win_b").count().where("count > 1").select("win_a", "win_b"), "recurring-windows")
    one = F.struct(F.col("at").alias("first"), F.lit(1).cast("long").alias("size"))
    crowded = windows.join(twice, ["win_a", "win_b"]).groupBy(*SEGMENT).agg(F.collect_list(one).alias("runs"))

    whole = kinds.where("n > 1").select(*SEGMENT, F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("at.size").alias("size"))).alias("runs"))
    repeats = stage(whole.unionByName(compared).unionByName(crowded), "recurring-parts")
    hits = shared.join(repeats, SEGMENT).groupBy("id", "hash").agg(F.collect_set(F.struct("first", "runs")).alias("hits"))
    hits = stage(hits, "passages-to-drop")
    none = F.array().cast("array<struct<first:long,runs:array<struct<first:long,size:long>>>>")
    tested = passes(texts, "hash", key_filter(hits, "hash"))
    clean = tested.where("NOT passes").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept"))
    touched = tested.where("passes").join(hits, ["id", "hash"], "left").select("doc_id", "text", F.coalesce("hits", none).alias("hits"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return clean.unionByName(touched.mapInArrow(_without(length), schema))
