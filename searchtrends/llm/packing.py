"""Packing of documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.llm.groups import whole_groups
from searchtrends.llm.near_dedup import near_duplicates
from searchtrends.llm.shingles import pieces
from searchtrends.llm.tokens import TokenCounter
from searchtrends.llm.workers import per_worker
from searchtrends.sources.staging import stage

#: Documents packed together by one task.
GROUP_ROWS = 5000


class OpenBins:
    """Bins that have room left, ordered by how much, each with bitmaps of the sources and clusters that it holds."""

    def __init__(self, capacity: int):
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set while a bin with room r is open
        self.sources: list[int] = []
        self.clusters: list[int] = []

    def best(self, size: int, source: int, cluster: int) -> tuple[int, int] | None:
        """Take out the bin with the least room for ``size`` that holds none of the given bits: the bin and its room."""
        higher = self.rooms >> size
        room = size
        while higher:
            skip = (higher & -higher).bit_length() - 1
            room += skip
            bins = self.by_room[room]
            for at, b in enumerate(bins):
                if not (self.sources[b] & source or self.clusters[b] & cluster):
                    bins[at] = bins[-1]
                    bins.pop()
                    if not bins:
                        self.rooms &= ~(1 << room)
                    return b, room
            higher >>= skip + 1
            room += 1
        return None

    def put(self, b: int, room: int, source: int, cluster: int) -> None:
        """Add a document's bits to bin ``b``, or to a new one, which then has ``room`` left."""
        if b == len(self.sources):
            self.sources.append(0)
            self.clusters.append(0)
        self.sources[b] |= source
        self.clusters[b] |= cluster
        if room:
            self.by_room[room].append(b)
            self.rooms |= 1 << room


def _source_bits(sources: np.ndarray, bins: int) -> dict[int, tuple[int, int]]:
    """First bit and number of bits of each source, as few as can do when no bin holds two items of a bit."""
    bits, first = {}, 0
    for source, n in Counter(sources.tolist()).items():
        share = -(-n // bins)
        bits[source] = first, share
        first += share
    return bits


def pack(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit packing, longest first: ``(item, first_token, size, bin, offset)`` for every piece.

    Items of ``capacity`` or more fill bins of their own, and only what is
    left over is packed.  Two items of one cluster never share a bin.  Items
    of one source don't either, unless there are too many for the bins: such a
    source is dealt out among several bits of the bitmap, and a bin may hold
    one item for each.
    """
    out: list[tuple[int, int, int, int, int]] = []
    source_bits = _source_bits(sources, max(1, -(-int(sizes.sum()) // capacity)))
    repeated = [c for c, n in Counter(clusters.tolist()).items() if n > 1]
    cluster_bit = {c: 1 << k for k, c in enumerate(repeated)}
    bins, n_bins, seen = OpenBins(capacity), 0, Counter()
    for i in np.argsort(-(sizes % capacity), kind="stable").tolist():
        size, at = int(sizes[i]), 0
        while size - at >= capacity:
            bins.put(n_bins, 0, 0, 0)
            out.append((i, at, capacity, n_bins, 0))
            n_bins, at = n_bins + 1, at + capacity
        if size == at:
            continue
        first, share = source_bits[int(sources[i])]
        source, cluster = 1 << first + seen[first] % share, cluster_bit.get(int(clusters[i]), 0)
        seen[first] += 1
        b, room = bins.best(size - at, source, cluster) or (n_bins, capacity)
        n_bins += b == n_bins
        bins.put(b, room - (size - at), source, cluster)
        out.append((i, at, size - at, b, capacity - room))
    return out


def _measured(model: str):
    """Tokens of each text with its end mark, in place of the text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = per_worker(TokenCounter, model)
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                sizes = counter.count(texts) + 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(sizes, pa.int64())], names=["doc_id", "source", "content", "n_tokens"]
                )

    return measure


def _packed(capacity: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            ids = table["doc_id"].combine_chunks()
            sizes, sources, clusters, keys = (table[c].to_numpy() for c in ("n_tokens", "source", "cluster", "bucket"))
            clusters = np.where(clusters == 0, -2 * np.arange(1, len(clusters) + 1), clusters)  # texts without words are no copies
            for first, last in zip(bounds[:-1], bounds[1:], strict=True):
                rows = np.array(pack(sizes[first:last], sources[first:last], clusters[first:last], capacity), np.int64)
                item, at, size, own, offset = rows.T
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(item + first)), pa.array(at), pa.array(size), pa.array(own + (int(keys[first]) << 32)), pa.array(offset)],
                    names=["doc_id", "first_token", "n_tokens", "bin_id", "offset"],
                )

    return fill


def packed_sequences(
    docs: DataFrame, model: str, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Plan sequences of at most ``capacity`` tokens: which part of which document stands where.

    Returns one row per piece of a document: ``doc_id, first_token, n_tokens``
    (the piece), ``bin_id`` (the sequence) and ``offset`` (its place there).
    ``model`` is the JSON of a word-based tokenizer; each document has one end
    mark after its tokens, so a null or empty text has one token.  Every token
    of every row is in exactly one sequence.

    Each document goes where it leaves the least room among the sequences that
    hold no copy of it and nothing from its source (see ``pack``).  Copies are
    the groups of ``near_duplicates``: texts that share three quarters of their
    five-word shingles, directly or through others.  What is packed are
    lengths, in groups of about 5,000 documents dealt out at random, so a large
    source or cluster is spread over all groups.  Null sources count as one
    source, repeated rows as copies; texts without words are no copies.
    """
    doc_id, text = F.col(id_col).cast("long"), F.col(text_col)
    # ids may be null or repeated, so rows are known by what they hold
    content = F.when(text.rlike(r"[^\x09-\x0d ]"), F.xxhash64(doc_id, text))
    texts = docs.select(doc_id.alias("doc_id"), F.xxhash64(source_col).alias("source"), content.alias("content"), text.alias("text"))
    measured = stage(texts.mapInArrow(_measured(model), "doc_id long, source long, content long, n_tokens long"), "document-sizes")
    groups = -(-measured.count() // GROUP_ROWS) or 1
    near = near_duplicates(texts.where("content IS NOT NULL"), "content", "text").where("NOT kept")
    near = near.select(F.col("doc_id").alias("content"), "component_id").distinct()
    cluster = F.coalesce(F.coalesce("component_id", "content").bitwiseOR(F.lit(1)), F.lit(0))
    clustered = measured.join(near, "content", "left").select("doc_id", "source", cluster.alias("cluster"), "n_tokens")
    dealt = stage(clustered, "document-clusters").withColumn("bucket", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    dealt = dealt.repartition("bucket").sortWithinPartitions("bucket", F.desc("n_tokens"), "doc_id")
    return dealt.mapInArrow(_packed(capacity), "doc_id long, first_token long, n_tokens long, bin_id long, offset long")
