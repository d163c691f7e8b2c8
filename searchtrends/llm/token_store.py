"""Token ids of a corpus as wavelet matrices: compressed, yet open to access, counting and search.

A store is a folder of Parquet files, one for each shard.  A row is a block of
consecutive documents, whose ids are held as bit-planes, the highest bit first:
each plane is sorted stably by its bits before the next one follows.  With the
number of set bits before every 4096th position, a token is read, counted or
found with a few look-ups for each plane.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchtrends.llm.shingles import pieces
from searchtrends.llm.tokens import WordEncoder
from searchtrends.llm.workers import per_worker

RANK_STEP = 4096
BLOCKS = "shard int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>, ranks array<binary>"


class WaveletMatrix:
    """Read access to the ids of one block."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes]):
        self.n, self.depth = n, len(planes)
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @staticmethod
    def build(ids: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Planes and ranks of ``ids``; the last rank of a plane counts all its set bits."""
        planes, ranks = [], []
        ids = ids.astype(np.uint16) if len(ids) and ids.max() < 1 << 16 else ids
        for shift in reversed(range(int(ids.max()).bit_length() if len(ids) else 0)):
            bits = (ids >> ids.dtype.type(shift) & ids.dtype.type(1)).astype(bool)
            packed = np.packbits(bits)
            ones = np.add.reduceat(np.bitwise_count(packed).astype(np.uint32), np.arange(0, len(packed), RANK_STEP // 8))
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(ones)]).astype("<u4").tobytes())
            ids = np.concatenate([ids[~bits], ids[bits]])
        return planes, ranks

    def _ones(self, level: int, at: int) -> int:
        """Set bits of a plane before position ``at``."""
        block = at // RANK_STEP
        part = self.planes[level][block * RANK_STEP // 8 : (at + 7) // 8]
        extra = int(np.bitwise_count(part[-1] & np.uint8((1 << (-at % 8)) - 1))) if at % 8 else 0
        return int(self.ranks[level][block]) + int(np.bitwise_count(part).sum()) - extra

    def _next(self, level: int, bit: int, at: int) -> int:
        """Where position ``at`` moves on the way to the next plane, if its bit is ``bit``."""
        ones = self._ones(level, at)
        return self.n - int(self.ranks[level][-1]) + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for level in range(self.depth):
            bit = int(self.planes[level][at // 8] >> (7 - at % 8) & 1)
            value, at = value << 1 | bit, self._next(level, bit, at)
        return value

    def rank(self, token: int, at: int) -> int:
        """How often ``token`` occurs before position ``at``."""
        if token >> self.depth:
            return 0
        first, last = 0, at
        for level in range(self.depth):
            bit = token >> (self.depth - 1 - level) & 1
            first, last = self._next(level, bit, first), self._next(level, bit, last)
        return last - first

    def select(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``token``, or -1."""
        if k >= self.rank(token, self.n):
            return -1
        low, high = 0, self.n
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > k else (middle, high)
        return low

    def all_ids(self) -> np.ndarray:
        """Every id in order, rebuilt from the lowest plane up."""
        ids = np.zeros(self.n, "<u4" if self.depth > 16 else "<u2")
        for level in reversed(range(self.depth)):
            bits = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            zeros, merged = self.n - int(self.ranks[level][-1]), np.empty_like(ids)
            merged[~bits] = ids[:zeros]
            merged[bits] = ids[zeros:] | ids.dtype.type(1 << (self.depth - 1 - level))
            ids = merged
        return ids.astype("<u4")


def _encoded(model: str, end_id: int, block_tokens: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = per_worker(WordEncoder, model), np.uint32(end_id)
        shard, written, waiting = TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            lengths = [len(ids) for _, ids in waiting]
            ids = np.concatenate([ids for _, ids in waiting])
            planes, ranks = WaveletMatrix.build(ids)
            row = [shard, written, len(ids), [i for i, _ in waiting], lengths, planes, ranks]
            kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.binary())] * 2]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds, strict=True)], names=[c.split()[0] for c in BLOCKS.split(", ")])

        size = 0
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                ids, bounds = encoder.encode(texts)
                for doc_id, a, b in zip(part.column(0).to_pylist(), bounds[:-1], bounds[1:], strict=True):
                    waiting.append((doc_id, np.append(ids[a:b], end)))
                    size += int(b - a) + 1
                    if size >= block_tokens:
                        yield block()
                        written, size, waiting = written + size, 0, []
        if waiting:
            yield block()

    return encode


def write_tokens(
    docs: DataFrame, folder: str, model: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = 1 << 20
) -> None:
    """Encode every text, add ``end_id`` to each and write all ids to a new store in ``folder``.

    ``model`` is the JSON of a word-based tokenizer.  Documents are in
    ascending order of their ids, null first; rows of one id are in the order of
    a hash of their texts.  A null text is an empty one.  Texts are dealt out by
    ranges of ids, so shards are about equal in rows.  A block is closed after
    the document with which it reaches ``block_tokens``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    keys = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.mapInArrow(_encoded(model, end_id, block_tokens), BLOCKS).write.parquet(folder)


def _with_starts(store: DataFrame) -> DataFrame:
    """Add to each block the number of ids in all blocks before it, from one number for each shard."""
    shards = store.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = shards.select("shard", before.alias("_before"))
    return store.join(F.broadcast(starts), "shard").withColumn("start", F.col("_before") + F.col("first_token"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a store: ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids_crc32, ids`` (binary).

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"]).all_ids().tobytes()
                ends = np.cumsum([0, *row["lengths"]])
                own = [ids[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends[:-1]), pa.array(row["lengths"], pa.int64()), pa.array(map(zlib.crc32, own), pa.int64()), pa.array(own, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    blocks = _with_starts(spark.read.schema(BLOCKS).parquet(folder))
    blocks = blocks.select("start", "n_tokens", "doc_ids", "lengths", "planes", "ranks")
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Documents that hold ``token``: ``doc_id, occurrences, first_at`` (its first place in the document), without decoding them."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix, ends = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"]), np.cumsum([0, *row["lengths"]]).tolist()
                if matrix.rank(token, matrix.n):
                    before = [matrix.rank(token, end) for end in ends]
                    found = [k for k in range(len(ends) - 1) if before[k + 1] > before[k]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f(k) for k in found], pa.int64()) for f in (lambda k: row["doc_ids"][k], lambda k: before[k + 1] - before[k], lambda k: matrix.select(token, before[k]) - ends[k])],
                        names=["doc_id", "occurrences", "first_at"],
                    )

    blocks = spark.read.schema(BLOCKS).parquet(folder).select("n_tokens", "doc_ids", "lengths", "planes", "ranks")
    return blocks.mapInArrow(look, "doc_id long, occurrences long, first_at long")
