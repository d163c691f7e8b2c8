"""Exact duplicates among texts of any length, found by comparing lists of chunk identifiers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrends.sources.staging import stage

WINDOW_BITS = 5
RECIPES = "doc_id long, text_sha256 string, chunks array<binary>"


def single_spaced(text: Column) -> Column:
    """``text`` with every run of white space (``[\\x20\\x09-\\x0D]+``) as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _byte_values() -> np.ndarray:
    """256 fixed pseudo-random 32-bit numbers, one for each byte."""
    digests = b"".join(hashlib.sha256(bytes([b])).digest()[:4] for b in range(256))
    return np.frombuffer(digests, dtype="<u4")


def chunk_ends(data: bytes, mean_bits: int, values: np.ndarray) -> list[int]:
    """Ends of the content-defined chunks of ``data``, its length being the last.

    A chunk ends wherever a hash of the last 32 bytes has ``mean_bits`` zero
    bits, so equal passages are cut alike wherever they stand.  Works in
    blocks, so memory does not grow with the text.
    """
    reach, block, ends = 1 << WINDOW_BITS, 1 << 20, []
    shift = np.uint32(32 - mean_bits)
    for at in range(0, len(data), block):
        first = max(0, at - reach + 1)
        h = values[np.frombuffer(data, np.uint8, min(at + block, len(data)) - first, first)]
        for k in range(WINDOW_BITS):
            step = 1 << k
            longer = h.copy()
            longer[step:] += h[:-step] * np.uint32(2654435761 ** step % 2**32)
            h = longer
        cuts = np.flatnonzero(h >> shift == 0) + first + 1
        ends += cuts[(cuts > at) & (cuts < len(data))].tolist()
    return [*ends, len(data)]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mean_bits: int = 11) -> DataFrame:
    """Group texts that are identical up to runs of white space.

    Returns one row per row of ``docs``: ``doc_id, keep_id`` (smallest id
    with an equal text), ``group_size``, ``kept`` and ``text_sha256``.

    Every text is cut into content-defined chunks of about ``2**mean_bits``
    bytes.  A chunk's identifier is given out once for its SHA-256, and texts
    are equal when their ordered lists of identifiers are.
    Texts are read once and never shuffled: what moves is 32 bytes for each
    chunk, then the short lists.  Text that recurs in very many documents is
    counted map-side, and the counts are written to a table before the
    documents meet them, so that Spark can split a very large group among tasks.

    Null and empty texts are equal to each other.  A text of white space only
    equals a single space.  Repeated rows each count and come back; of rows
    that share the smallest id all are kept.  Rows with a null id come back
    with their group's ``keep_id``, which is null only if no row of the group
    has an id.
    """

    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = _byte_values()
        for batch in batches:
            shas, chunks = [], []
            for text in batch.column(1):
                data = text.as_buffer().to_pybytes()
                shas.append(hashlib.sha256(data).hexdigest())
                at, own = 0, []
                for end in chunk_ends(data, mean_bits, values):
                    own.append(hashlib.sha256(data[at:end]).digest())
                    at = end
                chunks.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shas, pa.string()), pa.array(chunks, pa.list_(pa.binary()))],
                names=["doc_id", "text_sha256", "chunks"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), single_spaced(F.col(text_col)).alias("text"))
    cut = stage(texts.mapInArrow(recipes, RECIPES).withColumn("row", F.monotonically_increasing_id()), "chunk-recipes")

    placed = cut.select("row", F.posexplode("chunks").alias("at", "digest"))
    known = placed.groupBy("digest").agg(F.count("*").alias("uses"))
    known = stage(known.select("digest", F.monotonically_increasing_id().alias("chunk_id")), "chunk-identifiers")
    lists = placed.join(known, "digest").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "chunk_id"))).alias("ids"))
    named = stage(
        cut.select("row", "doc_id", "text_sha256").join(
            lists.select("row", F.transform("ids", lambda x: x["chunk_id"]).alias("recipe")), "row"
        ),
        "text-recipes",
    )
    groups = named.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stage(groups, "equal-texts")
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return named.join(groups, "recipe").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
