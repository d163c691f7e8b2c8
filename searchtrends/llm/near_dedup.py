"""Near-duplicate texts by MinHash, with sequential Bayesian pruning and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.llm.groups import by_bucket, components, in_blocks, spanning_links, whole_groups
from searchtrends.llm.shingles import mix, pieces, shingle_hashes
from searchtrends.llm.workers import release
from searchtrends.sources.staging import stage

ROWS_IN_BAND = 4
#: Hash functions compared before each decision to go on or to drop a pair.
BATCH = 16
#: Rows of one block of a bucket, and shingles of one block of texts to verify.
BUCKET_ROWS = 4096
BLOCK_SHINGLES = 4_000_000
SIGNATURES = "row_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def enough_matches(hashes: int, threshold: float, miss: float) -> np.ndarray:
    """For each number of hashes compared, the fewest equal ones at which a pair stays a candidate.

    With m of n equal and no prior knowledge, the similarity follows a
    Beta(m + 1, n - m + 1) distribution.  A pair is dropped when the chance
    that it reaches ``threshold`` is under ``miss``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    need = np.zeros(hashes + 1, int)
    for n in range(1, hashes + 1):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(s) + (n - m) * np.log1p(-s)
        density = np.exp(log - log.max(1, keepdims=True))
        tail = density[:, s >= threshold].sum(1) / density.sum(1)
        need[n] = int(np.argmax(tail >= miss))
    return need


def _multipliers(hashes: int) -> tuple[np.ndarray, np.ndarray]:
    fixed = mix(np.arange(1, 2 * hashes + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (fixed[:hashes] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), (fixed[hashes:] >> np.uint64(32)).astype(np.uint32)


def minhashes(shingles: np.ndarray, starts: np.ndarray, hashes: int) -> np.ndarray:
    """Least value of every hash function over each set; ``starts`` are the places where the sets start."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    scale, shift = _multipliers(hashes)
    least = np.full((hashes, len(starts)), np.uint32(0xFFFFFFFF))
    step = 1 << 15  # few enough to stay in the processor's cache for all functions
    for at in range(0, len(short), step):
        part = short[at : at + step]
        first = int(np.searchsorted(starts, at, "right")) - 1
        inside = np.maximum(starts[first : np.searchsorted(starts, at + len(part))] - at, 0)
        rows = slice(first, first + len(inside))
        for k in range(hashes):
            least[k, rows] = np.minimum(least[k, rows], np.minimum.reduceat(part * scale[k] + shift[k], inside))
    return least.T


def _signatures(bands: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                shingles, bounds = shingle_hashes(texts)
                some = np.flatnonzero(np.diff(bounds))
                least = minhashes(shingles, bounds[some], bands * ROWS_IN_BAND)
                keys = np.zeros((len(some), bands), np.uint64)
                for k in range(ROWS_IN_BAND):
                    keys = mix(keys + least[:, k::ROWS_IN_BAND] + np.arange(bands, dtype=np.uint64))
                sets = np.zeros((len(texts), 3), np.int64)
                for i in some:
                    own = np.sort(shingles[bounds[i] : bounds[i + 1]])
                    own = own[np.append(own[1:] != own[:-1], True)]
                    sets[i] = len(own), own.sum().view(np.int64), mix(own).sum().view(np.int64)
                signature, own_keys = [b""] * len(texts), [[]] * len(texts)
                for i, row, key in zip(some.tolist(), least.astype(np.uint8), keys.view(np.int64), strict=True):
                    signature[i], own_keys[i] = row.tobytes(), key
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, sets.T), pa.array(signature, pa.binary()), pa.array(own_keys, pa.list_(pa.int64()))],
                    names=["row_id", "n_shingles", "set_a", "set_b", "signature", "bands"],
                )

    return sign


def _link_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _likely_links(hashes: int, threshold: float, miss: float):
    """Links between members of a bucket that no batch of hashes rules out, as few as join them."""
    need = enough_matches(hashes, threshold, miss)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            ids = table["row_id"].to_numpy()
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), hashes)

            def survivors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
                alive, matches = np.arange(len(right)), np.zeros(len(right), int)
                for at in range(0, hashes, BATCH):
                    one = left if len(left) == 1 else left[alive]
                    matches = matches + (signatures[one, at : at + BATCH] == signatures[right[alive], at : at + BATCH]).sum(1)
                    keep = matches >= need[min(at + BATCH, hashes)]
                    alive, matches = alive[keep], matches[keep]
                return alive

            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]  # most buckets have two members: all of them at once
            found = pairs[survivors(pairs, pairs + 1)] if len(pairs) > 1 else pairs
            left, right = [ids[found]], [ids[found + 1]]
            for at, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2], strict=True):

                def linked(i: int, others: np.ndarray, at: int = at) -> np.ndarray:
                    near = np.zeros(len(others), bool)
                    near[survivors(np.array([at + i]), at + others)] = True
                    return near

                i, j = spanning_links(int(size), linked)
                left.append(ids[at + i])
                right.append(ids[at + j])
            yield _link_batch(np.concatenate(left), np.concatenate(right))

    return link


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the sorted hashes of its distinct shingles."""
    for batch in batches:
        for part, texts in pieces(batch, "text"):
            shingles, bounds = shingle_hashes(texts)
            some = np.flatnonzero(np.diff(bounds))
            sets = [np.unique(shingles[bounds[i] : bounds[i + 1]]).view(np.int64) for i in some]
            part = part.take(pa.array(some))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(sets, pa.list_(pa.int64()))], names=["row_id", "bucket", "shingles"])


def _true_links(percent: int):
    """Links between texts of a bucket with enough shingles in common, counted in full, as few as join them."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches):
            ids, lists = table["row_id"].to_numpy(), table["shingles"].combine_chunks()
            values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            for first, last in zip(groups[:-1], groups[1:], strict=True):
                starts = bounds[first : last + 1]
                _, codes = np.unique(values[starts[0] : starts[-1]], return_inverse=True)
                starts = starts - starts[0]
                sizes, mark = np.diff(starts), np.zeros(int(codes.max()) + 1, np.int32)
                held = {"ids": np.arange(last - first), "codes": codes, "starts": starts[:-1]}

                def linked(i: int, others: np.ndarray, codes=codes, starts=starts, sizes=sizes, mark=mark, held=held) -> np.ndarray:
                    if 2 * len(others) < len(held["ids"]):  # go on without those already reached
                        keep = np.repeat(np.isin(held["ids"], others), sizes[held["ids"]])
                        held |= {"ids": others, "codes": held["codes"][keep], "starts": np.cumsum(sizes[others]) - sizes[others]}
                    own = codes[starts[i] : starts[i + 1]]
                    mark[own] = 1
                    common = np.add.reduceat(mark[held["codes"]], held["starts"])[np.searchsorted(held["ids"], others)]
                    mark[own] = 0
                    return 100 * common >= percent * (sizes[i] + sizes[others] - common)

                i, j = spanning_links(int(last - first), lambda i, others, f=linked: f(i, others) if len(others) else np.zeros(0, bool))
                yield _link_batch(ids[first + i], ids[first + j])

    return link


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, bands: int = 24, miss: float = 1e-4
) -> DataFrame:
    """Group texts that share at least ``percent`` % of their distinct five-word shingles, directly or through others.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id``
    (smallest id in the group) and ``kept`` (whether that is the row's own).

    1. Texts with equal sets of shingles count as one from here on.
    2. Sets that agree in a band of four MinHash values are candidates.  With
       24 bands, a pair at 75 % is missed with a chance of 1 in 10,000.
    3. Candidates are compared 16 hash values at a time and dropped once the
       chance that they are similar enough falls under ``miss``.
    4. Texts joined by what is left meet again with their whole shingle sets,
       and only links that these confirm count.

    Steps 3 and 4 return no more links than join a group.  Buckets and groups
    too large for a task are split into blocks, every pair of which is compared.

    A-Z equal a-z; words end at white space.  A text of one to four words is
    one shingle; null, empty and white texts have none, and are linked with
    nothing.  Repeated rows come back repeated, and rows of one id are linked
    as that id.  Rows with a null id are linked with nothing and kept, with a
    null ``component_id``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("row_id"), F.col(text_col).alias("text"))
    signed = stage(texts.mapInArrow(_signatures(bands), SIGNATURES), "signatures")
    known = signed.where("n_shingles > 0 AND row_id IS NOT NULL")
    same_set = ["n_shingles", "set_a", "set_b"]
    sets = stage(known.groupBy(*same_set).agg(F.min("row_id").alias("first_id")), "first-of-each-set")
    copies = known.join(sets, same_set).where("row_id <> first_id").select(F.col("row_id").alias("a"), F.col("first_id").alias("b"))
    firsts = known.join(sets.withColumnRenamed("first_id", "row_id"), ["row_id", *same_set], "left_semi")
    firsts = stage(firsts.select("row_id", "n_shingles", "signature", "bands"), "distinct-sets")

    banded = firsts.select("row_id", F.explode("bands").alias("band"))
    met = in_blocks(banded, "band", "row_id", BUCKET_ROWS).select("row_id", "bucket").join(firsts.select("row_id", "signature"), "row_id")
    likely = by_bucket(met).mapInArrow(_likely_links(bands * ROWS_IN_BAND, percent / 100, miss), "a long, b long")
    suspects = components(likely).withColumnRenamed("id", "row_id").join(firsts.select("row_id", "n_shingles"), "row_id")
    suspects = in_blocks(suspects, "component_id", "row_id", BLOCK_SHINGLES, F.col("n_shingles"))

    whole = texts.join(suspects.select("row_id", "bucket"), "row_id").select("row_id", "bucket", "text")
    shingled = whole.mapInArrow(_shingle_sets, "row_id long, bucket long, shingles array<long>")
    links = by_bucket(shingled).mapInArrow(_true_links(percent), "a long, b long")
    groups = components(links.union(copies)).withColumnRenamed("id", "row_id")
    own = F.when(F.col("row_id").isNotNull(), F.coalesce("component_id", "row_id"))
    return signed.join(groups, "row_id", "left").select(
        F.col("row_id").alias("doc_id"),
        "n_shingles",
        own.alias("component_id"),
        F.coalesce(own == F.col("row_id"), F.lit(True)).alias("kept"),
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without near duplicates: of each group only the rows with its smallest id stay.

    Takes the options of ``near_duplicates``.  All columns stay as they are.
    """
    dropped = near_duplicates(docs, id_col, text_col, **options).where("NOT kept").select("doc_id").distinct()
    return docs.alias("docs").join(dropped.alias("dropped"), F.col(f"docs.`{id_col}`") == F.col("dropped.doc_id"), "left_anti")
