"""Near-duplicate embeddings by random-hyperplane hashing, with exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.llm.groups import by_bucket, components, in_blocks, spanning_links, whole_groups
from searchtrends.sources.staging import stage

#: Vectors that share a bucket, on average; the number of hyperplanes for each table follows from it.
BUCKET_ROWS = 200
BLOCK_ROWS = 2048


def tables_needed(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Hyperplanes in a table, and the tables that find a pair at ``threshold`` with a chance of ``recall``."""
    bits = min(30, max(4, round(math.log2(max(rows, 1) / BUCKET_ROWS))))
    same_side = 1 - math.acos(threshold) / math.pi
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same_side**bits))


def _sides(bits: int, tables: int):
    """For each vector and table, the sides of that table's hyperplanes on which it lies, as one number."""

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            vectors = batch.column(1)
            sizes = np.diff(vectors.offsets.to_numpy())
            keys = np.zeros((batch.num_rows, tables), np.int32)
            for d in np.unique(sizes).tolist():
                if d not in planes:
                    planes[d] = np.random.default_rng(d).standard_normal((d, bits * tables))
                rows = np.flatnonzero(sizes == d)
                values = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), d)
                values = values / np.abs(values).max(1, keepdims=True)
                above = (values @ planes[d] > 0).reshape(len(rows), tables, bits)
                keys[rows] = above @ (1 << np.arange(bits, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), pa.array(keys.ravel()))],
                names=[*batch.schema.names, "sides"],
            )

    return hash_all


def _close(threshold: float):
    """Links found in a bucket: for each vector how many there are, and as few pairs as join what they join."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole, bounds in whole_groups(batches):
            ids, copies = whole["row_id"].to_numpy(), whole["copies"].to_numpy()
            tables, sides = whole["table"].to_numpy(), whole["side"].to_numpy()
            lists = whole["vector"].combine_chunks()
            keys = whole["sides"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            places = lists.offsets.to_numpy()
            for first, last in zip(bounds[:-1], bounds[1:], strict=True):
                values = lists.values.to_numpy()[places[first] : places[last]].reshape(last - first, -1).astype(np.float64)
                values = values / np.abs(values).max(1, keepdims=True)
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                near = values @ values.T >= threshold
                side = sides[first:last]
                if side.any():  # two blocks: pairs within one of them belong to another bucket
                    near &= side[:, None] != side
                np.fill_diagonal(near, False)
                own = keys[first:last]
                for k in range(tables[first]):  # pairs that met in an earlier table are counted there
                    near &= own[:, None, k] != own[:, k]
                i, j = spanning_links(last - first, lambda at, others, near=near: near[at, others])
                some = np.flatnonzero(near.any(1))
                counts = near[some] @ copies[first:last]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([ids[first + i], ids[first + some]])),
                        pa.array(np.concatenate([ids[first + j], ids[first + some]])),
                        pa.array(np.concatenate([np.zeros(len(i), np.int64), counts.astype(np.int64)])),
                    ],
                    names=["a", "b", "links"],
                )

    return compare


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, recall: float = 0.999
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group those linked directly or through others.

    Returns one row per row of ``vectors``: ``vec_id, n_links`` (other rows
    linked directly), ``component_id`` (smallest id in the group) and ``kept``
    (whether that is the row's own).

    Equal vectors are compared once.  Each distinct one is put into a bucket
    in several tables, by the sides of random hyperplanes on which it lies;
    members of a bucket are compared exactly, in double precision.  A pair at
    the threshold is found with a chance of ``recall``, a closer one more
    surely, and no link is below the threshold.  Buckets return a count for
    each vector and no more pairs than join their links; large ones are split
    into blocks, every pair of which is compared.

    Vectors that are null, empty, all zero or that hold a null, NaN or
    infinity are linked with nothing, and neither are vectors of different
    lengths.  Each repeated row is a vector of its own, linked with its
    copies.  Rows with a null id are linked with nothing and kept, with a null
    ``component_id``.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("row_id"), F.col(vector_col).alias("vector"))
    ends = F.lit(float("inf"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < ends)) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("content", F.when(usable & F.col("row_id").isNotNull(), F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))
    rows = rows.withColumn("content", F.col("content").cast("struct<a:long,b:long>"))
    known = rows.where("content IS NOT NULL")
    contents = known.groupBy("content").agg(F.min("row_id").alias("first_id"), F.count("*").alias("copies"))
    contents = stage(contents.select("content", "first_id", "copies", F.monotonically_increasing_id().alias("distinct_id")), "vector-contents")
    bits, tables = tables_needed(contents.count(), threshold, recall)

    firsts = known.join(contents, "content").where("row_id = first_id").dropDuplicates(["distinct_id"])
    hashed = firsts.select(F.col("distinct_id").alias("row_id"), "vector", "copies").mapInArrow(
        _sides(bits, tables), f"row_id long, vector {rows.schema['vector'].dataType.simpleString()}, copies long, sides array<int>"
    )
    hashed = stage(hashed, "hashed-vectors")
    spread = hashed.select("row_id", F.size("vector").alias("d"), F.posexplode("sides").alias("table", "side"))
    spread = spread.select("row_id", "table", F.xxhash64("d", "table", "side").alias("key"))
    met = in_blocks(spread, "key", "row_id", BLOCK_ROWS).select("row_id", "table", "bucket", "side").join(hashed, "row_id")
    found = stage(by_bucket(met).mapInArrow(_close(threshold), "a long, b long, links long"), "vector-links")

    counts = found.where("a = b").groupBy(F.col("a").alias("distinct_id")).agg(F.sum("links").alias("others"))
    names = contents.select("distinct_id", "first_id")
    links = found.where("a <> b").select("a", "b")
    links = links.join(names.toDF("a", "x"), "a").join(names.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    copied = known.join(contents, "content").where("row_id <> first_id").select(F.col("row_id").alias("a"), F.col("first_id").alias("b"))
    groups = components(links.union(copied)).withColumnRenamed("id", "row_id")
    totals = contents.join(counts, "distinct_id", "left").select("content", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    own = F.when(F.col("row_id").isNotNull(), F.coalesce("component_id", "row_id"))
    return rows.join(totals, "content", "left").join(groups, "row_id", "left").select(
        F.col("row_id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"),
        F.coalesce(own == F.col("row_id"), F.lit(True)).alias("kept"),
    )
