"""Comparisons within groups of any size, split among tasks, and the components that their links form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrends.sources.staging import stage


def in_blocks(rows: DataFrame, key: str, row_id: str, limit: int, weight: Column | None = None) -> DataFrame:
    """Give each group of rows with an equal ``key`` a task-sized ``bucket``, or several if it is large.

    A group that weighs more than ``limit`` (in rows, unless ``weight`` says
    otherwise) is split into blocks by ``row_id``, and each pair of blocks
    becomes a bucket, so that any two rows of a group still meet.  Adds
    ``bucket`` (long) and ``side``: 1 or 2, the row's block in a bucket of two
    blocks, or 0 in a bucket of one.
    Rows alone in their group have nothing to meet and are left out.
    """
    weigh = F.sum(F.lit(1) if weight is None else weight)
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n"), F.ceil(weigh / limit).cast("int").alias("_blocks")).where("_n > 1")
    sizes = stage(sizes, "group-sizes")  # read from a table, so that Spark can split the rows of a hot group
    own = F.pmod(F.xxhash64(row_id, F.lit(7)), "_blocks").cast("int")
    met = rows.join(sizes, key).withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return met.select(
        *rows.columns,
        F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("bucket"),
        F.when(F.col("_own") == F.col("_other"), 0).when(F.col("_own") < F.col("_other"), 1).otherwise(2).alias("side"),
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "bucket") -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by ``key``, tables of whole groups only, with the place where each group starts and the last ends."""
    kept: list[pa.RecordBatch] = []

    def table() -> tuple[pa.Table, np.ndarray]:
        whole = pa.Table.from_batches(kept).combine_chunks()
        keys = whole[key].to_numpy()
        return whole, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (kept and kept[-1].column(batch.schema.get_field_index(key))[-1].as_py() != keys[-1]):
            kept.append(batch.slice(0, last))
            yield table()
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield table()


def by_bucket(rows: DataFrame) -> DataFrame:
    """Rows of a bucket in one partition, one after the other."""
    return rows.repartition("bucket").sortWithinPartitions("bucket")


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that join all of ``n`` items that are linked directly or through others.

    ``linked(i, others)`` tells which of ``others`` item ``i`` is linked with.
    Items already reached aren't compared again, so a large group of copies
    takes far fewer comparisons than it has pairs.
    """
    rest, reached, left, right = np.arange(n), [], [], []
    while len(rest):
        if reached:
            at = reached.pop()
        else:
            at, rest = int(rest[0]), rest[1:]
        near = linked(at, rest)
        found = rest[near]
        if len(found):
            rest = rest[~near]
            left.append(np.full(len(found), at))
            right.append(found)
            reached += found.tolist()
    none = np.empty(0, np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)`` between ids: ``(id, component_id)``, the component's smallest id.

    Only ids with a link to another id are returned.  Alternates two steps
    until nothing changes: each id's larger neighbours, then its smaller
    ones, move over to its smallest.  Each needs a grouped minimum and a join,
    no list of an id's neighbours.  The minimums are written to shared storage
    before the join, so that Spark can split the links of an id with very many.
    Rounds grow with the logarithm of a component's length; each is written
    as well.
    """
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stage(edges, "links"), None
    while before != (now := edges.agg(state).first()[0]):
        before = now
        if not now[0]:
            break
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = stage(both.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        larger = stage(larger, "links")
        least = stage(larger.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        smaller = larger.join(least, "a").select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
        edges = stage(smaller.distinct(), "links")
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component_id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
