"""The trie of conversation beginnings: how many conversations share each, and what encoding shared ones only once would save."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtrends.llm.groups import by_bucket, whole_groups
from searchtrends.llm.shingles import mix
from searchtrends.sources.staging import stage

NODE = ["node_a", "node_b", "depth"]


def _with_earlier(rows: DataFrame, order: list[str], parts: dict[str, tuple]) -> DataFrame:
    """Running results within each conversation, in blocks, so that no task needs a whole long conversation.

    ``parts`` maps a new column to its input, aggregate and the operation that adds an earlier block's result.
    """
    own = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("conv_id", "block").agg(*[how(value).alias(f"{c}_end") for c, (value, how, _) in parts.items()])
    ends = ends.select("conv_id", "block", *[how(f"{c}_end").over(before).alias(f"{c}_end") for c, (_, how, _) in parts.items()])
    ends = ends.where(" AND ".join(f"{c}_end IS NOT NULL" for c in parts))
    found = rows.withColumns({c: how(value).over(own) for c, (value, how, _) in parts.items()}).join(ends, ["conv_id", "block"], "left")
    totals = {c: add(F.col(c), F.coalesce(f"{c}_end", F.lit(0))) for c, (_, _, add) in parts.items()}
    return found.withColumns(totals).drop(*[f"{c}_end" for c in parts])


def prefix_rows(turns: DataFrame, conv_ids: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str, block_turns: int) -> DataFrame:
    """One row for each beginning of each conversation, the empty one included: its node, the one before and its last text's length."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    said = turns.select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("said_a"),
        F.xxhash64(F.lit(2), role, text).alias("said_b"),
        F.char_length(text).cast("long").alias("chars"),
    ).withColumn("block", F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(-(1 << 62))))
    said = said.withColumn("one", F.lit(1).cast("long"))
    placed = _with_earlier(said, ["turn", "said_a", "said_b"], {"depth": ("one", F.sum, lambda x, y: x + y)})
    placed = placed.select("conv_id", "depth", "chars", *[F.xxhash64("depth", F.col(s)).alias(s) for s in ("said_a", "said_b")])
    placed = placed.withColumn("block", F.floor(F.col("depth") / block_turns))
    xor = lambda x, y: x.bitwiseXOR(y)
    placed = _with_earlier(placed, ["depth"], {"node_a": ("said_a", F.bit_xor, xor), "node_b": ("said_b", F.bit_xor, xor)})
    placed = placed.withColumns({"from_a": xor(F.col("node_a"), F.col("said_a")), "from_b": xor(F.col("node_b"), F.col("said_b"))})
    zero = F.lit(0).cast("long")
    roots = conv_ids.select(F.col(conv_col).cast("long").alias("conv_id"), *[zero.alias(c) for c in (*NODE, "chars")]).distinct()
    return placed.select("conv_id", *NODE, "from_a", "from_b", "chars").unionByName(roots, allowMissingColumns=True)


class SlotTable:
    """A minimal perfect hash: each of ``n`` different 128-bit keys has a slot of its own from 0 to n - 1.

    Keys alone in their place of a sparse array are numbered there; the
    others go on to the next, smaller array.  A key that isn't in the table
    is recognised by comparing it with the one that its slot belongs to.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels, self.keys, taken, rest = [], np.empty((2, len(a)), np.uint64), 0, np.arange(len(a))
        while len(rest):
            size = 2 * len(rest)
            place = self._place(a[rest], b[rest], size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append((size, alone, np.cumsum(alone) - 1 + taken))
            own = alone[place]
            slots = self.levels[-1][2][place[own]]
            self.keys[:, slots] = a[rest[own]], b[rest[own]]
            taken, rest = taken + int(own.sum()), rest[~own]

    def _place(self, a: np.ndarray, b: np.ndarray, size: int, level: int | None = None) -> np.ndarray:
        seed = np.uint64(len(self.levels) if level is None else level)
        return (mix(a + mix(b + seed)) % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1."""
        found, rest = np.full(len(a), -1), np.arange(len(a))
        for level, (size, alone, number) in enumerate(self.levels):
            place = self._place(a[rest], b[rest], size, level)
            own = alone[place]
            found[rest[own]] = number[place[own]]
            rest = rest[~own]
        own = found >= 0
        own[own] = (self.keys[0][found[own]] == a[own]) & (self.keys[1][found[own]] == b[own])
        return np.where(own, found, -1)


def _subtree_sums(block_turns: int):
    """Add up ``chars`` and ``leaves`` over the subtree of each node of a shard, a set of whole conversation blocks."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches):
            column = {c: table[c].to_numpy() for c in (*NODE, "from_a", "from_b", "chars", "leaves", "later")}
            a, b = column["node_a"].view(np.uint64), column["node_b"].view(np.uint64)
            order = np.lexsort((column["later"], b, a))  # rows that only carry later blocks don't know what comes before them
            first = order[np.insert((np.diff(a[order]) != 0) | (np.diff(b[order]) != 0), 0, True)]
            nodes = SlotTable(a[first], b[first])
            own, before = nodes.slots(a, b), nodes.slots(column["from_a"][first].view(np.uint64), column["from_b"][first].view(np.uint64))
            depth, parent = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
            depth[own[first]] = column["depth"][first]
            parent[own[first]] = np.where(column["depth"][first] % block_turns == 0, -1, before)
            sums = np.zeros((2, len(first)), np.int64)
            np.add.at(sums[0], own, column["chars"])
            np.add.at(sums[1], own, column["leaves"])
            by_depth = np.argsort(-depth, kind="stable")
            for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
                level = level[parent[level] >= 0]
                for values in sums:
                    np.add.at(values, parent[level], values[level])
            keys = nodes.keys.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*keys, depth, *sums)], names=[*NODE, "chars", "leaves"])

    return add_up


def prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_turns: int = 4096,
) -> tuple[DataFrame, DataFrame]:
    """The trie of all beginnings of conversations, and the node where each conversation ends.

    The first table has a row for each different sequence of first turns
    (role and text), the empty one included: ``node_a, node_b`` (its hash),
    ``depth``, ``conv_id`` (smallest conversation that starts so),
    ``parent_conv_id`` (that of the node before, null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree) and
    ``saved_chars``: what is saved in the subtree if each node's last text is
    stored once and not once for each conversation.  The second one has
    ``conv_id, node_a, node_b, depth``.

    Shards of whole conversations number their nodes by a minimal perfect
    hash and add up flat arrays from the deepest nodes upwards; the shards'
    sums are then added per node, so a beginning that very many
    conversations share fills no task.  Conversations of more than ``block_turns``
    turns are split, and each part passes its sums on to the one before.

    Turns are ordered by ``turn_col``, nulls first, and by content where it is
    equal.  A null role or text counts as empty; repeated rows are repeated
    turns; turns with a null conversation are left out.  ``conv_ids`` adds conversations that may have
    no turns.  An empty table gives empty results.
    """
    turns = turns.where(F.col(conv_col).isNotNull())
    ids = turns.select(conv_col) if conv_ids is None else conv_ids.select(conv_col).where(F.col(conv_col).isNotNull()).union(turns.select(conv_col))
    rows = stage(prefix_rows(turns, ids, conv_col, turn_col, role_col, text_col, block_turns), "conversation-prefixes")

    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("chars", "from_a", "from_b")]
    )
    nodes = stage(nodes, "trie-nodes")
    up = [F.col("from_a").alias("node_a"), F.col("from_b").alias("node_b"), (F.col("depth") - 1).alias("depth")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")

    # what each conversation repeats: its texts without those of nodes that it is the first to have
    columns = ["conv_id", *NODE, "from_a", "from_b"]
    firsts = nodes.select(*columns, (-F.col("chars")).alias("chars"), (F.col("n_children") == 0).cast("long").alias("leaves"))
    parts = rows.select(*columns, "chars", F.lit(0).cast("long").alias("leaves")).unionByName(firsts).fillna(0, ["from_a", "from_b"])
    block = F.floor(F.col("depth") / block_turns)
    later = parts.where(F.col("depth") >= block_turns).groupBy("conv_id", block.alias("block")).agg(
        F.min_by("from_a", "depth").alias("node_a"), F.min_by("from_b", "depth").alias("node_b"), F.sum("chars").alias("chars"), F.sum("leaves").alias("leaves")
    )
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")
    later = later.select(
        "conv_id", "node_a", "node_b", (F.col("block") * block_turns - 1).alias("depth"), zero.alias("from_a"), zero.alias("from_b"),
        F.sum("chars").over(onwards).alias("chars"), F.sum("leaves").over(onwards).alias("leaves"), F.lit(1).alias("later"),
    )
    parts = parts.withColumn("later", F.lit(0)).unionByName(later).withColumn("bucket", F.xxhash64("conv_id", block))
    sums = by_bucket(parts).mapInArrow(_subtree_sums(block_turns), "node_a long, node_b long, depth long, chars long, leaves long")
    sums = sums.groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("chars").alias("saved_chars"))

    parents = nodes.select(F.col("node_a").alias("from_a"), F.col("node_b").alias("from_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(sums, NODE).join(parents, ["from_a", "from_b", "depth"], "left")
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "node_a", "node_b")).alias("last")).select("conv_id", "last.node_a", "last.node_b", "last.depth")
    return trie.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), last
