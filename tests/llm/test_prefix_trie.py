import random
from collections import defaultdict

import numpy as np
import pytest

from searchtrends.llm.prefix_trie import SlotTable, prefix_trie


def plain(rows, ids):
    """Each node's numbers, from the lists of turns."""
    said = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [x[2:] for x in sorted(said.get(c, []))] for c in {*said, *ids}}
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    nodes = sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n]) for n, m in members.items()
    )
    return nodes, sorted((c, len(t)) for c, t in convs.items())


@pytest.mark.parametrize("block", [4096, 3])
def test_equals_plain_trie(spark, block):
    r = random.Random(block)
    rows = []  # turns that are made up for this test
    for c in range(120):
        rows += [(c, t if r.random() < 0.99 else None, r.choice(["user", None]), r.choice(["é", "bb", None])) for t in range(r.choice([1, 2, 3, 5, 9, 20]))]
    rows += [(200 + c, 2 * t, "user", "same") for c in range(30) for t in range(12)]
    rows += [(None, 1, "user", "lost"), (300, None, None, None)]
    rows = [*{(c, t): (c, t, role, text) for c, t, role, text in rows}.values(), rows[3]]  # one turn is repeated
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(500,), (1,), (None,)], "conv_id long")
    trie, ends = prefix_trie(turns, ids, block_turns=block)
    found = sorted(
        (x.conv_id, x.depth, -1 if x.parent_conv_id is None else x.parent_conv_id, x.n_convs, x.n_children, x.n_leaves, x.saved_chars) for x in trie.collect()
    )
    nodes, lengths = plain(rows, [500])
    assert found == nodes
    assert sorted((x.conv_id, x.depth) for x in ends.collect()) == lengths


def test_slots_are_dense_and_verified():
    r = np.random.default_rng(3)
    a, b = r.integers(0, 50, 3000).astype(np.uint64), np.arange(3000, dtype=np.uint64)
    table = SlotTable(a, b)
    assert sorted(table.slots(a, b)) == list(range(3000))
    assert (table.slots(a + np.uint64(100), b) == -1).all()


def test_empty_table(spark):
    trie, ends = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.count() == 0 and ends.count() == 0
