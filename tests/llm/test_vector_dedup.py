import math

import numpy as np
import pytest

from searchtrends.llm import vector_dedup


def invented_vectors():
    """Made-up vectors: tight groups, chains, copies and unusable ones."""
    r = np.random.default_rng(3)
    rows = []
    for _ in range(60):
        v = r.standard_normal(16)
        for _ in range(r.integers(1, 12)):
            rows.append((len(rows), (v * r.uniform(0.1, 9)).tolist()))
            v = v + r.standard_normal(16) * r.uniform(0, 0.5) if r.random() < 0.7 else v
    odd = [None, [], [0.0] * 16, [1.0, None, *[0.0] * 14], [math.nan] * 16, [math.inf, *[1.0] * 15], [1.0, 2.0], [1e-30, 2e-30], [1e30] * 16]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    return [*rows, *[(2000 + i, rows[7][1]) for i in range(30)], (None, rows[7][1])]


@pytest.mark.parametrize("block", [2048, 7])
def test_same_links_as_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_dedup, "BUCKET_ROWS", 20)
    rows = invented_vectors()
    table = spark.createDataFrame([(v, i, "x") for i, v in rows], "embedding array<double>, vec_id long, bucket string").repartition(4)
    found = {r.vec_id: r for r in vector_dedup.near_vectors(table, recall=0.999999).collect()}
    assert len(found) == len(rows)

    good = [(i, np.array(v)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    links = {i: [] for i, _ in rows if i is not None}
    for k, (i, a) in enumerate(good):
        for j, b in good[:k]:
            if len(a) == len(b) and (a / abs(a).max()) @ (b / abs(b).max()) >= 0.9 * np.linalg.norm(a / abs(a).max()) * np.linalg.norm(b / abs(b).max()):
                links[i].append(j)
                links[j].append(i)
    for i, own in links.items():
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(own), min(seen), i == min(seen)), i
    assert (found[None].n_links, found[None].component_id, found[None].kept) == (0, None, True)


def test_empty_table(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
