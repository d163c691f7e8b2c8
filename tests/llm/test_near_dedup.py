import random

import numpy as np
import pyarrow as pa
import pytest

from searchtrends.llm import near_dedup
from searchtrends.llm.shingles import shingle_hashes, word_hashes

WHITE = " \t\n\x0b\f\r"


def shingles(text):
    words, word = [], ""
    for c in (text or "").translate({i: i + 32 for i in range(65, 91)}) + " ":
        if c in WHITE:
            words += [word] if word else []
            word = ""
        else:
            word += c
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def grouped(rows):
    """Component of every id by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return {i: find(i) for i in parent}


def invented_rows():
    """Made-up texts: groups of edited copies, chains of edits, exact copies and odd texts."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(2, 6)))
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "One  TWO\n"), (5, "a b c d"), (6, "a b c d e"), (7, "x y z")]
    for _ in range(25):
        base = [word() for _ in range(r.randint(20, 300))]
        for _ in range(r.randint(1, 9)):
            text = list(base)
            for _ in range(r.randint(0, len(base) // 30)):
                text[r.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text)))
            base = text if r.random() < 0.5 else base
    return [*rows, rows[-1], (3, "one two"), (None, "one two"), (9000, "word " * 60_000), (9001, "w" * 1_500_000)]


def test_word_and_shingle_hashes_agree_with_plain_splitting():
    texts = [t or "" for _, t in invented_rows()]
    hashes, bounds = word_hashes(pa.array(texts))
    assert np.diff(bounds).tolist() == [len(t.encode().split()) for t in texts]
    seen = {}
    words = [w.lower() for t in texts for w in t.encode().split()]
    for word, value in zip(words, hashes.tolist(), strict=True):
        assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)
    values, bounds = shingle_hashes(pa.array(texts))
    assert [len(set(values[a:b].tolist())) for a, b in zip(bounds, bounds[1:])] == [len(shingles(t)) for t in texts]
    # the same words hash alike wherever they stand
    again, places = shingle_hashes(pa.array(["other words stand here first", texts[20]]).slice(1))
    assert set(again.tolist()) == set(values[bounds[20] : bounds[21]].tolist()) and len(places) == 2


@pytest.mark.parametrize("small_blocks", [False, True])
def test_same_groups_as_comparing_all_pairs(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(near_dedup, "BUCKET_ROWS", 3)
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    rows = invented_rows()
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, component_id string, bucket int").repartition(5)
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    expected = grouped(rows)
    assert {r.doc_id: r.component_id for r in found} == {**expected, None: None}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    sizes = {i: len(shingles(t)) for i, t in rows}
    assert all(r.n_shingles == sizes[r.doc_id] for r in found)
    left = near_dedup.one_of_each_group(docs)
    assert left.columns == docs.columns
    stay = [i for i, _ in rows if i is None or expected[i] == i]
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(map(str, stay))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_duplicates(docs).count() == 0
    assert near_dedup.one_of_each_group(docs).count() == 0


def test_pruning_drops_unlikely_pairs_only():
    need = near_dedup.enough_matches(96, 0.75, 1e-4)
    assert (np.diff(need) >= 0).all() and need[4] == 0 and 50 < need[96] < 62
