import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from searchtrends.llm import repeated_passages
from searchtrends.llm.repeated_passages import SuffixFamily, SuffixLevel, drop_repeated_passages


def plain(texts, length):
    """Remaining bytes and removed runs of each text, by counting every string."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int(np.sum(gone[1:] & ~gone[:-1]) + gone[0]), kept))
    return out


def made_up_texts():
    r = random.Random(4)
    words = lambda n: " ".join("".join(r.choice("abcdeé") for _ in range(r.randint(1, 9))) for _ in range(n))
    shared = [words(n) for n in (40, 55, 60, 80, 200)]
    texts = [None, "", "x", "a" * 399, "b" * 400, "c" * 401, "ab" * 900, words(3000), "\0" * 500 + "end"]
    for _ in range(60):
        texts.append(words(r.randint(0, 60)) + r.choice(shared) + words(r.randint(0, 9)) + r.choice(shared)[r.randint(0, 50) :])
    return texts + texts[20:24]


@pytest.mark.parametrize("crowd", [5000, 2])
def test_equals_counting_every_string(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "GROUP_SEGMENTS", crowd)
    texts = made_up_texts()
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, texts[30], 0, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first int, hash string").repartition(3)
    expected = plain([t for _, t, *_ in rows], 400)
    found = drop_repeated_passages(docs).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found), key=str) == sorted(
        ((i, *e) for (i, *_), e in zip(rows, expected)), key=str
    )


def test_batches_find_what_stands_in_older_levels():
    r = random.Random(1)
    family, seen, found = SuffixFamily(8), [], set()
    for _ in range(40):
        text = np.frombuffer("".join(r.choice("ab") for _ in range(r.randint(8, 60))).encode(), np.uint8)
        numbers = np.arange(len(text) - 7) + len(seen)
        seen += [text[i : i + 8].tobytes() for i in range(len(text) - 7)]
        found |= set(family.add(text, np.arange(len(text) - 7), numbers).tolist())
    counts = Counter(seen)
    assert found == {i for i, s in enumerate(seen) if counts[s] > 1}
    assert len(family.levels) < 7 and sum(len(level.order) for level, _ in family.levels) == len(counts)


def test_only_large_groups_meet_older_levels(monkeypatch):
    """Segments of different anchors hold no equal strings, so they must not be looked up in each other's levels."""
    monkeypatch.setattr(repeated_passages, "BATCH_STARTS", 100)
    looked_up, places = [], SuffixLevel.places
    monkeypatch.setattr(SuffixLevel, "places", lambda level, heads: looked_up.append(len(heads)) or places(level, heads))
    r = random.Random(2)

    def found(buckets):
        texts = [bytes(r.choice((2 * b + 40, 2 * b + 41)) for _ in range(r.randint(8, 40))) for b in buckets]
        columns = {"bucket": buckets, "seg_a": range(len(buckets)), "seg_b": [0] * len(buckets), "text": texts}
        batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))
        rows = pa.Table.from_batches(repeated_passages._recurring_starts(8)([batch])).to_pylist()
        starts = {(x["seg_a"], run["first"] + k) for x in rows for run in x["runs"] for k in range(run["size"])}
        strings = [(b, t[i : i + 8], (n, i)) for n, (b, t) in enumerate(zip(buckets, texts)) for i in range(len(t) - 7)]
        counts = Counter((b, s) for b, s, _ in strings)
        return starts, {at for b, s, at in strings if counts[b, s] > 1}

    starts, expected = found([n // 3 for n in range(90)])
    assert starts == expected and not looked_up
    starts, expected = found([7] * 60)
    assert starts == expected and looked_up


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
