import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from searchtrends.llm import packing

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_no_bin_is_tighter_than_the_one_chosen():
    r = random.Random(2)
    for _ in range(20):
        n = r.randint(1, 60)
        sizes = np.array([r.randint(1, 250) for _ in range(n)])
        sources, clusters = np.arange(n), np.array([r.randint(0, n) for _ in range(n)])
        found = packing.pack(sizes, sources, clusters, 100)
        rooms, held = defaultdict(lambda: 100), defaultdict(set)
        for i, _, size, b, offset in found:
            fits = [x for x in rooms if rooms[x] >= size and not held[x] & {("c", clusters[i])}]
            if fits:
                assert b in fits and rooms[b] == min(rooms[x] for x in fits)
            else:
                assert b not in rooms
            assert offset == 100 - rooms[b]
            rooms[b] -= size
            held[b].add(("c", clusters[i]))


def test_tightest_bin_without_a_conflict():
    bins = packing.OpenBins(100)
    for b, (room, source, cluster) in enumerate([(50, 1, 0), (40, 2, 0), (40, 4, 1), (60, 8, 2)]):
        bins.put(b, room, source, cluster)
    assert bins.best(45, 2, 4) == (0, 50)
    bins.put(0, 50, 0, 0)
    assert bins.best(40, 2, 0) == (2, 40) and bins.best(40, 3, 0) == (3, 60) and bins.best(40, 3, 0) is None
    assert bins.best(10, 16, 8) == (1, 40) and bins.best(51, 0, 0) is None


def test_every_token_is_placed_once(spark):
    r = random.Random(4)
    texts = [None, "", " ", "word " * 5000, *[" ".join(r.choice("abcdefgh") * 3 for _ in range(r.randint(1, 90))) for _ in range(200)]]
    rows = [(i, t, r.choice(["hot", "hot", None, "a", "b", "c"]), 1) for i, t in enumerate(texts)]
    rows += [(300 + i, texts[9], "hot", 1) for i in range(20)] + [(None, texts[9], "a", 1), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, bin_id int")
    found = packing.packed_sequences(docs, open(MODEL).read(), 256).collect()
    plain, expected, placed = Tokenizer.from_file(MODEL), defaultdict(int), defaultdict(int)
    for i, text, *_ in rows:
        expected[i] += len(plain.encode(text or "", add_special_tokens=False).ids) + 1
    bins, pieces = defaultdict(list), defaultdict(list)
    for p in found:
        placed[p.doc_id] += p.n_tokens
        bins[p.bin_id].append((p.offset, p.n_tokens, p.doc_id))
        pieces[p.doc_id].append((p.first_token, p.n_tokens))
    assert placed == expected
    for own in bins.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n, _), (b, _, _) in zip(own, own[1:])) and own[-1][0] + own[-1][1] <= 256
        assert sum(i is None or i == 9 or i >= 300 for *_, i in own) <= 1  # copies stay apart
    assert len(bins) < 1.3 * sum(expected.values()) / 256 + 22
    assert all(sum(n for _, n in p) == expected[i] for i, p in pieces.items())


def test_large_source_is_dealt_out_evenly():
    r = random.Random(7)
    sizes, sources = np.array([r.randint(50, 950) for _ in range(1000)]), np.array([0 if i % 3 == 0 else i for i in range(1000)])
    held = defaultdict(int)
    for i, *_, b, _ in packing.pack(sizes, sources, np.arange(1000), 4096):
        held[b] += sources[i] == 0
    assert max(held.values()) <= -(-sum(sources == 0) // (sizes.sum() // 4096))


def test_near_copies_stay_apart(spark):
    r, rows = random.Random(5), []
    for group in range(150):
        words = ["".join(r.choice("aeioklmnrst") for _ in range(6)) for _ in range(60)]
        for copy in range(3):
            rows.append((3 * group + copy, " ".join([*words[:30], f"copy{copy}", *words[31:]]), f"source {3 * group + copy}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    held = defaultdict(list)
    for p in packing.packed_sequences(docs, open(MODEL).read(), 2048).collect():
        held[p.bin_id].append(p.doc_id // 3)
    assert max(map(len, held.values())) > 3
    assert all(len(groups) == len(set(groups)) for groups in held.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.packed_sequences(docs, open(MODEL).read()).count() == 0
