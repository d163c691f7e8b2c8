import hashlib
import re
from collections import Counter

from searchtrends.llm.exact_dedup import chunk_ends, exact_duplicates
from searchtrends.llm import exact_dedup


def grouped(rows):
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    sizes, least = Counter(t for _, t in plain), {}
    for i, t in plain:
        if i is not None:
            least[t] = min(i, least.get(t, i))
    return sorted(((i, least.get(t), sizes[t], i is not None and i == least[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in plain), key=str)


def test_same_groups_as_comparing_texts(spark):
    long_text = " ".join(str(n * n) for n in range(60_000))
    rows = [
        (5, None), (1, ""), (2, " "), (3, "\n\t "), (4, "a b"), (9, "a\r\n b"), (7, "a  b "), (8, "a\xa0b"), (6, "A b"),
        (20, long_text), (21, long_text.replace(" ", "\n")), (22, long_text + "x"), (23, "x" + long_text), (24, long_text[:-1]),
        (30, "same"), (30, "same"), (None, "same"), (None, "alone"), *[(100 + i, "copied " * 900) for i in range(50)],
    ]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, group_size int").repartition(4)
    found = exact_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found), key=str) == grouped(rows)


def test_chunks_follow_the_content():
    data = b"".join(str(n * n * n).encode() for n in range(40_000))
    values = exact_dedup._byte_values()
    chunks = lambda d: [d[a:b] for a, b in zip([0, *chunk_ends(d, 11, values)], chunk_ends(d, 11, values))]
    own, moved = chunks(data), chunks(b"something before" + data)
    assert b"".join(own) == data and len(own) > 50
    assert len(set(own) - set(moved)) <= 1
    assert chunk_ends(b"", 11, values) == [0]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
