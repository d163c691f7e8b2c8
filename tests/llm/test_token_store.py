import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from searchtrends.llm import token_store
from searchtrends.llm.token_store import WaveletMatrix
from searchtrends.llm.tokens import TokenCounter, WordEncoder

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " \n", "Don't stop, now... OK.", "A.B,c., d. .", "É É́ ﬁ Σ ΑΣ. İİ", "a<|endoftext|>b <|ENDOFTEXT|> <|endoftext|>.",
    "x y z.\tq", "1,000.50 3. .5", "漢字。かな, and\x1cmore\x85text.", "é. e ́.", "w" * 3000, "they'll. we'd, I'm.\n", "word, " * 30_000,
]


def test_words_encode_as_whole_texts_do():
    plain = Tokenizer.from_file(MODEL)
    r = random.Random(1)
    marks = ["", "", ".", ",", "..", "!", "'s", "é", " ", "\n", "’", "\xa0", "ª", "ÿ.", "Þ"]
    texts = [t or "" for t in ODD] + ["".join(r.choice("abÉß ") * r.randint(1, 5) + r.choice(marks) for _ in range(60)) for _ in range(300)]
    encoder = WordEncoder(open(MODEL).read(), limit=400)
    for at in range(0, len(texts), 7):
        part = texts[at : at + 7]
        ids, bounds = encoder.encode(pa.array(part))
        found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert found == [e.ids for e in plain.encode_batch(part, add_special_tokens=False)]


def test_counted_tokens_are_those_of_whole_texts(monkeypatch):
    """Counts come from few calls: plain words are told to the model once, others go to the tokenizer as one text."""
    plain = Tokenizer.from_file(MODEL)
    r = random.Random(3)
    marks = ["", "", ".", ",", "..", "!", "'s", "é", " ", "\n", "’", "\xa0", "ª", "ÿ.", "Þ", " \u0301", "\u0958", " \u0344", "\u1100\u1161 ", " \u2126", "\u212a", "ẞ ", "\U0001d15e", " \u2028"]
    texts = [t or "" for t in ODD] + ["".join(r.choice("abÉß ") * r.randint(1, 5) + r.choice(marks) for _ in range(60)) for _ in range(300)]
    for bits in (4, 16):  # the small table forgets most words
        counter, parts = TokenCounter(open(MODEL).read(), bits), [texts[at : at + 7] for at in range(0, len(texts), 7)]
        for part in parts:
            assert counter.count(pa.array(part)).tolist() == [len(e.ids) for e in plain.encode_batch(part, add_special_tokens=False)]
    monkeypatch.setattr(counter, "_count", lambda words: pytest.fail("counted known words again"))
    assert counter.count(pa.array(["w" * 3000])).tolist() == [len(plain.encode("w" * 3000, add_special_tokens=False).ids)]
    assert counter.count(pa.array([], pa.string())).tolist() == []


@pytest.mark.parametrize("n, top", [(0, 2), (1, 2), (7, 1), (9000, 3), (20_000, 50_000), (5000, 1 << 20)])
def test_wavelet_matrix_answers(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype("<u4")
    matrix = WaveletMatrix(n, *WaveletMatrix.build(ids))
    assert (matrix.all_ids() == ids).all()
    for at in {0, n // 3, n // 2, n - 1} if n else []:
        token = int(ids[at])
        assert matrix.access(at) == token
        assert matrix.rank(token, at) == (ids[:at] == token).sum()
        assert matrix.select(token, matrix.rank(token, at)) == at
    assert matrix.select(top + 5, 0) == -1 and matrix.rank(1 << 25, n) == 0


def test_store_returns_every_document_in_order(spark, scratch):
    rows = [(3 * i % 101, t) for i, t in enumerate(ODD)] + [(500, "again"), (500, "again"), (None, "no id")]
    docs = spark.createDataFrame([(t, i, 5) for i, t in rows], "text string, doc_id long, shard int").repartition(3)
    token_store.write_tokens(docs, f"{scratch}/store", open(MODEL).read(), block_tokens=50)
    found = token_store.read_documents(spark, f"{scratch}/store").orderBy("start").collect()
    plain, at = Tokenizer.from_file(MODEL), 0
    rows.sort(key=lambda x: (x[0] is not None, x[0] or 0))
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    for row, (_, text) in zip(found, rows, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32, bytes(row.ids)) == (at, len(ids) // 4, zlib.crc32(ids), ids)
        at += row.n_tokens
    token = int(np.frombuffer(plain and found[-1].ids, "<u4")[0])
    holding = {r.doc_id: (r.occurrences, r.first_at) for r in token_store.find_token(spark, f"{scratch}/store", token).collect()}
    expected = {}
    for r in found:
        places = np.flatnonzero(np.frombuffer(r.ids, "<u4") == token)
        if len(places):
            expected[r.doc_id] = (len(places), places[0])
    assert holding == expected


def test_empty_table(spark, scratch):
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/store", open(MODEL).read())
    assert token_store.read_documents(spark, f"{scratch}/store").count() == 0
