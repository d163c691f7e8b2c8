import os

import numpy as np
import sentencepiece

from searchtrends.llm.sentence_pieces import PieceEncoder, decode_pieces, decoded, encode_pieces

MODEL = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
TEXTS = [None, "", " ", "  two  spaces ", "\n\na\nb\r\n\tc", "déjà vu — 漢字 😀​", "▁ already", "<s> </s> <unk> <0x41>", "x" * 5000, "words and words " * 20_000, "A,b.c; d'e"]


def test_round_trip_and_ids_of_the_original(spark):
    rows = [(t, i, "x") for i, t in enumerate(TEXTS)] + [(TEXTS[3], 3, "x"), ("no id", None, "x")]
    docs = spark.createDataFrame(rows, "text string, doc_id long, ids string")
    encoded = encode_pieces(docs, MODEL)
    original = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    found = encoded.collect()
    assert len(found) == len(rows) and not any(r.n_differing for r in found)
    texts = {i: t or "" for t, i, _ in rows}
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == original.encode(texts[r.doc_id])
        assert r.n_tokens == len(r.ids) // 4
    expected = {i: t.replace("▁", " ") for i, t in texts.items()}
    assert {r.doc_id: r.text for r in decode_pieces(encoded, MODEL).collect()} == expected
    assert {r.doc_id: r.decoded for r in encode_pieces(docs, MODEL, decode=True).collect()} == expected


def test_rebuilt_tokenizer_agrees_on_whole_texts():
    encoder = PieceEncoder(MODEL, limit=10)
    whole = encoder.model.tokenizer()
    texts = [t for t in TEXTS if t and len(t) < 1000]
    for text, (ids, _) in zip(texts, encoder.encode_all(texts), strict=True):
        assert decoded(encoder.rebuilt, ids) == text.replace("▁", " ")
        ids = np.frombuffer(ids, "<u4")
        if "<" not in text:
            assert whole.encode(text, add_special_tokens=False).ids == ids.tolist()
            assert whole.decode(ids.tolist()) == text.replace("▁", " ")


def test_empty_table(spark):
    encoded = encode_pieces(spark.createDataFrame([], "doc_id long, text string"), MODEL)
    assert decode_pieces(encoded, MODEL).count() == 0
