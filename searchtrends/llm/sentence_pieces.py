"""SentencePiece models run by the tokenizers library: encoding, decoding and a check against the original."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from searchtrends.llm.shingles import pieces
from searchtrends.llm.workers import per_worker

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a serialized protobuf message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        tag, at = varint(at)
        if tag & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if tag & 7 == 2 else ({1: 8, 5: 4}[tag & 7], at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


class PieceModel:
    """What a SentencePiece model file holds: pieces with scores and kinds, and how it normalises."""

    def __init__(self, data: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        self.kind, self.charsmap, self.dummy_prefix, self.squeeze, self.escape = UNIGRAM, b"", True, True, True
        for field, value in _fields(data):
            if field == 1:
                piece = {3: NORMAL, 2: b"\0\0\0\0", **dict(_fields(value))}
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
            elif field == 2:
                self.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif field == 3:
                spec = dict(_fields(value))
                self.charsmap = spec.get(2, b"")
                self.dummy_prefix, self.squeeze, self.escape = (bool(spec.get(k, 1)) for k in (3, 4, 5))
        if self.kind not in (UNIGRAM, BPE) or not self.escape:
            raise ValueError("only unigram and BPE models with escaped white space are supported")

    def normalizer(self) -> normalizers.Normalizer:
        """What the model does to a text before it looks for pieces."""
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")] if self.squeeze else []
        steps += [normalizers.Prepend(SPACE)] if self.dummy_prefix else []
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])

    def tokenizer(self, normalize: bool = True) -> Tokenizer:
        """The model rebuilt for the tokenizers library; without ``normalize`` it takes text that is normalised already."""
        ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        has_bytes = any(kind == BYTE for *_, kind in self.pieces)
        if self.kind == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, has_bytes)
        else:
            usable = {p for p, _, kind in self.pieces if kind in (NORMAL, USER)}
            ranked = sorted((-score, ids[p], cut, p) for p, score, _ in self.pieces if p in usable for cut in range(1, len(p)))
            merges = [(p[:cut], p[cut:]) for *_, cut, p in ranked if p[:cut] in usable and p[cut:] in usable]
            model = models.BPE(ids, merges, unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=has_bytes)
        out = Tokenizer(model)
        if normalize:
            out.normalizer = self.normalizer()
        strip = [decoders.Strip(" ", 1, 0)] if self.dummy_prefix else []
        out.decoder = decoders.Sequence([decoders.Metaspace(SPACE, "never"), decoders.ByteFallback(), decoders.Fuse(), *strip])
        return out


class PieceEncoder:
    """Encodes texts with the rebuilt tokenizer, each distinct word once, and compares each with the original library.

    No piece of the usual models holds a line end or white space after
    another character, so texts can be cut there.  A model with such a piece gets
    whole texts.  At most ``limit`` words are kept.
    """

    def __init__(self, data: bytes, limit: int = 400_000):
        self.model, self.limit = PieceModel(data), limit
        self.rebuilt, self.normalizer = self.model.tokenizer(normalize=False), self.model.normalizer()
        # fields that come later replace earlier ones: no dummy prefix, white space as it is
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data + b"\x1a\x04\x18\x00\x20\x00")
        normal = [p for p, _, kind in self.model.pieces if kind in (NORMAL, USER)]
        spans = any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p, re.S) for p in normal)
        self.cut = re.compile(r".+" if spans else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", re.S)
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()

    def _normal(self, text: str) -> str:
        if self.model.charsmap or self.model.squeeze:
            return self.normalizer.normalize_str(text)
        return (SPACE if self.model.dummy_prefix and text else "") + text.replace(" ", SPACE)

    def _learn(self, words: list[str]) -> None:
        """Encode words with both libraries; the rebuilt tokenizer's ids count."""
        for at in range(0, len(words), 4096):  # the libraries' own results are large
            batch = words[at : at + 4096]
            rebuilt = self.rebuilt.encode_batch_fast(batch, add_special_tokens=False)
            original = self.original.encode([w.replace(SPACE, " ") for w in batch], num_threads=1)  # threads cost more than short words
            for word, own, expected in zip(batch, rebuilt, original, strict=True):
                if (ids := own.ids) != expected:
                    self.differing.add(word)
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)

    def encode_all(self, texts: Iterable[str]) -> list[tuple[bytes, int]]:
        """Ids of each text (little-endian unsigned 32-bit), and for how many of its words the two libraries differ."""
        split = [self.cut.findall(self._normal(t)) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > self.limit:  # common words are met first and stay
            self.known = dict(islice(self.known.items(), self.limit // 2))
            self.differing &= self.known.keys()
            new = set().union(*split).difference(self.known)
        self._learn(list(new))
        known, differing = self.known, self.differing
        return [(b"".join(map(known.__getitem__, words)), sum(w in differing for w in words) if differing else 0) for words in split]


def decoded(tokenizer: Tokenizer, ids: bytes) -> str:
    """Text of little-endian unsigned 32-bit ids."""
    return tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Encode every text: ``doc_id, ids`` (binary, little-endian unsigned 32-bit), ``n_tokens, n_differing``.

    ``model`` is the content of a SentencePiece model file, rebuilt for the
    tokenizers library.  ``n_differing`` counts the words for which the
    original library has other ids.  With ``decode``, the ids are decoded
    again in the same pass, to a fifth column ``decoded``.  A null or empty text has no ids.
    Repeated rows and null ids come back as they are.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(PieceEncoder, model)
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                ids, differing = zip(*encoder.encode_all(texts.to_pylist()), strict=True)
                sizes = [len(x) // 4 for x in ids]
                columns = {"doc_id": part.column(0), "ids": pa.array(ids, pa.binary()), "n_tokens": pa.array(sizes, pa.int64()), "n_differing": pa.array(differing, pa.int64())}
                if decode:
                    columns["decoded"] = pa.array([decoded(encoder.rebuilt, x) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary, n_tokens long, n_differing long" + ", decoded string" * decode)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace ``ids`` of ``encode_pieces`` by their ``text``; other columns stay.  Null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceModel(model).tokenizer(normalize=False)
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            texts = [None if x is None else decoded(tokenizer, x) for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    fields = [("text string" if f.name == "ids" else f"`{f.name}` {f.dataType.simpleString()}") for f in encoded.schema]
    return encoded.mapInArrow(decode, ", ".join(fields))
