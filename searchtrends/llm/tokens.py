"""Token ids of texts, with each distinct word encoded once."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from searchtrends.llm.shingles import column_bytes, word_places

#: Latin letters that stay whole when a tokenizer normalises and splits, with a full stop or comma after them.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*[A-Za-z]|[A-Za-zÀ-ÖØ-öø-ÿ]+(?![.,]))([.,]?)")
#: The same for words on lines of their own; other words give two empty groups.
PLAIN_LINES = re.compile(f"^(?:{PLAIN_WORD.pattern}|.*)$", re.MULTILINE)
ENCODED_AT_ONCE = 4096
#: Words whose number of tokens is remembered, as a power of two.
COUNTED_BITS = 22


def _byte_letters() -> str:
    """The character that byte-level tokenizers use for each byte: itself if it can be seen, else the next from 256 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in seen else next(hidden)) for b in range(256))


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and drops white space, each distinct word once.

    No token of such a tokenizer spans white space, so the ids of a text are
    those of its words, one after the other.  Words are known by a 64-bit hash
    of their bytes.  ``model`` is the tokenizer's JSON; one that treats words
    otherwise is refused.  When ``limit`` words are known, all are forgotten.
    """

    def __init__(self, model: str, limit: int = 4_000_000):
        self.tokenizer, self.limit = Tokenizer.from_str(model), limit
        self.bpe, self.letters = self.tokenizer.model, _byte_letters()
        self.special = [t["content"].encode().lower() for t in json.loads(model)["added_tokens"]]
        self.closers = {"": [], **{c: self._whole([c])[0] for c in ".,"}}
        self._forget()
        probe = ["Straße.", "ÉCOLE", "a,", "Don't", "été", "X-ray"]
        whole, plain = self._whole([" ".join(probe), *probe]), [PLAIN_WORD.fullmatch(w) for w in probe]
        if whole[0] != sum(whole[1:], []) or any(p and self._plain(*p.groups()) != ids for p, ids in zip(plain, whole[1:], strict=True)):
            raise ValueError("the tokenizer doesn't encode words one by one in lower case")

    def _forget(self) -> None:
        # one entry that no word has, so that a search always meets something
        self.keys, self.rows = np.array([2**64 - 1], np.uint64), np.zeros(1, np.int64)
        self.bounds, self.ids = np.zeros(2, np.int64), np.empty(0, np.uint32)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts; a few thousand at a time, because the library's own results are large."""
        parts = (texts[at : at + ENCODED_AT_ONCE] for at in range(0, len(texts), ENCODED_AT_ONCE))
        return [e.ids for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _plain(self, letters: str, closer: str) -> list[int]:
        """Ids of a plain word, straight from the model: what the tokenizer does before leaves such a word as it is."""
        as_bytes = letters.lower().encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.bpe.tokenize(as_bytes)] + self.closers[closer]

    def _has_special(self, text: bytes) -> bool:
        """Whether any special token, which counts only as it is written, may be in ``text``."""
        lower = text.lower()
        return any(s in lower for s in self.special)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        plain = [PLAIN_WORD.fullmatch(w) for w in words]
        others = iter(self._whole([w for w, p in zip(words, plain, strict=True) if not p]))
        ids = [self._plain(*p.groups()) if p else next(others) for p in plain]
        rows = np.arange(len(self.bounds) - 1, len(self.bounds) - 1 + len(ids))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in ids], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], np.uint32)])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.rows = np.insert(self.keys, at, keys), np.insert(self.rows, at, rows)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a column without nulls, and the place where each text's ids start (and the last end)."""
        data, _ = column_bytes(texts)
        raw = data.tobytes()
        if self._has_special(raw):
            ids = self._whole(texts.to_pylist())
            return np.array([i for x in ids for i in x], np.uint32), np.cumsum([0, *map(len, ids)])
        hashes, places, bounds = word_places(texts)
        distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.limit:
            self._forget()
        new = np.flatnonzero(self.keys[np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)] != distinct)
        if len(new):
            ends = np.append(places[1:], len(data))[first[new]]
            spans = zip(places[first[new]].tolist(), ends.tolist(), strict=True)
            self._learn(distinct[new], [raw[a:b].rstrip().decode() for a, b in spans])
        rows = self.rows[np.searchsorted(self.keys, distinct)][number]
        starts, sizes = self.bounds[rows], self.bounds[rows + 1] - self.bounds[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends[bounds]


class TokenCounter(WordEncoder):
    """Counts the tokens of texts, without their ids.

    The counts of words are kept in a table of fixed size, each at the place
    that the last bits of its hash give; a new word takes the place of another.
    """

    def __init__(self, model: str, bits: int = COUNTED_BITS):
        super().__init__(model)
        self.lines = self.letters[:10] + "\n" + self.letters[11:]
        self.known = np.arange(1, (1 << bits) + 1, dtype=np.uint64)  # no word with such a hash belongs at that place
        self.counts = np.zeros(1 << bits, np.int32)

    def _count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word; what comes before the model is done for all plain words together."""
        lines = b"\n".join(words).decode()
        found = PLAIN_LINES.findall(lines)
        plain = np.array([bool(letters) for letters, _ in found])
        counts = np.array([len(self.closers[closer]) for _, closer in found], np.int32)
        letters = "\n".join([letters for letters, _ in found if letters]).lower().encode().decode("latin-1")
        if plain.any():
            as_bytes = letters.translate(self.lines).split("\n")
            counts[plain] += np.array([len(tokens) for tokens in map(self.bpe.tokenize, as_bytes)], np.int32)
        if not plain.all():
            others = [word for word, own in zip(lines.split("\n"), plain, strict=True) if not own]
            ends = np.cumsum([len(word) + 1 for word in others])
            # one text, as the library deals many out to threads, which costs more than short words do
            starts = [first for first, _ in self.tokenizer.encode("\n".join(others), add_special_tokens=False).offsets]
            counts[~plain] = np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(others))
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text of a column without nulls, as many as ``encode`` has ids."""
        data, _ = column_bytes(texts)
        raw = data.tobytes()
        if self._has_special(raw):
            return np.array([len(x) for x in self._whole(texts.to_pylist())], np.int64)
        hashes, places, bounds = word_places(texts)
        at = (hashes & np.uint64(len(self.known) - 1)).astype(np.int64)
        counts, new = self.counts[at], np.flatnonzero(self.known[at] != hashes)
        if len(new):
            distinct, first, number = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            spans = zip(places[first].tolist(), np.append(places[1:], len(data))[first].tolist(), strict=True)
            own = self._count([raw[a:b].rstrip() for a, b in spans])
            counts[new] = own[number]
            self.known[at[first]] = distinct
            stays = self.known[at[first]] == distinct  # of two new words for one place, one stays
            self.counts[at[first[stays]]] = own[stays]
        return np.diff(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[bounds])
