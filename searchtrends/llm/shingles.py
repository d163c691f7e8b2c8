"""Words and word shingles of whole columns of texts, as 64-bit hashes.

Works on the bytes of an Arrow column rather than on Python strings, in
blocks of bounded size, so neither many texts nor one very long text needs
much memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_IN_SHINGLE = 5
#: White space that ends a word: space and the characters 9 to 13.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BLOCK = 1 << 19
STEP = np.uint64(0x9E3779B97F4A7C15)
PLACES = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A fixed random odd number for each byte; A-Z have those of a-z, white space has 0."""
    lower = bytes(range(256)).lower()
    values = np.array([int.from_bytes(hashlib.sha256(bytes([b])).digest()[:8], "little") | 1 for b in lower], np.uint64)
    values[WHITE] = 0
    return values


VALUES = _byte_values()


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``STEP`` and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
    up, down = np.full(n, STEP), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


UP, DOWN = _powers(BLOCK + 4096)  # a block goes on to the end of its last word


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column without nulls, and the place where each text starts (and the last ends)."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    size = int(ends[-1] - ends[0])
    return (np.frombuffer(data, np.uint8, size, int(ends[0])) if size else np.empty(0, np.uint8)), ends - ends[0]


def word_places(texts: pa.Array, ends_word: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word of a column of texts, and the index of each text's first word.

    A-Z are equal to a-z.  ``ends_word`` tells which bytes stand between
    words.  The last array has one more entry, the number of all words.
    """
    data, ends = column_bytes(texts)
    values = np.where(ends_word, np.uint64(0), VALUES)
    hashes, starts, at = [], [], 0
    while at < len(data):
        to = min(at + BLOCK, len(data))
        while to < len(data) and not ends_word[data[to]]:  # never cut a word in two
            step = ends_word[data[to : to + BLOCK]]
            to += int(step.argmax()) if step.any() else len(step)
        block = data[at:to]
        first = ~ends_word[block]
        first[1:] &= ends_word[block[:-1]]
        inside = ends[np.searchsorted(ends, at) : np.searchsorted(ends, to)] - at
        first[inside] = ~ends_word[block[inside]]
        begin = np.flatnonzero(first)
        if len(begin):
            up, down = (UP, DOWN) if len(block) <= len(UP) else _powers(len(block))
            hashes.append(mix(np.add.reduceat(values[block] * up[: len(block)], begin) * down[begin]))
            starts.append(begin + at)
        at = to
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(ends), np.int64)
    places = np.concatenate(starts)
    return np.concatenate(hashes), places, np.searchsorted(places, ends)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word between white space, and the index of each text's first word."""
    hashes, _, bounds = word_places(texts)
    return hashes, bounds


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles of a column of texts, and the index of each text's first one.

    A text of one to four words has one shingle, the whole sequence; one
    without words has none.  Repeated shingles are repeated here.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    full = np.zeros(len(words), np.uint64)
    for k, place in enumerate(PLACES):
        full[: len(words) - k or None] += words[k:] * place if k < len(words) else 0
    valid = np.ones(len(words), bool)
    for k in range(1, WORDS_IN_SHINGLE):
        valid[(bounds[1:] - k)[counts >= k]] = False
    for i in np.flatnonzero((counts > 0) & (counts < WORDS_IN_SHINGLE)):
        own = words[bounds[i] : bounds[i + 1]]
        full[bounds[i]] = np.sum(own * np.array(PLACES[: len(own)], np.uint64)) + np.uint64(len(own))
        valid[bounds[i]] = True
    sizes = np.where(counts >= WORDS_IN_SHINGLE, counts - WORDS_IN_SHINGLE + 1, np.minimum(counts, 1))
    return mix(full[valid]), np.concatenate([[0], np.cumsum(sizes)])


def pieces(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of a batch whose texts have about ``most`` bytes together, each with its texts (null becomes empty)."""
    texts = batch.column(batch.schema.get_field_index(column)).fill_null("")
    _, ends = column_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield batch.slice(at, to - at), texts.slice(at, to - at)
        at = to
