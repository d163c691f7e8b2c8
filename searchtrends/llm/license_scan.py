"""License notices in texts, found by patience alignment with known wordings."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrends.llm.license_texts import CHANGES_NAME, LICENSES, NAMES, OPTIONAL
from searchtrends.llm.shingles import column_bytes, pieces, word_places

#: Words of a license are runs of letters and digits; every other ASCII character ends one.
ENDS_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
FOUND = "doc_id long, license string, coverage double, start long, end long, n_matched int"


def rising(values: Sequence[int]) -> list[int]:
    """Indices of a longest increasing subsequence."""
    tails, last, before = [], [], []
    for i, v in enumerate(values):
        at = bisect_left(tails, v)
        before.append(last[at - 1] if at else -1)
        tails[at : at + 1] = [v]
        last[at : at + 1] = [i]
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Patience alignment: pairs of places in ``text`` and ``template`` that hold the same word, in order.

    Words that occur once in both are anchors, of which a longest run in the
    same order counts.  The gaps between anchors are aligned in the same way,
    after taking off the words that agree at either end.
    """
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        at = {w: i for i, w in enumerate(text[a:b], a) if ours[w] == 1}
        anchors = [(at[w], j) for j, w in enumerate(template[c:d], c) if theirs[w] == 1 and w in at]
        anchors = [anchors[i] for i in rising([i for i, _ in anchors])]
        pairs += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


class Templates:
    """License wordings as word numbers; 0 is any word that none of them holds.

    The names and versions in a wording (see ``NAMES``) tell it from those of
    other licenses, so they count only as a whole, whatever the coverage.
    """

    def __init__(self, licenses: dict[str, list[str]], coverage: float):
        wordings = [(name, text) for name, texts in licenses.items() for text in texts]
        hashes, _, bounds = word_places(pa.array([*(t for _, t in wordings), CHANGES_NAME, "or and", "1 2 3 4 5 6 7 8 9"]), ENDS_WORD)
        self.vocabulary = np.unique(hashes)
        numbers = np.searchsorted(self.vocabulary, hashes) + 1
        self.changes, self.other, self.digits = (set(numbers[a:b].tolist()) for a, b in zip(bounds[-4:-1], bounds[-3:]))
        self.items = []
        for (name, text), a, b in zip(wordings, bounds[:-4], bounds[1:-3], strict=True):
            own = numbers[a:b]
            held = np.zeros(len(self.vocabulary) + 1, np.int32)
            held[own] = 1
            words, names = re.findall("[a-z0-9]+", text.lower()), []
            for found in re.finditer(NAMES, " ".join(words)):
                first = found.string.count(" ", 0, found.start())
                places = range(first, first + found[0].count(" ") + 1)
                names.append((places, {j for j in places if words[j] not in OPTIONAL}, len(words[places[-1]])))
            telling = sorted({int(own[j]) for _, needed, _ in names for j in needed})
            self.items.append((name, own.tolist(), held, math.ceil(coverage * len(own)), names, telling))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def _same_names(self, words: np.ndarray, places: np.ndarray, end: int, matched: dict[int, int], names: list) -> bool:
        """Whether every name of a wording stands in the text with no word that makes another license of it."""
        for own, needed, size in names:
            if not needed <= matched.keys():
                return False
            at = [matched[j] for j in own if j in matched]
            for i, k in zip(at, at[1:]):
                for word in words[i + 1 : k].tolist():
                    if word in self.other:  # the next license of several begins
                        break
                    if word in self.changes:
                        return False
            last = at[-1]
            if own[-1] in needed and last + 1 < end and places[last + 1] == places[last] + size + 1 and int(words[last + 1]) in self.digits:
                return False  # version 2.1 is not version 2
        return True

    def notices(self, words: np.ndarray, places: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, float, list[int]]]:
        """Text, license, coverage and matched words of every wording found.

        ``places`` are the words' first bytes, ``bounds`` the texts' first words.
        """
        counts = np.bincount(words, minlength=len(self.vocabulary) + 1)
        order = np.argsort(words, kind="stable")
        ends_at = np.cumsum(counts)
        for name, template, held, enough, names, telling in self.items:
            width = len(template) + len(template) // 2 + 2
            starts = np.arange(len(words))
            if telling:  # only places near the rarest word that must be there
                rarest = min(telling, key=counts.__getitem__)
                if not counts[rarest]:
                    continue
                near = order[ends_at[rarest] - counts[rarest] : ends_at[rarest]]
                change = np.zeros(len(words) + 1, np.int32)
                np.add.at(change, np.maximum(near - width + 1, 0), 1)
                np.add.at(change, near + 1, -1)
                starts = np.flatnonzero(np.cumsum(change[:-1]))
            total = np.concatenate([[0], np.cumsum(held[words])])
            inside = total[np.minimum(starts + width, len(words))] - total[starts]
            starts, done = starts[(inside >= enough) & (held[words[starts]] > 0)], 0
            while (at := int(np.searchsorted(starts, done))) < len(starts):
                start = done = int(starts[at])
                doc = int(np.searchsorted(bounds, start, "right")) - 1
                for _ in range(2):  # the second window starts with the first matched word, and so holds the whole notice
                    pairs = align(words[start : min(start + width, bounds[doc + 1])].tolist(), template)
                    if len(pairs) < enough:
                        break
                    matched = [start + i for i, _ in pairs]
                    start = matched[0]
                else:
                    if self._same_names(words, places, int(bounds[doc + 1]), {j: i for i, (_, j) in zip(matched, pairs)}, names):
                        done = matched[-1]
                        yield doc, name, len(pairs) / len(template), matched
                done += 1


def _apart(found: list[tuple[str, float, list[int]]]) -> list[tuple[str, float, list[int]]]:
    """Of wordings that overlap in a text, the one with the most matched words, less those between them that don't match."""
    out: list[tuple[str, float, list[int]]] = []
    for item in sorted(found, key=lambda x: (x[2][-1] - x[2][0] + 1 - 2 * len(x[2]), -x[1], x[0])):
        if all(item[2][0] > other[2][-1] or item[2][-1] < other[2][0] for other in out):
            out.append(item)
    return sorted(out, key=lambda x: x[2][0])


def license_notices(
    docs: DataFrame,
    licenses: dict[str, list[str]] = LICENSES,
    coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """License notices and license texts in documents, one row for each place where one stands.

    Returns ``doc_id, license, coverage`` (share of the wording's words that
    the text has in the same order), ``start, end`` (its characters, from 0,
    the end exclusive) and ``n_matched`` (words).  ``licenses`` maps a name to
    its wordings.

    A wording can stand only where enough of its words are close together.
    Those places are found by counting, over all of every text, and aligned word
    by word.  Case, punctuation and line breaks make no difference.  Of wordings
    that overlap, the one that fits best counts.  The license's name and version
    must be the same, so notices of licenses or versions that ``licenses`` lacks
    are not reported under a similar name.

    Null and empty texts have no notices.  Repeated rows and rows with a null
    id each give their own.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(licenses, coverage)
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                hashes, places, bounds = word_places(texts, ENDS_WORD)
                found: dict[int, list[tuple[str, float, list[int]]]] = {}
                for doc, *item in templates.notices(templates.number(hashes), places, bounds):
                    found.setdefault(doc, []).append(tuple(item))
                data, ends = column_bytes(texts)
                ids, rows = part.column(0), []
                for doc, items in sorted(found.items()):
                    text = data[ends[doc] : ends[doc + 1]].tobytes()
                    for name, share, matched in _apart(items):
                        first, last = (int(places[matched[k]] - ends[doc]) for k in (0, -1))
                        while last < len(text) and not ENDS_WORD[text[last]]:
                            last += 1
                        start = len(text[:first].decode())
                        rows.append((ids[doc].as_py(), name, share, start, start + len(text[first:last].decode()), len(matched)))
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int32()]
                columns = zip(*rows, strict=True) if rows else [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[c.split()[0] for c in FOUND.split(", ")]
                )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan, FOUND)
