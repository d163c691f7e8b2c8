"""Toxic texts, by gradient-boosted trees over counts of abusive words and marks of tone."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrends.llm.workers import per_worker
from searchtrends.sources.staging import stage

FEATURES = (
    "lexicon_words", "lexicon_density", "lexicon_strength", "distinct_lexicon_words", "second_person", "insult_near_you",
    "capitals", "exclamation", "punctuation", "obfuscated", "digits_in_words", "mean_word_length", "log_words",
)
#: Second-person words in English, German, French and Spanish.
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti tus usted ustedes vosotros".split())
#: Characters that stand in for letters.
STAND_INS = str.maketrans("013457@$!|", "oieastasii")
#: Lengths of word beginnings that the lexicon may hold, besides whole words.
STEMS = (4, 5, 6)
FOLDS = 5
LEXICON_SIZE = 4000


def plain_word(word: str) -> str:
    """``word`` in lower case, without the marks around it, and with letters for the characters that stand in for them."""
    word = word.lower()
    core = word.strip(".,;:!?\"'()[]*_-#$&%<>/\\")
    if core.isalpha() or not any(c.isalpha() for c in core):
        return core
    return re.sub(r"[^\w]|_", "", core.translate(STAND_INS))


def units(word: str) -> list[str]:
    """A plain word and its beginnings, which the lexicon is learned from; ``-`` marks a beginning."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)] if len(word) > 2 else []


class WordMarks:
    """Turns texts into features by looking every distinct word up once; at most ``limit`` words are kept."""

    def __init__(self, lexicon: dict[str, float], limit: int = 250_000):
        self.lexicon, self.limit = lexicon, limit
        self.known: dict[str, int] = {}
        self.marks = np.zeros((1024, 8), np.float32)

    def _mark(self, word: str) -> tuple[float, ...]:
        plain = plain_word(word)
        weight = max((self.lexicon.get(u, 0.0) for u in units(plain)), default=0.0)
        letters = sum(map(str.isalpha, word))
        signs = sum(not c.isalnum() for c in word)
        hidden = weight > 0 and not word.strip(".,;:!?\"'()").isalpha()
        capital = letters > 1 and word.isupper()
        return weight, plain in YOU, capital, word.count("!"), signs, hidden, letters > 0 and letters + signs < len(word), len(word)

    def _numbers(self, words: list[str]) -> np.ndarray:
        new = {w for w in words if w not in self.known}
        if new:
            if len(self.known) + len(new) > self.limit:  # common words are met first and stay
                self.known = dict(islice(self.known.items(), self.limit // 2))
                new = {w for w in words if w not in self.known}
            first = len(self.known)
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
            while len(self.known) > len(self.marks):
                self.marks = np.concatenate([self.marks, np.zeros_like(self.marks)])
            self.marks[first : first + len(new)] = [self._mark(w) for w in new]
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def features(self, text: str | None) -> list[float]:
        """The numbers named in ``FEATURES``; all 0 for a text without words."""
        words = (text or "").split()
        if not words:
            return [0.0] * len(FEATURES)
        n, numbers = len(words), self._numbers(words)
        marks = self.marks[numbers]
        weight, you, capital, exclamation, signs, hidden, digits, length = marks.sum(0, dtype=np.float64).tolist()
        hits, persons = np.flatnonzero(marks[:, 0]), np.flatnonzero(marks[:, 1])
        near = 0.0
        if len(hits) and len(persons):
            at = np.searchsorted(persons, hits)
            before, after = hits - persons[np.maximum(at - 1, 0)], persons[np.minimum(at, len(persons) - 1)] - hits
            near = float((1 / (1 + np.minimum(np.abs(before), np.abs(after)))).max())
        strongest = float(marks[:, 0].max())
        distinct = len(np.unique(numbers[hits]))
        lexicon = [len(hits), len(hits) / n, strongest + weight / n, distinct, you / n, near]
        return [*lexicon, capital / n, exclamation / n, signs / n, hidden, digits / n, length / n, math.log1p(n)]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each fold and label every unit occurs."""
    for batch in batches:
        counts: dict[tuple[int, int], Counter] = defaultdict(Counter)
        for fold, toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts[fold, toxic].update({u for w in set((text or "").split()) for u in units(plain_word(w))})
        rows = [(fold, toxic, unit, n) for (fold, toxic), own in counts.items() for unit, n in own.items()]
        if rows:
            kinds = (pa.int32(), pa.int32(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names=["fold", "toxic", "unit", "n"])


def _lexicons(sample: DataFrame, sizes: dict[tuple[int, int], int]) -> list[dict[str, float]]:
    """Words and word beginnings typical of toxic texts, with their log-odds.

    The first lexicon comes from all rows.  Each of the others leaves one fold
    out, so that the features of that fold's rows don't know their labels.
    ``sizes`` has the number of rows by fold and label.
    """
    counts = sample.select("fold", "toxic", "text").mapInArrow(_word_counts, "fold int, toxic int, unit string, n long")
    each = [F.sum(F.when((F.col("fold") == k) & (F.col("toxic") == t), F.col("n")).otherwise(0)).alias(f"n{t}{k}") for t in (0, 1) for k in range(FOLDS)]
    toxic, clean = (sum(F.col(f"n{t}{k}") for k in range(FOLDS)) for t in (1, 0))
    n1, n0 = (sum(n for (_, t), n in sizes.items() if t == label) for label in (1, 0))
    typical = (toxic >= 3) & ((toxic + 0.5) / (n1 + 1) > 4 * (clean + 0.5) / (n0 + 1))
    # strength of evidence: how far a unit's share among toxic texts lies above that among the others
    strength = toxic * F.log((toxic + 0.5) / (n1 + 1) / ((clean + 0.5) / (n0 + 1)))
    rows = counts.groupBy("unit").agg(*each).where(typical).orderBy(strength.desc(), "unit").limit(LEXICON_SIZE).collect()
    out = []
    for left_out in (None, *range(FOLDS)):
        used = [k for k in range(FOLDS) if k != left_out]
        size = [sum(sizes.get((k, t), 0) for k in used) for t in (0, 1)]
        lexicon = {}
        for r in rows:
            c, t = (sum(r[f"n{label}{k}"] for k in used) for label in (0, 1))
            odds = math.log((t + 0.5) / (size[1] + 1) / ((c + 0.5) / (size[0] + 1)))
            if t >= 3 and odds > math.log(4):
                lexicon[r["unit"]] = odds
        out.append(lexicon)
    return out


def _word_marks(lexicons: list[dict[str, float]]) -> list[WordMarks]:
    return [WordMarks(x) for x in lexicons]


def _features(lexicons: list[dict[str, float]]):
    """A function of a text and the number of a lexicon to the text's features."""

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        readers = per_worker(_word_marks, lexicons)
        for texts, use in batches:
            yield pd.Series([readers[k].features(t) for t, k in zip(texts, use, strict=True)])

    return features.asNondeterministic()  # or Spark may run it again for each use of its result


class ToxicityModel:
    """Scores texts from 0 to 1; at 0.5 and above, toxic is likelier than not."""

    def __init__(self, lexicon: dict[str, float], trees, calibration, share: float):
        self.lexicon, self.trees, self.calibration, self.share = lexicon, trees, calibration, share

    @staticmethod
    def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_rows: int = 20_000) -> ToxicityModel:
        """Learn from labelled texts (1: toxic, 0: not); rows with another label or a null one don't count.

        At most about ``most_rows`` rows are used, chosen by a hash of their ids.
        Words are weighed, and trees grown, on all of them; each row's features
        come from a lexicon that leaves the row's fold out.  The calibration
        comes from a fifth of the rows, which the trees don't see (from all rows if
        that fifth has labels of one kind only).

        With labels of one kind only, or with fewer than ten toxic texts, every
        score is the share of toxic labels.
        """
        rows = labelled.select(F.col(label_col).cast("int").alias("toxic"), F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text")).where("toxic IN (0, 1)")
        total = rows.count()
        part = min(1.0, most_rows / max(total, 1))
        sample = rows.where(F.pmod("key", F.lit(1_000_000)) < round(part * 1_000_000))
        sample = stage(sample.withColumn("fold", F.pmod(F.floor(F.col("key") / 1_000_003), F.lit(FOLDS)).cast("int")), "labelled-texts")
        sizes = {(r["fold"], r["toxic"]): r["count"] for r in sample.groupBy("fold", "toxic").count().collect()}
        clean, toxic = (sum(n for (_, t), n in sizes.items() if t == label) for label in (0, 1))
        share = toxic / max(1, clean + toxic)
        if min(clean, toxic) < 10:
            return ToxicityModel({}, None, None, share)
        lexicons = _lexicons(sample, sizes)
        known = sample.select("toxic", "fold", array_to_vector(_features(lexicons)("text", F.col("fold") + 1)).alias("features"))
        known = stage(known.withColumn("label", F.col("toxic").cast("double")), "toxicity-features")
        trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(known.where("fold > 0"))
        apart = "fold = 0" if {(0, 0), (0, 1)} <= sizes.keys() else "true"
        raw = trees.transform(known.where(apart)).select("label", vector_to_array("probability")[1].alias("features"))
        calibration = IsotonicRegression(featuresCol="features").fit(raw)
        return ToxicityModel(lexicons[0], trees, calibration, share)

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """``docs`` with one more column, the score, in place of any of that name.

        Null and empty texts are scored like any other, and repeated rows each
        get the same score.  All other columns stay as they are, whatever their names.
        """
        docs = docs.drop(score_col)
        if self.trees is None:
            return docs.withColumn(score_col, F.lit(self.share))
        names = docs.columns
        plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
        raw = plain.withColumn("features", array_to_vector(_features([self.lexicon])(f"c{names.index(text_col)}", F.lit(0))))
        steps = [*zip(self.calibration.boundaries, self.calibration.predictions, strict=True)]
        score = _calibrated(vector_to_array("probability")[1], steps)
        return self.trees.transform(raw).select(*[F.col(c).alias(name) for c, name in zip(plain.columns, names, strict=True)], score.alias(score_col))


def _calibrated(raw: Column, steps: list[tuple[float, float]]) -> Column:
    """The calibration curve at ``raw``; a thousandth of the raw score keeps texts on a level stretch in order."""
    curve = F.lit(steps[-1][1])
    for (a, low), (b, high) in reversed(list(zip(steps, steps[1:]))):
        value = F.lit(low) + (raw - a) * ((high - low) / (b - a) if b > a else 0.0)
        curve = F.when(raw <= b, value).otherwise(curve)
    curve = F.when(raw <= steps[0][0], F.lit(steps[0][1])).otherwise(curve)
    return 0.999 * curve + 0.001 * raw
