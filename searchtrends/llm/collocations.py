"""Phrases whose words occur together far more often than chance would have it, from exact counts of all phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchtrends.llm.groups import by_bucket, whole_groups
from searchtrends.llm.key_filter import holds, key_filter, to_numpy
from searchtrends.llm.line_dedup import ascii_lower
from searchtrends.llm.shingles import column_bytes, mix, pieces, word_places
from searchtrends.sources.staging import stage

LONGEST = 5
#: Characters that end a piece of text, which no phrase crosses, and those that end a word.
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
ENDS_WORD = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
#: Parts into which the phrases with equal first two words are split.
SPREAD = 16
BETWEEN_WORDS = r"[ \t.,;:!?\n\x0B\f\r]+"
#: What an automaton holds for each state reached by a phrase's first, second, ... word: how many words may follow,
#: the word that led to it, and how often.  Lists of plain numbers take a third of the space of lists of structs.
FIELDS = {"arcs": pa.int32(), "word": pa.int64(), "weight": pa.int32()}
COLUMNS = [f"{name}{k}" for k in range(1, LONGEST + 1) for name in FIELDS]
TRANSDUCER = "bucket long, lang string, " + ", ".join(f"{c} array<{'long' if c.startswith('word') else 'int'}>" for c in COLUMNS)


def follow(state: np.ndarray, word: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of an automaton: where each word leads from its state, and per new state the one before, the word and the summed weight."""
    words, code = np.unique(word, return_inverse=True)
    arcs, reached = np.unique(state * max(len(words), 1) + code, return_inverse=True)
    weights = np.bincount(reached, weight, len(arcs)).astype(np.int64)
    return reached, arcs // max(len(words), 1), words[arcs % max(len(words), 1)], weights


def _opening(words: list[np.ndarray]) -> np.ndarray:
    """One hash for the first words of each phrase."""
    key = words[0]
    for word in words[1:]:
        key = mix(key + mix(word))
    return key


def _common_words(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, its text, and whether it is the last one of a row of common words that nothing interrupts."""
    words, places, bounds = word_places(texts, ENDS_WORD)
    data, _ = column_bytes(texts)
    piece = np.searchsorted(np.flatnonzero(ENDS_PIECE[data]), places)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    common = holds(known, words)
    ends = np.ones(len(words), bool)
    ends[:-1] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1]) | ~common[1:] | ~common[:-1]
    return words, text, ends


def _pair_counts(ranges: int, known: np.ndarray):
    """Count the pairs of a batch of texts by 32 bits of their hashes, cut into ranges of these."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch, "text", 1 << 23):
                words, _, ends = _common_words(texts, known)
                first = np.flatnonzero(~ends)
                pairs, n = np.unique(_opening([words[first], words[first + 1]]).astype(np.uint32), return_counts=True)
                buckets, starts = np.unique(pairs.astype(np.int64) * ranges >> 32, return_index=True)
                bounds = pa.array(np.append(starts, len(pairs)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(v)) for v in (pairs.view(np.int32), n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(buckets), *lists], names=["bucket", "pairs", "n"])

    return count


def _frequent_pairs(least: int):
    """Add up the counts of each range and return the hashes that are frequent enough."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches):
            pairs, n = (table[c].combine_chunks().flatten().to_numpy() for c in ("pairs", "n"))
            pairs, code = np.unique(pairs, return_inverse=True)
            often = np.bincount(code, n, len(pairs)) >= least
            yield pa.RecordBatch.from_arrays([pa.array(pairs[often].astype(np.int64))], names=["pair"])

    return add


def _transducers(ranges: int, known: np.ndarray, pairs: np.ndarray):
    """Count the phrases of a batch of texts in an automaton, cut into ranges by the hash of their first words."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, "text", 1 << 23):
                words, text, ends = _common_words(texts, known)
                opening = _opening([words[:-1], words[1:]])
                ends[:-1] |= ~holds(pairs, opening)
                last = np.flatnonzero(ends)
                size = last[np.searchsorted(last, np.arange(len(words)))] - np.arange(len(words)) + 1
                at = np.flatnonzero(size > 1)
                if not len(at):
                    continue
                names, lang = np.unique(np.array(part["lang"].to_pylist()), return_inverse=True)
                spread = np.zeros(len(at), np.uint64)
                spread[size[at] > 2] = mix(words[at[size[at] > 2] + 2]) % np.uint64(SPREAD)
                start = (mix(opening[at] + spread) % np.uint64(ranges)).astype(np.int64)
                roots, state = np.unique(start * len(names) + lang[text[at]], return_inverse=True)
                root, levels = np.arange(len(roots)), []
                for k in range(LONGEST):
                    going = size[at] > k
                    at = at[going]
                    state, before, word, weight = follow(state[going], words[at + k], np.ones(len(at)))
                    levels.append((before, root := root[before], word, weight))
                columns = []
                for k, (_, root, word, weight) in enumerate(levels):
                    arcs = np.bincount(levels[k + 1][0], minlength=len(root)) if k + 1 < LONGEST else np.zeros(len(root))
                    starts = pa.array(np.searchsorted(root, np.arange(len(roots) + 1)).astype(np.int32))
                    values = (arcs, word.view(np.int64), weight)
                    columns += [pa.ListArray.from_arrays(starts, pa.array(v, kind, safe=False)) for v, kind in zip(values, FIELDS.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(roots // len(names)), pa.array(names[roots % len(names)].tolist()), *columns], names=["bucket", "lang", *COLUMNS])

    return build


def _united(least: int):
    """Unite the automata of each range, add up their weights and return the longer phrases that are frequent enough, and all pairs, which lie in several ranges."""

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            state = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            group, path = np.arange(len(bounds) - 1), []
            arcs = np.diff(table["word1"].combine_chunks().offsets.to_numpy())
            for k in range(1, LONGEST + 1):
                following, word, weight = (table[f"{name}{k}"].combine_chunks().flatten().to_numpy() for name in FIELDS)
                state, before, word, weight = follow(np.repeat(state, arcs), word, weight)
                arcs, group = following, group[before]
                path = [*(p[before] for p in path), word]
                often = np.flatnonzero(weight >= (least if k > 2 else 1))
                if k < 2 or not len(often):
                    continue
                words = np.stack([p[often] for p in path], 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        table["lang"].take(pa.array(bounds[group[often]])).combine_chunks(),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(often) + 1, dtype=np.int32) * k), pa.array(words.ravel())),
                        pa.array(weight[often]),
                    ],
                    names=["lang", "words", "n"],
                )

    return unite


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, _, _ = word_places(batch["word"], ENDS_WORD)
        yield batch.append_column("key", pa.array(hashes.view(np.int64)))


def _phrases(texts: DataFrame, least: int, known: np.ndarray) -> DataFrame:
    """Phrases of two words or more that occur ``least`` times: ``lang, words`` (hashes), ``n``."""
    ranges = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = by_bucket(texts.select("text").mapInArrow(_pair_counts(ranges, known), "bucket long, pairs array<int>, n array<int>"))
    pairs = to_numpy(key_filter(counts.mapInArrow(_frequent_pairs(least), "pair long"), "pair"))
    built = texts.mapInArrow(_transducers(ranges, known, pairs), TRANSDUCER)
    united = by_bucket(built.withColumn("bucket", F.xxhash64("bucket", "lang"))).mapInArrow(_united(least), "lang string, words array<long>, n long")
    return stage(united.groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-counts")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language, by how much more often than by chance their parts meet.

    Returns ``lang, rank, phrase, a`` (its occurrences), ``l, r`` (those of its
    two parts), ``n`` (words of the language) and ``score``, ``1000 a n / (l r)``
    rounded down, for the cut into two parts with the lowest score (the first
    of equal ones).  Phrases that occur only within one longer phrase are left
    out, and so are those with fewer than ``least`` occurrences.

    Every phrase is counted exactly.  Each task counts its texts' phrases in
    an automaton whose paths are the sorted phrases; the automata are cut by a hash of the
    first words, and those of one range are united by adding their weights.
    A phrase can only be frequent if its words and pairs are, so these are counted
    first, and a filter of fixed size drops most others.  For that, pairs are counted
    by a short hash: equal hashes can only let a rare pair pass, whose exact count then drops it.

    A-Z equal a-z.  Phrases don't cross ``. , ; : ! ?`` or line ends.  A null
    language counts as ``und``, a null text as empty; repeated rows count
    each time.  Without a frequent phrase the result is empty.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = texts.select("lang", F.explode(F.split(ascii_lower(F.col("text")), BETWEEN_WORDS)).alias("word")).where("word <> ''")
    words = stage(words.groupBy("lang", "word").agg(F.count("*").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    common = stage(words.where(F.col("n") >= least).mapInArrow(_word_keys, "lang string, word string, n long, key long"), "frequent-words")

    known = to_numpy(key_filter(common, "key"))
    several = _phrases(texts, least, known)
    counts = stage(several.union(common.select("lang", F.array("key"), "n")), "all-phrase-counts")

    size = F.size("words")
    within = several.select("lang", "n", F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"))
    free = several.join(within.distinct(), ["lang", "words", "n"], "left_anti")
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "words", F.col("n").alias("a"), "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right")
    )
    left = counts.select("lang", F.col("words").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("words").alias("right"), F.col("n").alias("r"))
    score = F.expr("(1000 * CAST(a AS DECIMAL(19, 0)) * CAST(total AS DECIMAL(19, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "words", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ordered = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    best = stage(best.withColumn("rank", F.rank().over(ordered)).where(F.col("rank") <= top), "best-phrases")

    spelled = best.select("lang", "words", F.posexplode("words").alias("at", "key")).join(common.select("lang", "key", "word"), ["lang", "key"])
    spelled = spelled.groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
    phrase = F.array_join(F.transform("parts", lambda x: x["word"]), " ")
    named = best.drop("rank").join(spelled.select("lang", "words", phrase.alias("phrase")), ["lang", "words"])
    final = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(final).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
