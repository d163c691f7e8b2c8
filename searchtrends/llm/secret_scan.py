"""Secrets in texts: known credential formats, and strings that pass for random ones.

Known formats are found by pattern.  Other strings of letters and digits
are put through a battery of randomness tests for the alphabet that they
seem to use, and reported only as far as the expected share of false
reports allows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchtrends.sources.staging import stage

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"


def _candidate(joins: str) -> str:
    """A string that could be a key: 20 or more letters, digits and ``joins``, with a letter and a digit; ``=`` only pads its end."""
    return (
        rf"(?<![A-Za-z0-9{joins}])(?=[A-Za-z{joins}]*[0-9])(?=[0-9{joins}]*[A-Za-z])[A-Za-z0-9{joins}]{{20,}}"
        r"(?:=+(?![A-Za-z0-9+/_=-]))?"
    )


CANDIDATE = _candidate("+/_-")
#: The same between slashes, which stand in keys as well as between the parts of a path.
PART = _candidate("+_-")
KINDS = ("assign", "access", "hex", "random")
#: Encodings by the characters they use, narrowest first; the order of characters gives their values.
ALPHABETS = {
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9A-F]+$": "0123456789ABCDEF",
    r"^[A-Z2-7]+=*$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    r"^[0-9a-z]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    r".": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Kinds of characters, between which random strings change often and words rarely.
CLASSES = {"ABCDEFGHIJKLMNOPQRSTUVWXYZ": "A", "abcdefghijklmnopqrstuvwxyz": "a", "0123456789": "0"}
#: How often two characters of ordinary words or identifiers are equal.
ORDINARY_REPEATS = 0.065
#: Standard deviations from chance beyond which a test rejects a string as random.
LIMIT_Z = 3.0
#: The same for too few changes between kinds of characters, by which names of several words differ.
LIMIT_FEW_CHANGES = 2.0
SPANS = "array<struct<start:int,kind:int,end:int,match:string>>"
MATCHES = "array<struct<pattern:int,gap:int,match:string>>"
#: Patterns in the order of their kinds; the last two both find strings to test.
PATTERNS = (ASSIGN, ACCESS, HEX, CANDIDATE, PART)
RANDOM = KINDS.index("random")
#: Characters in a block of a text; a part is cut from the blocks that hold it, not from the whole text.
BLOCK_CHARS = 512


def _matches(text: Column, pattern: int) -> Column:
    """Matches of ``PATTERNS[pattern]`` in order, with the number of characters since the match before."""
    regex = PATTERNS[pattern]
    gaps = F.transform(F.split(text, regex, -1), lambda gap: F.char_length(gap))
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(regex), F.lit(0)).alias("match"))
    found = F.transform(
        F.filter(pairs, lambda x: x["match"].isNotNull()),
        lambda x: F.struct(F.lit(pattern).alias("pattern"), x["gap"].alias("gap"), x["match"].alias("match")),
    )
    return F.when(text.rlike(regex), found).otherwise(F.array().cast(MATCHES))  # most texts are searched only once


def _placed(found: DataFrame) -> DataFrame:
    """Spans ``(row, start, kind, end, match)`` of the matches ``(row, at, pattern, gap, match)``.

    Strings to test are left out where a known format overlaps them, and come
    once if two patterns find them.  Positions are running sums and overlaps
    are seen in sorted order, so the work grows with the number of matches.
    """
    so_far = (Window.unboundedPreceding, Window.currentRow)
    length = F.char_length("match")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row", "pattern").orderBy("at").rowsBetween(*so_far))
    spans = found.repartition("row").withColumn("end", end.cast("int"))
    spans = spans.select("row", (F.col("end") - length).alias("start"), F.least("pattern", F.lit(RANDOM)).alias("kind"), "end", "match")
    spans = spans.where((F.col("kind") > 0) | (F.char_length(F.regexp_extract("match", ASSIGN, 2)) >= 8))
    # A known format overlaps a string if, of those that start before the string's end, one ends after its start.
    known = F.col("kind") < RANDOM
    order = Window.partitionBy("row").orderBy(F.when(known, F.col("start")).otherwise(F.col("end")), known, "start")
    span = F.struct("start", "kind", "end")
    spans = spans.withColumn("reach", F.max(F.when(known, F.col("end"))).over(order.rowsBetween(*so_far)))
    spans = spans.withColumn("again", F.lag(span).over(order).eqNullSafe(span))
    free = ~F.col("again") & (F.coalesce("reach", F.lit(0)) <= F.col("start"))
    return spans.where(known | free).drop("reach", "again")


def _change_chance(alphabet: str) -> float:
    """Chance that two random characters of an alphabet are of different kinds."""
    shares = [sum(c in chars for c in alphabet) / len(alphabet) for chars in CLASSES]
    return 1 - sum(x * x for x in [*shares, 1 - sum(shares)])


def _with_battery(found: DataFrame) -> DataFrame:
    """Add ``passes`` (no test tells the string from a random one) and ``p`` (chance of so few repeats in words)."""
    s = F.regexp_replace(F.translate("match", "-_", "+/"), "=+$", "")
    alphabet = F.coalesce(*[F.when(F.col("match").rlike(r), F.lit(a)) for r, a in ALPHABETS.items()])
    df = found.withColumn("s", s).withColumn("alphabet", alphabet)
    df = df.withColumn("v", F.transform(F.split("s", ""), lambda c: F.instr(F.col("alphabet"), c) - 1))
    df = df.withColumn("v", F.filter("v", lambda x: x >= 0)).withColumn("n", F.size("v").cast("double"))
    df = df.withColumn("k", F.char_length("alphabet").cast("double"))
    v, n, k = F.col("v"), F.col("n"), F.col("k")
    squares = F.aggregate(
        F.array_distinct(v),
        F.lit(0.0),
        lambda acc, x: acc + F.pow(F.size(F.filter(v, lambda y: y == x)).cast("double"), F.lit(2.0)),
    )
    pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, 2, F.size(v) - 1).alias("b"))
    df = df.withColumn("squares", squares).withColumn("pairs", pairs)
    mean, var = (k - 1) / 2, (k * k - 1) / 12
    chi = (F.col("squares") * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    kinds = F.translate("s", "".join(CLASSES), "".join(kind * len(chars) for chars, kind in CLASSES.items()))
    changes = F.char_length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
    chance = F.coalesce(*[F.when(F.col("alphabet") == a, F.lit(_change_chance(a))) for a in set(ALPHABETS.values())])
    runs = (changes - (n - 1) * chance) / F.sqrt((n - 1) * chance * (1 - chance))
    serial = F.aggregate("pairs", F.lit(0.0), lambda acc, x: acc + (x["a"] - mean) * (x["b"] - mean)) / (var * F.sqrt(n - 1))
    expected = n * (n - 1) / 2 * F.greatest(F.lit(ORDINARY_REPEATS), 1.7 / k)
    z = ((F.col("squares") - n) / 2 - expected) / F.sqrt(expected)
    p = 1 / (1 + F.exp(-1.5976 * z - 0.070566 * z * z * z))  # the normal distribution function, to 0.0002
    fits = (chi <= LIMIT_Z) & runs.between(-LIMIT_FEW_CHANGES, LIMIT_Z) & (F.abs(serial) <= LIMIT_Z)
    return df.withColumn("passes", fits).withColumn("p", F.greatest(p, F.lit(1e-30)))


def _p_limit(tested: DataFrame, false_share: float) -> float:
    """Largest p-value that keeps the expected share of false reports at ``false_share`` (Benjamini-Hochberg).

    Works on counts per tenth of a decade of p, at most 300 rows however
    many strings were tested.  Longer strings reach smaller p-values, so the
    limit asks more of short ones.
    """
    bins = tested.groupBy(F.floor(-10 * F.log10("p")).alias("bin")).agg(F.count("*").alias("n"), F.count_if("passes").alias("hits"))
    counts = sorted(((r["bin"], r["n"], r["hits"]) for r in bins.collect()), reverse=True)
    total, below, limit = sum(n for _, n, _ in counts), 0, 0.0
    for b, _, hits in counts:
        below += hits
        edge = math.pow(10, -b / 10)
        if below and total * edge <= false_share * below:
            limit = edge
    return limit


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.01
) -> DataFrame:
    """Secret spans of every text: ``(id, text_hash, spans)``, spans being ``array<struct<start, kind, end, match>>``.

    ``kind`` indexes ``KINDS``; positions count characters from 0, the end
    is exclusive.  Spans are ordered by start, then kind.

    * assign: a value of 8 or more characters given to a password, secret,
      token or API key; access: an access-key id of 16 or more characters;
      hex: 32 or more lower-case hexadecimal digits;
    * random: any other string of at least 20 letters and digits whose
      characters are spread evenly over its alphabet (chi-squared), change
      between letters, capitals and digits as often as chance would (runs), and do
      not depend on the one before (serial correlation), and that has too few
      repeated characters to be words.  A name before ``=`` is no part of the
      string.  Strings with slashes are tested as a whole and part by part, and
      the whole is reported if both pass.  Over all strings tested, the expected
      share of false ones among those reported is at most ``false_share``.

    A null or empty text has no spans; repeated rows and rows with a null id
    each give their own row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(text).alias("text_hash"),
        F.concat(*[_matches(text, i) for i in range(len(PATTERNS))]).alias("found"),
    )
    found = stage(found, "secret-candidates")
    spans = _placed(found.select("row", F.posexplode("found").alias("at", "m")).select("row", "at", "m.*"))
    spans = stage(spans, "secret-spans")

    tested = _with_battery(spans.where(F.col("kind") == RANDOM)).select(*spans.columns, "passes", "p")
    tested = stage(tested, "secret-tests")
    before = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    random = (
        tested.where(F.col("passes") & (F.col("p") <= _p_limit(tested, false_share)))
        .withColumn("reach", F.max("end").over(before))
        .where("reach IS NULL OR reach < end")  # the others are parts of a longer one
    )
    reported = spans.where(F.col("kind") < RANDOM).union(random.select(*spans.columns))
    reported = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "match"))).alias("spans"))
    return found.join(reported, "row", "left").select(
        "id", "text_hash", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def span_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def _without(text: Column, gaps: Column, last: Column, mask: str) -> Column:
    """The parts ``gaps`` (``from``, ``start``) of a text and all from ``last`` on, with ``mask`` between them."""

    def part(blocks: Column, start: Column, end: Column) -> Column:
        first, final = (start / BLOCK_CHARS).cast("int"), (end / BLOCK_CHARS).cast("int")
        held = F.array_join(F.slice(blocks, first + 1, final - first + 1), "")
        return F.substring(held, start % BLOCK_CHARS + 1, end - start)

    def joined(blocks: Column) -> Column:
        parts = F.transform(gaps, lambda gap: part(blocks, gap["from"], gap["start"]))
        return F.array_join(F.concat(parts, F.array(part(blocks, last, F.char_length(text)))), mask)

    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.get(F.transform(F.array(blocks), joined), F.lit(0))  # the blocks are made once for all parts


def mask_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]", false_share: float = 0.01
) -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; all other text, rows and columns stay as they are.

    Spans that overlap become one mask.  Rows are matched to their spans by
    id and text, so repeated ids and null ids are masked rightly too.
    Columns may have any names.
    """
    key = ["id", "text_hash"]
    spans = find_secrets(docs, id_col, text_col, false_share).where(F.size("spans") > 0).dropDuplicates(key)
    spans = spans.select(*key, F.explode("spans").alias("span")).select(*key, "span.start", "span.kind", "span.end")
    before = Window.partitionBy(*key).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
    gap = F.when(F.col("from") <= F.col("start"), F.struct("from", "start"))
    found = spans.groupBy(*key).agg(F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("last"))

    column = {c: F.col(f"docs.`{c}`") for c in docs.columns}
    text = column[text_col]
    same = column[id_col].eqNullSafe(F.col("found.id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("found.text_hash"))
    masked = F.when(F.col("found.last").isNull(), text).otherwise(_without(text, F.col("found.gaps"), F.col("found.last"), mask))
    joined = docs.alias("docs").join(found.alias("found"), same, "left")
    return joined.select(*[(masked if c == text_col else column[c]).alias(c) for c in docs.columns])
