"""Removal of lines that many documents share (navigation, notices, boilerplate)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtrends.sources.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _line_keys(text: Column, min_chars: int) -> Column:
    """Per line a 128-bit hash of its normalised form; null for lines shorter than ``min_chars``."""

    def key(line: Column) -> Column:
        stripped = F.btrim(line, F.lit(WHITE))
        hashed = F.struct(F.xxhash64(stripped).alias("a"), F.xxhash64(F.lit(1), stripped).alias("b"))
        return F.when(F.char_length(stripped) >= min_chars, hashed)

    return F.transform(F.split(ascii_lower(text), "\n", -1), key)


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3, counts: bool = True
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the last document that holds them.

    Lines are compared after stripping white space at both ends and
    lower-casing A-Z; lines of fewer than ``min_chars`` characters always
    stay.  Returns every row and column of ``docs`` with the text's shared
    lines removed and, with ``counts``, two more columns, ``n_lines`` (before)
    and ``n_dropped``, in place of any that have these names.

    A null or empty text is one empty line and comes back empty.  Repeated
    rows of one id count as one document and are all cleaned alike.  Rows
    with a null id keep all their lines and are not counted.

    Only line hashes and ids are shuffled to find shared lines; a line that
    a large share of documents holds is counted map-side first.  The shared
    lines are written to a table of their own, so that Spark can split the
    rows of a very common line among tasks when they meet it.  The texts move
    once, to meet the list of their shared lines.
    """
    if counts:
        docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    docs = docs.toDF(*[f"c{i}" for i in range(len(names))])  # whatever the names, they clash with none used here
    id_col, text_col = f"c{names.index(id_col)}", f"c{names.index(text_col)}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.explode(F.array_distinct(_line_keys(text, min_chars))).alias("key")
    )
    keyed = keyed.where(F.col("key").isNotNull()).select("doc", "key.a", "key.b")
    shared = keyed.groupBy("a", "b").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("last"))
    shared = stage(shared.where(F.col("n") >= min_docs).select("a", "b", "last"), "shared-lines")
    doomed = (
        keyed.join(shared, ["a", "b"])
        .where(F.col("doc") != F.col("last"))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("a", "b")).alias("shared"))
    )
    keep = F.transform(_line_keys(text, min_chars), lambda k: k.isNull() | ~F.array_contains(F.col("shared"), k))
    joined = docs.join(doomed, F.col(id_col) == F.col("doc"), "left")
    cleaned = joined.withColumn("lines", F.split(text, "\n", -1)).withColumn(
        "kept",
        F.when(F.col("shared").isNull(), F.col("lines")).otherwise(
            F.transform(
                F.filter(F.arrays_zip(F.col("lines").alias("l"), keep.alias("k")), lambda x: F.coalesce(x["k"], F.lit(True))),
                lambda x: x["l"],
            )
        ),
    )
    columns = [(F.array_join("kept", "\n") if c == text_col else F.col(c)).alias(name) for c, name in zip(docs.columns, names, strict=True)]
    if counts:
        dropped = F.size("lines") - F.size("kept")
        columns += [F.size("lines").cast("long").alias("n_lines"), dropped.cast("long").alias("n_dropped")]
    return cleaned.select(*columns)
